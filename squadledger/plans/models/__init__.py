"""Roster models for market value prediction, salary imputation and player segmentation."""
