"""Ingest CSV squad lists that clubs and leagues send in varying layouts."""
