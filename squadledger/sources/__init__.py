"""Readers. Each takes its input path as an argument and declares its expected schema."""
