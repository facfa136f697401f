"""Streaming versions of the jobs. Each can restart without losing or duplicating rows."""
