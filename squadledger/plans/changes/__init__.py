"""Apply salary updates and later exports to the roster, and report the resulting changes."""
