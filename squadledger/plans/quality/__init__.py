"""Clean the roster and detect data quality issues in the inputs before they reach a report."""
