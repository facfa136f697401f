"""Clean, enrich, merge and rank football rosters and salary feeds on Apache Spark."""

__version__ = "0.1.0"
