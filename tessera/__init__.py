"""Composable Spark DataFrame jobs for item similarity from ratings, graph
degrees and breadth-first separation, web access-log windows on tables and
streams, and decision-tree regression."""

__version__ = "0.1.0"
