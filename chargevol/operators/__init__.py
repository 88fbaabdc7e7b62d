"""Operators: DataFrame-to-DataFrame steps shared by the feeds and reports."""
