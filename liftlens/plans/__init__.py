"""Whole plans: the incrementality report, its metrics and layout, the cumulative report, and jobs over export roots."""
