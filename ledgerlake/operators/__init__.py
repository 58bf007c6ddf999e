"""Reusable relational operators: deduplication, gaps, calendars, joins and rates."""
