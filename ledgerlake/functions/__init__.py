"""Column expressions used by the table jobs: text, dates, timestamps and JSON."""
