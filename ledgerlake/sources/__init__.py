"""Landed inputs, file readers and versioned table storage."""
