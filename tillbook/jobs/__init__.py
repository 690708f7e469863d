"""Batch jobs that modify stored tables: the nightly run, the month close and maintenance."""
