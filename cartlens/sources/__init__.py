"""Readers and writers: stored tables, text logs and saved count reports."""
