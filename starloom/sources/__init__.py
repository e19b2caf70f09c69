"""Readers and writers: landing tables, run log, CSV extracts, JDBC and catalog tables."""
