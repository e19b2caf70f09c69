"""Runnable jobs of the mart. Each takes a session and the folder of landed extracts
(``<table>.parquet`` files, read-only) plus keyword parameters, and returns a DataFrame.

Jobs that write (landing, staging, dimensions, facts, tables) write under a fresh folder of the
shared work area unless a warehouse ``root`` is passed, and return what they wrote, read back.
"""
