"""Whole jobs over a folder of stored tables, each a function of (spark, folder)."""
