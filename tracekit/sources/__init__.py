"""Readers: raw trace lines, typed trace scans, listings, series and cells."""
