"""Operators for preparing text corpora: filters, near duplicates, packing, archives."""
