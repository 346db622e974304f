"""Readers that load tables, CSV exports, POS lines and stored documents as typed DataFrames."""
