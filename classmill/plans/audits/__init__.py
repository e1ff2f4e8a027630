"""Audits of the input files and splits across all datasets."""
