"""Readers for zipped and plain CSV reports, the country sheet and Parquet datasets."""
