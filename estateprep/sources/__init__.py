"""Readers and writers: Parquet inputs, headered CSV and landed feed lines."""
