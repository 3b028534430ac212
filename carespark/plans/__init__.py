"""Batch jobs and named reports over a directory of Parquet datasets."""
