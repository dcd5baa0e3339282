"""Readers for report files, the tweet feed and Parquet datasets."""
