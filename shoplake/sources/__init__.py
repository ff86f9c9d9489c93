"""Readers for the shop's tables: Parquet folders and relational databases."""
