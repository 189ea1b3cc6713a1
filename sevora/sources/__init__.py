"""Inputs and outputs: Parquet tables, headed CSV files, object-store URIs."""
