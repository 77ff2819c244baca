"""Readers for tables, directories, CSV files and manifests, and writers for results."""
