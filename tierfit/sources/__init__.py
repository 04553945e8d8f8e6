"""Readers for tables, CSV files and uploads, and writers for result tables and models."""
