"""Readers and writers for data outside the warehouse: feeds, JSON, CSV and databases."""
