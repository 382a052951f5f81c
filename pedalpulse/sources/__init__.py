"""Readers and writers for ingesting raw CSV and JSON Lines and writing typed tables and exports."""
