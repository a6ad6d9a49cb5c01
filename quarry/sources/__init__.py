"""Readers for tables, landed message topics, files and databases."""
