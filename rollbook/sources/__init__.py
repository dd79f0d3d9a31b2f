"""Readers for source tables and writers for submissions and stored tables."""
