"""Directories, headcounts and totals built from the same tables and rules as the extract."""
