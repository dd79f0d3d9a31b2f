"""Data quality checks that identify issues and their causes before a submission is sent."""
