"""Estimation jobs: sketches, sample weights and imputation models."""
