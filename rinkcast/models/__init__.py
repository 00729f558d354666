"""Regressors of the forecast ensemble and their persistence."""
