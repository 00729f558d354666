"""DataFrame-to-DataFrame steps of the scoring and forecasting jobs."""
