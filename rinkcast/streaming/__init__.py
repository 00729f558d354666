"""Restartable ingest of the raw feeds and the delivery-ordered season table."""
