"""Reusable DataFrame operators: upserts, cell views, top-k, and per-key time series."""
