"""Streaming jobs: running counts and keyed-table imports over files as they arrive."""
