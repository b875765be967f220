"""Runnable jobs: each takes a session and a folder of input tables and returns its result."""
