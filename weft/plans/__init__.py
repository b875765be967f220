"""Query plans of each data family, written as DataFrame-to-DataFrame functions."""
