"""Operators that prepare text and vectors as training data for language models."""
