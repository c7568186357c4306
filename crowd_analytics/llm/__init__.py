"""Operators that clean, score and pack text for training language models."""
