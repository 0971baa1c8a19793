"""Test utilities: synthetic data, naive reference implementations and comparison helpers."""
