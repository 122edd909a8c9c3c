"""Shared test utilities: synthetic data, pure-Python reference implementations and assertion helpers."""
