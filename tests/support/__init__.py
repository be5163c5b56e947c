"""Shared test data builders and assertion helpers. All trades, messages and names are synthetic."""
