"""Declared schemas, input readers and output tables."""
