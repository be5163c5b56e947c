"""Restartable batch jobs that compose operators and write tables."""
