"""Tests for the squarebook library."""
