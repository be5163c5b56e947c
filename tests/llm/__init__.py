"""Tests for the corpus operators. All texts, chats and insults in them are synthetic."""
