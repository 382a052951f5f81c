"""Tests for the LLM corpus processing tools."""
