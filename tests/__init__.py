"""Tests for the pedalpulse library."""
