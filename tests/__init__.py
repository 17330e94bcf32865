"""Tests for the lineweave library."""
