"""Tests for the isohyet library."""
