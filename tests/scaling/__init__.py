"""Tests for how jobs scale to large archives, using small synthetic datasets."""
