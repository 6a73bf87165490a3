"""Tests for the corpus operators, using single-machine reference implementations and held-out data."""
