"""Tests for the corpus operators. All texts, pages and conversations in these tests are synthetic."""
