"""Tests for the halfstar library."""
