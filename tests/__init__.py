"""Tests for ingestlib."""
