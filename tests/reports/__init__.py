"""Tests for mergeproof.reports."""
