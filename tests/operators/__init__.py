"""Tests for mergeproof.operators."""
