"""Tests for mergeproof.plans."""
