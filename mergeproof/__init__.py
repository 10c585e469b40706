"""Split, transform and reconcile tables for data migrations between systems."""

__version__ = "0.1.0"
