"""Utilities for scaling jobs on a cluster: size checks, skew handling and intermediate tables."""
