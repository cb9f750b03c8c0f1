"""Shared storage utilities for intermediate and published data."""
