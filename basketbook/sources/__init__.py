"""Utilities for reading source tables and storing results."""
