"""Readers for the four input tables and storage helpers for published tables."""
