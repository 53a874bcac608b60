"""Readers, writers and table storage layouts."""
