"""Readers for the delivered files and the loaded raw tables."""
