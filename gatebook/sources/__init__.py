"""Readers for the published CSV files, their line archive and the stored tables."""
