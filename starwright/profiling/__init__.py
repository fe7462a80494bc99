"""Profiling of raw files before cleaning: column statistics and parsing reports."""
