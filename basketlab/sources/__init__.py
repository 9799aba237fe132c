"""Readers and writers for input tables, CSV exports, feature tables and incremental tables."""
