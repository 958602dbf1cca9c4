"""Readers for stored tables and raw files, and writers for published outputs."""
