"""Readers for the landed tables and writers for the job outputs."""
