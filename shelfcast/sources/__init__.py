"""Readers with explicit schemas, and writers for job outputs."""
