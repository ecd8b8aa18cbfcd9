"""Readers and writers for input tables, raw price files and stored job outputs."""
