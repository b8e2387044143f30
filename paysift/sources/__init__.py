"""Readers for stored tables and raw stream messages."""
