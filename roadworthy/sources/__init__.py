"""Readers and writers for the input tables, CSV and encrypted files, stored tables and the live registry."""
