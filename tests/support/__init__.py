"""Helpers for building small test tables and comparing results."""
