"""Readers for stored tables, API pages, landed files and service responses, plus output writers."""
