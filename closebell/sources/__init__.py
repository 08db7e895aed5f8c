"""Readers for landed tables, web pages, provider responses and delivered files."""
