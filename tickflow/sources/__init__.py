"""Readers: landed tick CSV objects, listings of landed files, and archive fetches."""
