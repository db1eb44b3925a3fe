"""Readers: landed tables, recorded API responses, watch configs, REST fetch."""
