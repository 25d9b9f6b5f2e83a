"""Readers of stored tables and of landed API pages, and the paged-API source."""
