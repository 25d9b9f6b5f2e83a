"""Schemas and column expressions shared by every job."""
