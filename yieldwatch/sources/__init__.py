"""Readers of the raw tables and of the analytics service."""
