"""Readers for landed data and storage for job output tables."""
