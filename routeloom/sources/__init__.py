"""Readers for the input tables and landed CSV, JSON and XML files."""
