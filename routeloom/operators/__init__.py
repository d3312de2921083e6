"""Reusable DataFrame transformations. Every key implicitly includes ``feed_id``."""
