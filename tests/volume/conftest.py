"""Fixtures for testing how much data a job shuffles and materializes."""

import pytest


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_threshold)
