"""Tests that the Python UDF encodes individual entities rather than whole messages."""

from pyspark.sql import functions as F

from routeloom.functions.wire import encode_feed_message
from routeloom.operators.messages import encode_feed, build_feed_messages
from routeloom.plans.realtime import build_archived_message_inputs
from routeloom.workspace import stage_all
from tests.comparison import physical_plan, values


def test_entities_are_encoded_before_shuffle_and_match_whole_message_encoding(
    spark, small_dir
):
    entities, headers = stage_all(*build_archived_message_inputs(spark, small_dir))
    payloads = encode_feed(entities, headers)
    assert (
        "ArrowEvalPython"
        in physical_plan(payloads).partition("Exchange hashpartitioning")[2]
    )
    expected = build_feed_messages(entities, headers).withColumn(
        "payload", encode_feed_message(F.col("message"))
    )
    assert values(payloads, *headers.columns, "payload") == values(
        expected, *headers.columns, "payload"
    )
