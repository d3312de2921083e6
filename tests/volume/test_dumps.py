"""Tests for feed dump compression."""

import gzip

from routeloom.plans.realtime import render_feed_dumps
from tests.comparison import values


def test_dumps_are_compressed_and_contain_all_lines(spark, small_dir, tmp_path):
    lines = [
        line
        for (line,) in values(
            render_feed_dumps(spark, small_dir, str(tmp_path)), "message_json"
        )
    ]
    parts = [path.read_bytes() for path in tmp_path.glob("dumps/*/*/part-*")]
    assert sum(map(len, parts)) < sum(map(len, lines)) / 5
    assert (
        sorted(
            line.decode()
            for part in parts
            for line in gzip.decompress(part).splitlines()
        )
        == lines
    )
