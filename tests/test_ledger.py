"""Test that BatchStateStore is idempotent under batch replay and that compaction limits its size."""

import pytest

from routeloom.sinks import ledger as ledgers
from routeloom.sinks.ledger import BatchStateStore
from tests.comparison import values
from tests.inputs import at

SCHEMA = "key int, time timestamp, value int"


@pytest.mark.parametrize("time", ["time", None])
def test_replay_and_compaction_keep_latest_non_deleted_rows(
    spark, tmp_path, monkeypatch, time
):
    def make_df(keys, value):
        return spark.createDataFrame(
            [(key, at(40_000 * key), value) for key in keys], SCHEMA
        ).coalesce(1)

    monkeypatch.setattr(ledgers, "BATCHES_PER_COMPACTION", 2)
    store, expected = BatchStateStore(make_df([], 0), str(tmp_path), time, ["key"]), {}
    for batch_id, (upserted_keys, deleted_keys) in enumerate(
        [([0, 1, 3], []), ([1], [0, 1]), ([], []), ([2], [3]), ([0], [])]
    ):
        for _ in range(1 + batch_id % 2):
            assert dict(values(store.before(batch_id), "key", "value")) == expected
            store.append(
                make_df(upserted_keys, batch_id),
                batch_id,
                removed=make_df(deleted_keys, -1),
            )
        expected = {
            key: expected[key] for key in expected.keys() - deleted_keys
        } | dict.fromkeys(upserted_keys, batch_id)
        assert values(store.read(), "key", "value") == sorted(expected.items())

    assert store.next_batch_id() == 5
    assert values(
        BatchStateStore.open(spark, str(tmp_path)).read(), "key", "value"
    ) == sorted(expected.items())
    assert sorted(path.name for path in (tmp_path / "recent").iterdir()) == ["0", "1"]
    if time:
        assert values(store.around(make_df([1], 0), 5), "key") == [(1,)]
        assert values(store.around(make_df([1], 0), 5, onwards=True), "key") == [
            (1,),
            (2,),
        ]
