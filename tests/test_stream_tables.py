"""Tables updated batch by batch equal a plain dictionary, and small batches leave large runs alone."""

import random

from arcflow.streaming.tables import VersionedTable


def test_batches_equal_a_dictionary_at_every_version(spark, tmp_path):
    table, want, rng = VersionedTable(spark, str(tmp_path / "t"), ["a", "b"]), {}, random.Random(4)
    assert table.read() is None
    history = []
    for batch, size in enumerate([200, 3, 2, 0, 30, 1]):
        keys = {(rng.choice([None, *range(12)]), rng.randrange(20)) for _ in range(size)}
        new = {key: None if sum(filter(None, key)) % 5 == 0 else f"{batch}" for key in keys}
        updates = spark.createDataFrame([(*k, v) for k, v in new.items()], "a int, b int, v string")
        # A batch that ran before a failure runs again.
        for _ in range(1 + batch % 2):
            table.upsert(updates, batch)
        want |= new
        history.append(dict(want))
    for version, rows in enumerate(history):
        got = [tuple(r) for r in table.read(version).collect()]
        assert len(got) == len(rows) and {(a, b): v for a, b, v in got} == rows


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ["id"])
    table.upsert(spark.range(10_000), 0)
    large = table.runs()[0]
    for batch in range(1, 9):
        table.upsert(spark.range(batch * 2_000, batch * 2_000 + 10), batch)
        runs = table.runs()
        assert runs[0] == large and sum(rows for _, rows in runs[1:]) == 10 * batch and len(runs) <= 5
    assert table.read().count() == 10_000 + 10 * 4
