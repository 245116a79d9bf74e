"""The streamed usage table follows the latest delivery in any order, with stops in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests import snapshot_model as model
from tests.conftest import assert_same_rows
from usagelens.schema import LANDING_SCHEMA
from usagelens.sources.tables import read_landing
from usagelens.streaming import current
from usagelens.streaming.arrivals import read_delivery_stream


def body(*entities: str) -> str:
    entries = ", ".join(f'"{e}": {{"Raw count": {i + 1}}}' for i, e in enumerate(entities))
    return f'{{"info": {{"number of battles": 4}}, "data": {{{entries}}}}}'


def expected(deliveries: list[tuple]) -> list[tuple]:
    latest = {}
    for row in sorted(deliveries, key=lambda r: (r[2], r[0])):
        if "/" not in row[1] and row[1].endswith(".json"):
            latest[row[1]] = row
    return [(r[0], e["entity"], e["raw_count"], path) for path, r in latest.items() for e in model.load_rows(path, r[4])]


def found(table) -> list[tuple]:
    return [(r["delivery_id"], r["entity"], r["raw_count"], r["source_file"]) for r in table.collect()]


def made_up_deliveries() -> list[tuple]:
    """Invented for the test: corrections, a file that becomes empty, equal arrival times, odd names."""
    day = [dt.datetime(2024, 2, d) for d in range(1, 9)]
    return [
        (1, "2024-01_a.json", day[0], 1, body("A", "B")),
        (2, "2024-01_a.json", day[3], 1, body("A", "C")),
        (3, "2024-01_b.json", day[1], 1, body("A", "A")),
        (4, "2024-01_b.json", day[2], 1, ""),
        (5, "_unnamed.json", day[1], 1, body("D")),
        (6, "_unnamed.json", day[1], 1, body("E")),
        (7, "sub/2024-01_a.json", day[5], 1, body("F")),
        (8, "50% + x.json", day[1], 1, body("G")),
        (9, "2024-02_c.json", day[4], 1, body("H")),
    ]


@pytest.mark.parametrize("order", [[1, 3, 5, 8, 2, 4, 6, 7, 9], [9, 7, 6, 4, 2, 8, 5, 3, 1]])
def test_any_order_and_repeated_batches(spark, order):
    rows = {r[0]: r for r in made_up_deliveries()}
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "usage")
    for i in range(0, len(order), 3):
        batch = spark.createDataFrame([rows[k] for k in order[i : i + 3]], LANDING_SCHEMA)
        current.replace_outdated(spark, batch, table)
        seen = [rows[k] for k in order[: i + 3]]
        assert_same_rows(found(current.read_current_table(spark, table)), expected(seen))
        # A batch that was stopped after its write runs again.
        current.replace_outdated(spark, batch, table)
        assert_same_rows(found(current.read_current_table(spark, table)), expected(seen))


def test_stream_of_deliveries(spark, sf0001):
    deliveries = [tuple(r) for r in read_landing(spark, sf0001).collect()]
    root = tempfile.mkdtemp(prefix="current-stream-")
    source, table, checkpoint = (os.path.join(root, name) for name in ("in", "usage", "checkpoint"))
    for part in (deliveries[1::2], deliveries[::2]):
        spark.createDataFrame(part, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = current.stream_current_table(spark, read_delivery_stream(spark, source), table, checkpoint)
    assert_same_rows(found(got), expected(deliveries))


def test_stream_of_real_files(spark):
    root = tempfile.mkdtemp(prefix="current-files-")
    source, table, checkpoint = (os.path.join(root, name) for name in ("in", "usage", "checkpoint"))
    os.makedirs(os.path.join(source, "sub"))

    def write(name: str, text: str) -> None:
        with open(os.path.join(source, name), "w", encoding="utf-8") as file:
            file.write(text)

    def load() -> list[tuple]:
        got = current.stream_current_table(spark, current.read_file_stream(spark, source), table, checkpoint)
        return sorted((r["source_file"], r["entity"]) for r in got.collect())

    write("2024-01_a b.json", body("A", "é"))
    write("2024-01_empty.json", "")
    write("notes.txt", body("N"))
    write("sub/2024-01_s.json", body("S"))
    first = [("2024-01_a b.json", "A"), ("2024-01_a b.json", "é")]
    assert load() == first
    write("2024-02_c.json", body("C"))
    assert load() == [*first, ("2024-02_c.json", "C")]
    assert load() == [*first, ("2024-02_c.json", "C")]
