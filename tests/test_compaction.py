"""Merged lake files hold the same lines, whatever happens in between."""

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from eventlake.plans import compaction as C


def write_minute(root, route, batch, window, lines):
    folder = f"{root}/output/{route}/batch_id={batch}/window_start={window}"
    os.makedirs(folder)
    with open(f"{folder}/part-0.txt", "w", newline="") as file:
        file.writelines(f"{line}\n" for line in lines)


def lake(spark, root):
    return Counter((r.route, str(r.day), r.value) for r in C.read_lake(spark, root).collect())


@pytest.fixture
def small_lake(scratch):
    """Made-up lines, some of them equal, odd or on the edge of a day."""
    write_minute(scratch, "order", "live-0", "20261203T235900Z", ['{"a":1}', '{"a":1}', '{"b":"x\\r\\u2028"}'])
    write_minute(scratch, "order", "live-0", "20261204T000000Z", ['{"a":1}', " ", ""])
    write_minute(scratch, "inventory", "7", "20261204T000000Z", ['{"é":null}'])
    return scratch


def test_lines_stay_and_late_events_join_their_day(spark, small_lake):
    before = lake(spark, small_lake)
    assert C.compact_lake(spark, small_lake).count() == 3
    assert lake(spark, small_lake) == before and sum(before.values()) == 7
    assert C.compact_lake(spark, small_lake).count() == 0
    write_minute(small_lake, "order", "live-1", "20261203T235900Z", ['{"late":1}'])
    after = before + Counter([("order", "2026-12-03", '{"late":1}')])
    assert lake(spark, small_lake) == after
    assert C.compact_lake(spark, small_lake).count() == 1 and lake(spark, small_lake) == after
    days = {(r.route, str(r.day)): (r.lines, r.files) for r in C.compacted_days(spark, small_lake).collect()}
    assert days == {("order", "2026-12-03"): (4, 1), ("order", "2026-12-04"): (3, 1), ("inventory", "2026-12-04"): (1, 1)}


def test_a_crash_before_the_commit_changes_nothing(spark, small_lake, monkeypatch):
    before = lake(spark, small_lake)
    write = DataFrameWriter.parquet

    def crash(writer, path, *args, **kwargs):
        if path.endswith("output_commits"):
            raise RuntimeError("crashed")
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", crash)
    with pytest.raises(RuntimeError):
        C.compact_lake(spark, small_lake)
    monkeypatch.undo()
    assert os.path.isdir(f"{small_lake}/output_days") and lake(spark, small_lake) == before
    C.compact_lake(spark, small_lake)
    assert lake(spark, small_lake) == before


def test_a_large_day_gets_several_files(spark, scratch):
    write_minute(scratch, "order", "a", "20261203T235900Z", [f"{n:0100d}" for n in range(200)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        C.compact_lake(spark, scratch, file_bytes=5_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    [day] = C.compacted_days(spark, scratch).collect()
    assert day.lines == 200 and 1 < day.files <= 1 + 200 * 101 // 5_000
    assert C.read_lake(spark, f"{scratch}/none").count() == 0
