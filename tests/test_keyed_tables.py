"""Keyed upserts and publishes: latest row wins, earlier results stay readable, and no stop loses stored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import keyed
from ledgerline.operators.keyed import (
    TableBusyError, append_rows, open_table, publish_table, replace_months, table_exists, upsert_by_key,
)

SCHEMA = "k string, month int, v double, seq bigint"


def _upsert(spark, path, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return upsert_by_key(spark, path, df, ["k"], [F.col("seq").desc()], "month")


def _read(spark, path):
    return sorted((r["k"], r["month"], r["v"], r["seq"]) for r in open_table(spark, path).collect())


def test_latest_wins_and_reload_changes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = [("a", 202401, 1.0, 1), ("a", 202401, None, 3), ("b", 202402, 2.0, 2)]
    _upsert(spark, path, rows)
    first = _read(spark, path)
    assert first == [("a", 202401, None, 3), ("b", 202402, 2.0, 2)]
    _upsert(spark, path, rows)
    assert _read(spark, path) == first
    assert _upsert(spark, path, []) == []


def test_split_batches_equal_one_batch(spark, scratch_dir):
    rows = [("a", 202401, 1.0, 1), ("a", 202401, 5.0, 4), ("b", 202402, 2.0, 2), ("c", 202403, 3.0, 3)]
    _upsert(spark, f"{scratch_dir}/one", rows)
    _upsert(spark, f"{scratch_dir}/two", rows[2:])
    _upsert(spark, f"{scratch_dir}/two", rows[:2])
    assert _read(spark, f"{scratch_dir}/one") == _read(spark, f"{scratch_dir}/two")


def test_lower_version_arriving_later_loses(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    _upsert(spark, path, [("a", 202401, 9.0, 10)])
    _upsert(spark, path, [("a", 202401, 1.0, 5)])
    assert _read(spark, path) == [("a", 202401, 9.0, 10)]


def stop(*_):
    raise KeyboardInterrupt  # as when the process is ended


def test_failed_publish_keeps_old_table(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    new = spark.createDataFrame([("z", 202405, 7.0, 9)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed, "_create_text", stop)
        publish_table(spark, new, path, "month")
    assert not table_exists(spark, path)
    _upsert(spark, path, [("a", 202401, 1.0, 1)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed, "_create_text", stop)
        publish_table(spark, new, path, "month")
    assert _read(spark, path) == [("a", 202401, 1.0, 1)]
    publish_table(spark, new, path, "month")
    assert _read(spark, path) == [("z", 202405, 7.0, 9)]


def test_a_list_cut_off_half_way_is_not_read(spark, scratch_dir, monkeypatch):
    path, create = f"{scratch_dir}/t", keyed._create_text
    stored, added = {("a", 202401, 1.0, 1), ("b", 202402, 2.0, 2)}, {("c", 202401, 3.0, 3), ("d", 202402, 4.0, 4)}
    _upsert(spark, path, stored)

    def half(spark_, file, text):
        create(spark_, file, text[:len(text) // 2])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed, "_create_text", half)
        _upsert(spark, path, added)
    assert set(_read(spark, path)) == stored
    _upsert(spark, path, added)
    assert set(_read(spark, path)) == stored | added


def test_a_result_taken_before_a_load_stays_readable(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    _upsert(spark, path, [("a", 202401, 1.0, 1), ("b", 202402, 2.0, 2)])
    before = open_table(spark, path)
    _upsert(spark, path, [("a", 202401, 5.0, 5)])
    publish_table(spark, before.filter("k = 'b'"), path, "month")
    assert {tuple(r) for r in before.select("k", "v").collect()} == {("a", 1.0), ("b", 2.0)}
    assert _read(spark, path) == [("b", 202402, 2.0, 2)]


def test_only_touched_months_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    _upsert(spark, path, [("a", 202401, 1.0, 1), ("b", 202402, 2.0, 2)])
    january, february = keyed.current_folders(spark, path)
    _upsert(spark, path, [("c", 202402, 3.0, 3)])
    assert january in keyed.current_folders(spark, path) and february not in keyed.current_folders(spark, path)
    replace_months(spark, path, spark.createDataFrame([], SCHEMA), "month", [202401, 202402])
    assert _read(spark, path) == [] and open_table(spark, path).columns == ["k", "month", "v", "seq"]


def test_the_second_of_two_writers_is_refused_and_changes_nothing(spark, scratch_dir, monkeypatch):
    path, create = f"{scratch_dir}/t", keyed._create_text
    _upsert(spark, path, [("a", 202401, 1.0, 1)])

    def overtaken(spark_, file, text):
        monkeypatch.setattr(keyed, "_create_text", create)
        _upsert(spark, path, [("b", 202401, 2.0, 2)])
        create(spark_, file, text)

    monkeypatch.setattr(keyed, "_create_text", overtaken)
    with pytest.raises(TableBusyError):
        _upsert(spark, path, [("c", 202401, 3.0, 3)])
    assert [row[0] for row in _read(spark, path)] == ["a", "b"]


def test_appends_count_their_rows_while_writing(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 202401, 1.0, 1), ("a", None, 1.0, 1)], SCHEMA)
    assert append_rows(rows, f"{scratch_dir}/log", "month") == 2
    assert append_rows(rows.limit(0), f"{scratch_dir}/log", "month") == 0
    assert open_table(spark, f"{scratch_dir}/log").count() == 2


def test_a_late_row_rewrites_one_bucket_of_its_month(spark, scratch_dir):
    path, rows = f"{scratch_dir}/t", [(f"k{n}", (202401, 202402, None)[n % 3], float(n), 1) for n in range(60)]
    spark.conf.set(keyed.BUCKETS_CONF, "4")
    try:
        upsert_by_key(spark, path, spark.createDataFrame(rows, SCHEMA), ["k"], [F.col("seq").desc()], "month", bucket_by="k")
    finally:
        spark.conf.unset(keyed.BUCKETS_CONF)
    before, folders = open_table(spark, path), set(keyed.current_folders(spark, path))
    assert len(folders) == 12
    # The table keeps its buckets, whatever the session says now.
    assert _upsert(spark, path, [("k3", 202401, -1.0, 2)]) == [202401]
    assert len(set(keyed.current_folders(spark, path)) - folders) == 1 and len(keyed.current_folders(spark, path)) == 12
    after = {row["k"]: row["v"] for row in open_table(spark, path).collect()}
    assert after == {f"k{n}": -1.0 if n == 3 else float(n) for n in range(60)}
    assert before.count() == 60 and before.filter("v = -1").isEmpty() and open_table(spark, path).columns == before.columns
    assert _upsert(spark, path, [("k2", None, -2.0, 2)]) == [None]
    replace_months(spark, path, spark.createDataFrame([("z", 202402, 0.0, 1)], SCHEMA), "month", [202402])
    assert open_table(spark, path).filter("month = 202402").count() == 1 and open_table(spark, path).count() == 41


def test_rows_of_a_key_with_one_month_are_moved_and_sorted_once(spark, scratch_dir):
    rows = [(f"k{n % 40}", 202401 + n % 40 % 3, float(n), n) for n in range(100)]
    landed, order = spark.createDataFrame(rows, SCHEMA), [F.col("seq").desc()]
    landed.write.parquet(f"{scratch_dir}/landed")
    plan = keyed.lay_out_latest(spark.read.parquet(f"{scratch_dir}/landed"), ["k"], order, ["month"])
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [sum(node in line for line in lines) for node in ("Exchange ", "Sort [")] == [1, 1]
    for name, once in (("once", True), ("again", False)):
        for part in (landed.filter("seq < 70"), landed.filter("seq > 30")):
            upsert_by_key(spark, f"{scratch_dir}/{name}", part, ["k"], order, "month", one_month_per_key=once)
    stored = _read(spark, f"{scratch_dir}/once")
    assert len(stored) == 40 and stored == _read(spark, f"{scratch_dir}/again")
