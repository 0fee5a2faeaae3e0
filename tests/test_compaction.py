"""Merging small files keeps every row, also after a stop. All lines are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.plans import jobs
from churnwise.sources import compaction, versions
from churnwise.sources import partitioned as part
from compare import assert_same_rows


def _table(spark, path, deliveries=4):
    """Lines of three days and without a time, added in several appends as streams do."""
    for n in range(deliveries):
        lines = [(i, i, f"1/{i % 3 + 1}/2024 9:00" if i % 4 else "bad", f"u{i}", n, i, 1.0, "S", "c") for i in range(24)]
        raw = spark.createDataFrame(lines, schemas.ACTIVITY_LINES)
        acts = jobs.ingest.with_calendar_keys(jobs.ingest.normalize_activities(raw)).select(*schemas.ACTIVITIES.names)
        acts.coalesce(1).write.mode("append").partitionBy(*schemas.PARTITION_KEYS).parquet(path)
    return part.read_activities(spark, path).collect()


def test_small_files_merge_and_a_second_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "acts")
    rows = _table(spark, path)
    found = compaction.compact_activities(spark, path).collect()
    assert sorted((r.day or "", r.rows, r.files_before, r.files_after) for r in found) == [("", 24, 4, 1), ("1", 24, 4, 1), ("2", 24, 4, 1), ("3", 24, 4, 1)]
    assert_same_rows(part.read_activities(spark, path).collect(), rows)
    files = set(part.read_activities(spark, path).inputFiles())
    again = compaction.compact_activities(spark, path).collect()
    assert all(r.files_before == r.files_after == 1 for r in again) and set(part.read_activities(spark, path).inputFiles()) == files


def test_large_days_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "acts")
    rows = _table(spark, path, 8)
    day = compaction.day_files(spark, path).agg(F.max("bytes")).first()[0]
    found = compaction.compact_activities(spark, path, target_bytes=day // 2 + 1).collect()
    assert all(1 <= r.files_after <= 2 and r.files_before == 8 for r in found)
    assert_same_rows(part.read_activities(spark, path).collect(), rows)


def test_a_day_that_a_stop_left_out_comes_back_and_a_correction_stays(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "acts")
    _table(spark, path)
    put_in_use = versions.use

    def stopped(spark, root, version):
        if version == compaction.NONE:
            raise RuntimeError("stopped")
        return put_in_use(spark, root, version)

    monkeypatch.setattr(versions, "use", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact_activities(spark, path)
    monkeypatch.undo()
    # As if the stop had come after day 2 was removed and before its merged files arrived.
    (tmp_path / "acts" / "year=2024" / "month=1" / "day=2").rename(tmp_path / "lost")
    fix = spark.createDataFrame([(1, 1, "1/1/2024 9:00", "u1", 1, 5, 1.0, "S", "c")], schemas.ACTIVITY_LINES)
    jobs.ingest_activities(spark, fix, path)
    found = compaction.compact_activities(spark, path).collect()
    assert sorted((r.day or "", r.rows) for r in found) == [("", 24), ("1", 1), ("2", 24), ("3", 24)]
