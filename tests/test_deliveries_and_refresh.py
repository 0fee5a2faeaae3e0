"""Activity tables that take late, corrected and streamed lines; drift between scoring runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import reporting
from churnwise.plans import jobs
from churnwise.sources import partitioned as part
from churnwise.streaming import jobs as S


def _lines(spark, rows):
    """Made-up lines from (row number, day of January, quantity)."""
    full = [(n, n, f"1/{day}/2024 9:00" if day else "bad", "u1", 1, q, 1.0, "S1", "c") for n, day, q in rows]
    return spark.createDataFrame(full, schemas.ACTIVITY_LINES)


def _content(df):
    return sorted((r["day"] or "", r["quantity"]) for r in df.collect())


def test_streamed_table_takes_corrections_and_later_batches(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))

    def arrive(name, rows):
        _lines(spark, rows).write.parquet(f"{landing}/{name}")
        S.stream_ingest_activities(S.read_line_stream(spark, landing), table, checkpoint).awaitTermination()

    arrive("a", [(1, 1, 10), (2, 2, 20), (3, None, 30)])
    jobs.ingest_activities(spark, _lines(spark, [(2, 2, 21)]), table)
    arrive("b", [(4, 2, 40), (5, 3, 50), (6, None, 60)])
    expected = [("", 30), ("", 60), ("1", 10), ("2", 21), ("2", 40), ("3", 50)]
    assert _content(part.read_activities(spark, table)) == expected


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    write = S._day_writer(table, str(tmp_path / "staging"))
    batches = [_lines(spark, rows) for rows in ([(1, 1, 10)], [(2, 1, 20), (3, 2, 30)])]
    for batch_id in (0, 1, 1):
        acts = jobs.ingest.with_calendar_keys(jobs.ingest.normalize_activities(batches[batch_id]))
        write(acts.select(*schemas.ACTIVITIES.names), batch_id)
    assert _content(part.read_activities(spark, table)) == [("1", 10), ("1", 20), ("2", 30)]


def test_a_delivery_sent_again_replaces_its_earlier_load(spark, tmp_path):
    path = str(tmp_path / "table")
    jobs.load_delivery(spark, _lines(spark, [(1, 1, 10), (2, 2, 20)]), 0, path)
    jobs.load_delivery(spark, _lines(spark, [(3, 1, 30), (4, 3, 40)]), 1, path)
    out = jobs.load_delivery(spark, _lines(spark, [(3, 1, 31), (5, None, 50)]), 1, path)
    assert _content(out) == [("", 50), ("1", 10), ("1", 31), ("2", 20)]
    assert out.where("delivery = 1").count() == 2


def test_prediction_drift(spark):
    before = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("c", 1)], "user_id string, pred int")
    after = spark.createDataFrame([("a", 1), ("b", 1), ("d", 0), ("e", 0)], "user_id string, pred int")
    got = {tuple(r) for r in reporting.prediction_drift(before, after).collect()}
    assert got == {(1, 1, 1, False), (0, 1, 1, True), (1, None, 1, False), (None, 0, 2, False)}
