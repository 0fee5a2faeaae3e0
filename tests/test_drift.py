"""Drift between two feature tables against plain Python. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators.drift import PREDICTORS, feature_drift


def _rows(spark, numbers, texts):
    """Feature rows with a recency and an address; everything else is null."""
    rows = spark.createDataFrame(list(zip(numbers, texts, strict=True)), "recency int, address string")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FEATURES])


def _expected(then, now, text):
    a, b = ([x for x in side if x is not None] for side in (then, now))
    if text:
        return sum(abs(a.count(x) / len(a) - b.count(x) / len(b)) for x in {*a, *b}) / 2
    return max(abs(sum(y <= x for y in a) / len(a) - sum(y <= x for y in b) / len(b)) for x in {*a, *b})


def test_drift_equals_plain_python(spark, tmp_path):
    draw = random.Random(4)
    sides = [([draw.choice([None, *range(i, 40)]) for _ in range(300)], [draw.choice([None, "", "A", "B", "C"[:i]]) for _ in range(300)]) for i in (0, 9)]
    found = {r.column_name: r for r in feature_drift(*[_rows(spark, *side) for side in sides], str(tmp_path / "drift")).collect()}
    assert sorted(found) == sorted(PREDICTORS)
    for i, name in enumerate(("recency", "address")):
        then, now = sides[0][i], sides[1][i]
        assert found[name].drift == pytest.approx(_expected(then, now, i == 1))
        assert found[name].missing_then == pytest.approx(then.count(None) / 300) and found[name].missing_now == pytest.approx(now.count(None) / 300)
    assert found["gender"].drift is None and found["gender"].missing_now == 1


def test_equal_and_empty_sides(spark, tmp_path):
    rows = _rows(spark, [1, 2, 2, None], ["a", "b", None, "b"])
    equal = {r.column_name: r.drift for r in feature_drift(rows, rows, str(tmp_path / "equal")).collect()}
    assert equal["recency"] == equal["address"] == 0
    empty = feature_drift(rows.limit(0), rows, str(tmp_path / "empty")).collect()
    assert len(empty) == len(PREDICTORS) and all(r.drift is None and r.missing_then is None for r in empty)
