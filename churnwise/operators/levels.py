"""Levels of categorical predictors, kept as a table however many there are.

Each training level gets its code (its place in code-point order) and its
churn rate in the training rows. The tree reads the rate: for two classes, the
best split of a factor separates its levels in the order of their rates, so a
factor takes one number however many levels it has. Levels with few training
rows, nulls and levels unseen in training share one pooled rate, so that the
tree can't learn single customers by heart.

Rates are also stored without the rows of each cross-validation fold, so that
held-out rows never shape what they are judged by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_ROWS = 20  # training rows that a level needs for a churn rate of its own
LEVELS_SCHEMA = "column_name string, level string, code int, rows bigint, rates array<double>"

_PLACE_BITS = 33  # monotonically_increasing_id counts a task's rows in its lower bits


@dataclass
class Factor:
    """What one categorical column needs besides its levels."""

    levels: int  # number of training levels; also the code of nulls and unseen levels
    other_rates: list[float]  # pooled churn rate over all training rows, then without each fold


def _paired(df: DataFrame, cols, *carried: Column) -> DataFrame:
    """One row per input row and categorical column: column_name, level and what is ``carried``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
    return df.select(F.explode(pairs).alias("_pair"), *carried).select("_pair.*", "*").drop("_pair")


def factor_levels(train: DataFrame, cols) -> DataFrame:
    """Each categorical column's non-null levels with their row counts."""
    return _paired(train, cols).where("level IS NOT NULL").groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def _coded(levels: DataFrame, path: str) -> DataFrame:
    """Add ``code``, each level's place within its column, by a sort that is spread over all tasks.

    Sorted rows are stored at ``path`` with their place in their task. Where
    each task's part of a column starts follows from one count for each task.
    """
    order = ["column_name", "level"]
    ordered = levels.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    ordered = levels.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", _PLACE_BITS))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("column_name", "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    return ordered.join(starts, ["column_name", "_part"]).withColumn("code", (F.col("_start") + F.col("_id") - F.col("_first")).cast("int"))


def store_levels(train: DataFrame, path: str, cols, label: str, fold: Column, folds: int) -> dict[str, Factor]:
    """Write the level table of the training rows to ``path``; return the facts about each column.

    The table holds each level's code, training rows and churn rates: over all
    rows first, then without each of the ``folds``. A rate is null where fewer
    than ``LEAST_ROWS`` rows are left.
    """
    spark = train.sparkSession
    parts = [F.lit(True)] + [F.col("_fold") != f for f in range(folds)]
    counted = (
        _paired(train, cols, F.col(label).alias("_churn"), F.coalesce(fold, F.lit(0)).alias("_fold"))
        .groupBy("column_name", "level")
        .agg(F.array(*[F.count_if(p) for p in parts]).alias("n"), F.array(*[F.count_if(p & (F.col("_churn") == 1)) for p in parts]).alias("churners"))
    )
    coded = _coded(counted.where("level IS NOT NULL"), f"{path}-sorted")
    rates = F.transform("n", lambda n, i: F.when(n >= LEAST_ROWS, F.get("churners", i) / n))
    coded.select("column_name", "level", "code", F.get("n", F.lit(0)).alias("rows"), rates.alias("rates")).write.mode("overwrite").parquet(path)

    # Nulls are few rows per column; rare levels are pooled where they are stored.
    missing = counted.where("level IS NULL").select("column_name", "level", "n", "churners")
    stored = spark.read.parquet(f"{path}-sorted").select("column_name", "level", "n", "churners").unionByName(missing)

    def total(name: str, i: int, pooled: bool) -> Column:
        x = F.get(name, F.lit(i))
        return F.sum(F.when(F.col("level").isNull() | (F.get("n", F.lit(i)) < LEAST_ROWS), x) if pooled else x)

    sums = [total(name, i, pooled) for i in range(folds + 1) for pooled in (True, False) for name in ("churners", "n")]
    found = stored.groupBy("column_name").agg(F.count("level").alias("levels"), F.array(*[F.coalesce(s, F.lit(0)) for s in sums]).alias("sums"))
    factors = {c: Factor(0, [0.0] * (folds + 1)) for c in cols}
    for row in found.collect():  # one row per categorical column
        fours = [row.sums[i : i + 4] for i in range(0, len(row.sums), 4)]
        factors[row.column_name] = Factor(row.levels, [(a / b if b else c / d if d else 0.0) for a, b, c, d in fours])
    return factors


def read_levels(df: DataFrame, path: str) -> DataFrame:
    """The level table at ``path``, in the session of ``df``."""
    return df.sparkSession.read.schema(LEVELS_SCHEMA).parquet(path)


def with_levels(df: DataFrame, levels: DataFrame, cols, **added: str) -> DataFrame:
    """Left join each categorical column with its levels; keeps every row of ``df``.

    ``added`` names what to take from the level table and under which pattern,
    such as ``code="{}_code"``; it is null for nulls and unseen levels.
    """
    for c in cols:
        own = levels.where(F.col("column_name") == c)
        own = own.select(F.col("level").alias("_level"), *[F.col(k).alias(pattern.format(c)) for k, pattern in added.items()])
        df = df.join(own, F.col(c) == F.col("_level"), "left").drop("_level")
    return df


def encode_factors(df: DataFrame, levels: DataFrame, factors: dict[str, Factor], cols) -> DataFrame:
    """Adds ``<column>_code`` for each factor: its level's place, or the number of levels if it has none."""
    coded = with_levels(df, levels, cols, code="{}_code")
    return coded.withColumns({f"{c}_code": F.coalesce(f"{c}_code", F.lit(factors[c].levels)) for c in cols})
