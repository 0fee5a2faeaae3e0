"""Reading input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the plan: later steps start from the files, so that they neither
    compute ``df`` again nor depend on the executors that did.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_small(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, for working tables far smaller than the input: two files for each core."""
    return stored(df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism), name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame, key: str) -> DataFrame:
    """Add the column ``key``, a number of its own for each row that stays the same whenever the rows are read.

    Rows straight from Parquet files are numbered by file and place there,
    without storing them again; a file may hold 2**36 rows. Others are stored
    with a number.
    """
    file, place = free_name(df, "_file"), free_name(df, "_place")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return stored(df.withColumn(key, F.monotonically_increasing_id()), "row-keys")
    names = placed.select(file).distinct()
    files = stored_small(names.select(file, F.row_number().over(Window.orderBy(file)).alias(key)), "row-files")
    number = F.shiftleft(F.col(key).cast("bigint"), 36) + F.col(place)
    return placed.join(files, file).select(*[placed[column] for column in df.columns], number.alias(key))


def numbered(df: DataFrame, order: list[Column], name: str, number: str) -> DataFrame:
    """Number all rows from 0 in the given order, without sorting them in one task.

    Rows are dealt into ranges and stored with their range; each range is
    numbered on its own and starts where the ranges before it end.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_place", place).join(starts, "_range")
        .withColumn(number, F.col("_start") + F.col("_place") - 1)
        .drop("_range", "_place", "_start")
    )


def with_ids(ids: pa.Array, rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """A batch of ``rows`` with the column ``doc_id`` before them."""
    found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(columns.values())]
    return pa.RecordBatch.from_arrays([ids, *found], names=["doc_id", *columns])


def whole_groups(batches: Iterator[pa.RecordBatch], apart: list[str], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted rows into tables that hold groups of equal ``keys`` in full and one value of ``apart`` each."""

    def changes(table: pa.Table, names: list[str]) -> np.ndarray:
        new = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for name in names:
            values = table.column(name).combine_chunks()
            new |= np.asarray(pc.not_equal(values[1:], values[:-1]))
        return np.flatnonzero(new) + 1

    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> Iterator[pa.Table]:
        edges = [0, *changes(table, apart).tolist(), table.num_rows]
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if hi > lo:
                yield table.slice(lo, hi - lo)

    for batch in batches:
        own = changes(pa.Table.from_batches([batch]), keys)
        if held and batch.num_rows and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys) and not len(own):
            held.append(batch)  # one group goes on
            continue
        last = int(own[-1]) if len(own) else 0
        if held or last:
            yield from cut(pa.Table.from_batches([*held, batch.slice(0, last)]))
        held = [batch.slice(last)] if batch.num_rows > last else []
    if held:
        yield from cut(pa.Table.from_batches(held))
