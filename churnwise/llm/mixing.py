"""Mixing sources to target weights by systematic sampling.

Every source has a weight and a target size in words. Each document of a
source is expected to be taken target / size times. Running sums of these
expected copies, shifted by one random offset for each source, cross a whole number once for
each copy: that fixes how often a document is taken, without drawing anything
for single documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"


def text_words() -> Column:
    """Number of words in the column text; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("bigint"), F.lit(0))


def source_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add each source's target: total size shared by weight, at most ``most`` times its own size.

    What the bound cuts off is shared anew among the others by weight, until
    no target is above its bound. Only two sums reach the driver each time.
    """
    cap = F.col("source_size").cast("double") * most
    total = float(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level, bounded = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        sums = sources.agg(
            F.count_if(full).alias("n"), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("full"), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("open")
        ).first()
        if sums["n"] == bounded or not sums["open"]:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * level))
        level, bounded = (total - sums["full"]) / sums["open"], sums["n"]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0, keys: tuple[str, ...] = ()) -> DataFrame:
    """How often to take each document so that sources reach their target sizes.

    Sources, in code point order with null last, get the ``weights`` in turn.
    Returns one row for each input row: doc_id, source, size (words),
    source_size, target, copies and taken (copies * size). Within a source,
    documents are lined up by size, so that long and short ones are taken
    evenly and the words taken stay near the target. Each source's offset, from
    0 up to 1, is a hash of its name and ``seed``: another seed gives another
    mix, the same seed the same one.

    Null and empty texts have size 0 and count as documents of their source.
    Repeated rows are taken on their own. An empty table gives an empty
    result. Columns named in ``keys`` are returned as well, to tell rows with
    the same doc_id apart; others are neither read nor returned.
    """
    sized = docs.select(F.col("doc_id").cast("bigint"), "source", text_words().alias("size"), *keys)
    order = [F.col("source").asc_nulls_last(), *(F.col(name).asc() for name in ("size", "doc_id", *keys))]
    lined = stored(numbered(sized, order, "mixing-order", "place"), "mixing-places")
    found = lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("source_start"))
    ranked = numbered(found, [F.col("source").asc_nulls_last()], "mixing-sources", "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    targets = source_targets(stored(ranked.withColumn("weight", weight), "mixing-weights"), most)

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("place") - F.col("source_start")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / F.lit(1 << 32)
    crossed = lambda upto: F.floor(upto * ratio + offset)
    copies = F.least(crossed(place + 1) - crossed(place), F.lit(most))
    return (
        lined.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies.cast("bigint"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keys)
    )
