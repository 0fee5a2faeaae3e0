"""Links between similar sets of shingles, found within groups of candidates.

Groups may be of any size and may hold many copies of one text. First, one
member of each group is compared with all others: the one that is in most
groups, which most copies resemble. That joins nearly all that belongs
together. Groups whose members are joined are done. In the others, all pairs
of members that are not joined yet are compared, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import components, relabelled
from churnwise.llm.tables import stored, whole_groups

CELL = 1 << 19  # shingles of the documents that one cell compares with each other
STARS = 2  # how often one member is compared with all others
LINK = "a bigint, b bigint"

#: Takes the registers of a cell's documents; gives a function of some of them and one more that says which may be similar to it.
Filter = Callable[[np.ndarray], Callable[[np.ndarray, int], np.ndarray]]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    if min(len(a), len(b)) * 100 < max(len(a), len(b)) * percent:
        return False
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    both = int((a[at] == b).sum())
    return both * 100 >= (len(a) + len(b) - both) * percent


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def star_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among pairs (doc_id, center); rows of one center follow each other, which holds its set once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center, own = None, None
        for batch in batches:
            found = []
            rows = zip(batch.column("center").to_pylist(), batch.column("doc_id").to_pylist(), _sets(batch.column("shingles")), strict=True)
            for c, doc, shingles in rows:
                if doc == c:  # sorted before those that ask
                    center, own = c, shingles
                elif center == c and similar(own, shingles, percent):
                    found.append((doc, c))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    # A center with very many askers is dealt to several tasks, each with its set.
    parts = pairs.groupBy("center").agg(F.ceil(F.count(F.lit(1)) / 1000).alias("parts"))
    asking = pairs.join(parts, "center").select("center", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    asked = parts.select("center", F.col("center").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    rows = asking.unionAll(asked).join(sets.select("doc_id", "shingles"), "doc_id").repartition("center", "part")
    return rows.sortWithinPartitions("center", "part", F.col("doc_id") != F.col("center")).select("center", "doc_id", "shingles").mapInArrow(compare, LINK)


def in_cells(groups: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """Members of each group beside each other, in cells (key, i, j) of about ``size`` shingles at most, with their rows of ``sets``.

    Every two members meet in a cell; where i and j differ, it is for members of different parts.
    """
    parts = groups.groupBy("key").agg(F.ceil(2 * F.sum("n_shingles") / size).alias("parts"))
    dealt = groups.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    # Each part meets itself if it is the only one, else every other part and its own.
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    cells = cells.select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "doc_id", "root")
    return cells.join(sets, "doc_id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def cell_links(groups: DataFrame, sets: DataFrame, percent: int, likely: Filter | None) -> DataFrame:
    """Links that join what is not joined yet, from all pairs within each group (key, doc_id, n_shingles, root)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["key", "i", "j"]
        for cell in whole_groups(batches, keys, keys):
            docs, roots = cell.column("doc_id").to_pylist(), np.asarray(cell.column("root")).copy()
            shingles = _sets(cell.column("shingles"))
            sizes = np.array([len(s) for s in shingles])
            part = np.asarray(cell.column("part"))
            across = cell.column("i")[0] != cell.column("j")[0]
            may_link = likely(np.stack([np.frombuffer(x, "<u2") for x in cell.column("registers").to_pylist()])) if likely else None
            found = []
            for k in range(1, len(docs)):
                open_pairs = (roots[:k] != roots[k]) & (np.minimum(sizes[:k], sizes[k]) * 100 >= np.maximum(sizes[:k], sizes[k]) * percent)
                if across:
                    open_pairs &= part[:k] != part[k]
                others = np.flatnonzero(open_pairs)
                if may_link and len(others):
                    others = others[may_link(others, k)]
                for o in others.tolist():
                    if roots[o] != roots[k] and similar(shingles[o], shingles[k], percent):
                        found.append((docs[o], docs[k]))
                        roots[roots == roots[o]] = roots[k]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return in_cells(groups, sets, CELL).mapInArrow(compare, LINK)


def apart(groups: DataFrame) -> DataFrame:
    """Groups that hold more than one root."""
    mixed = groups.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("key")
    return groups.join(mixed, "key")


def linked(
    groups: DataFrame, sets: DataFrame, percent: int, likely: Filter | None = None, known: DataFrame | None = None, stars_only: bool = False,
    narrowed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Components of the links between documents that share a group: node, root; None without links.

    ``groups`` has key, doc_id and n_shingles; ``sets`` has doc_id, shingles
    and, if ``likely`` reads them, registers. Every pair that shares a group and is similar ends up in
    one component, as it is either compared or joined through others. With
    ``stars_only``, only comparisons with centers are made: a quick first
    round, whose components a later one takes as ``known``. ``narrowed`` may
    leave out members of groups without a similar one before all pairs are compared.
    """
    popular = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("popular"))
    groups = groups.join(popular, "doc_id").withColumn("root", F.col("doc_id"))
    links, roots = None, known
    if known is not None:
        links, groups = known.select(F.col("node").alias("a"), F.col("root").alias("b")), relabelled(groups, ["root"], known)
    groups = stored(groups, "link-groups")
    for star in range(STARS if stars_only else STARS + 1):
        if groups.isEmpty():
            break
        if star < STARS:
            # Members of the largest component have a center already; it is the turn of the others.
            best = F.max(F.struct("popular", (-F.col("doc_id")).alias("order"), "root")).alias("best")
            centers = groups.groupBy("key").agg(best).select("key", (-F.col("best.order")).alias("center"), F.col("best.root").alias("center_root"))
            met = groups.join(centers, "key").where("root <> center_root").select("doc_id", "center").distinct()
            new = star_links(stored(met, "link-pairs"), sets, percent)
        else:
            groups = groups.drop("popular")
            new = cell_links(narrowed(groups) if narrowed else groups, sets.drop("parities"), percent, likely)
        new = stored(new, "links")
        if not new.isEmpty():
            links = new if links is None else links.unionAll(new)
            roots = components(links)
            groups = relabelled(groups.withColumn("root", F.col("doc_id")), ["root"], roots)
        if star < STARS:
            led = centers.select(F.col("center").alias("doc_id"), "key")
            groups = groups.join(led.withColumn("_led", F.lit(0)), ["key", "doc_id"], "left").withColumn("popular", F.coalesce("_led", "popular")).drop("_led")
            groups = stored(apart(groups), "link-groups")
    return roots
