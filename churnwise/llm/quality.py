"""Quality filtering by importance resampling.

Two generative models, each a table of hashed byte n-gram frequencies,
describe good text (labelled documents) and the raw corpus (all documents). A
document's importance weight is the ratio of its probabilities under the two.
Documents are drawn without replacement in proportion to their weights: each
gets Gumbel noise on its log weight, and the highest ones are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored
from churnwise.llm.words import text_chunks

BUCKETS = 1 << 16
ORDER = 4


class Resampler(NamedTuple):
    """What scoring needs: each n-gram bucket's log ratio, and the decision level."""

    log_ratio: np.ndarray
    level: float


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that ends at each byte; a text's first ones reach into the text before."""
    grams = data.astype(np.uint32)
    for back in range(1, ORDER):
        grams[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in a column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, _ in text_chunks(batch.column(0)):
                total += np.bincount(gram_buckets(data), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_weight(log_ratio: np.ndarray) -> Column:
    """Each text's mean log ratio per n-gram, times the square root of their number.

    The root keeps long texts from winning by length alone, and still trusts
    long texts more than short ones. A null or empty text has weight 0.
    """

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.zeros(len(texts))
            for first, data, starts in text_chunks(texts):
                sums = np.concatenate([[0.0], np.cumsum(log_ratio[gram_buckets(data)])])
                skip = np.minimum(starts[:-1] + ORDER - 1, starts[1:])
                n = starts[1:] - skip
                found[first : first + len(n)] = (sums[starts[1:]] - sums[skip]) / np.sqrt(np.maximum(n, 1))
            yield pa.array(found)

    return F.arrow_udf(weigh, "double")("text")


def fit_resampler(docs: DataFrame, labels: DataFrame, labelled: int = 6000) -> Resampler:
    """Learn both models: raw text from all documents, good text from labelled ones.

    At most ``labelled`` labelled documents, chosen by a hash of doc_id, are
    used. Those with quality 1 that aren't toxic are good text. The decision
    level separates them from the others of the sample with the fewest
    mistakes, where losing a good document counts five times as much as
    keeping a bad one. Without good or other labelled texts, all are kept.
    """
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), good.alias("_good"))
    chosen = F.broadcast(stored(chosen.orderBy(F.xxhash64("_id"), "_id", "_good").limit(labelled), "quality-labels"))
    sample = stored(docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).select("text", "_good"), "quality-sample")
    raw, target = gram_counts(docs.select("text")), gram_counts(sample.where("_good").select("text"))
    if not target.any():
        return Resampler(np.zeros(BUCKETS), -np.inf)
    share = (target + 0.5) / (target.sum() + 0.5 * BUCKETS)
    log_ratio = np.log(share) - np.log((raw + 0.5) / (raw.sum() + 0.5 * BUCKETS))
    seen = sample.select("_good", log_weight(log_ratio).alias("w")).toArrow()
    is_good, weight = seen["_good"].to_numpy(), seen["w"].to_numpy()
    order = np.argsort(weight, kind="stable")
    mistakes = np.cumsum(np.where(is_good[order], 5, -1))
    cut = int(mistakes.argmin())
    if mistakes[cut] >= 0:
        return Resampler(log_ratio, -np.inf)
    above = weight[order[cut + 1]] if cut + 1 < len(order) else weight[order[cut]] + 1
    return Resampler(log_ratio, float(weight[order[cut]] + above) / 2)


def gumbel(seed: int) -> Column:
    """Standard Gumbel noise, fixed for each doc_id."""
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(draw))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, found by counting in ever narrower ranges.

    Each pass counts at most 4,096 ranges, so any k takes a few passes.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while high > low:
        width = (high - low) / 4096
        if low + width == low:
            break
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(4095))
        counts = dict(keys.where(F.col("key").between(low, high)).groupBy(place).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                break
            above += counts[at]
        inside = keys.where(F.col("key").between(low, high) & (place == at)).agg(F.min("key"), F.max("key")).first()
        low, high = inside
    return low


def sampling(docs: DataFrame, model: Resampler, keep: int | None = None, seed: int = 1) -> tuple[Column, Column, Column]:
    """Each document's log weight, its noisy sampling key, and whether the weighted draw keeps it.

    The columns apply to ``docs``. ``keep`` documents are drawn; by default as
    many as have a log weight above the model's level. Another ``seed`` gives
    another draw. Documents tied at the end of the draw are all kept.
    Null and empty texts have weight 0 and are never kept.
    """
    weight = log_weight(model.log_ratio)
    key = weight + gumbel(seed)
    there = F.length(F.coalesce("text", F.lit(""))) > 0
    keys = stored(docs.where(there).select(key.alias("key"), weight.alias("weight")), "quality-keys")
    if keep is None:
        keep = keys.where(F.col("weight") > float(model.level)).count()
    least = kth_largest(keys, min(keep, keys.count())) if keep and not keys.isEmpty() else float("inf")
    return weight, key, there & (key >= F.lit(float(least)))
