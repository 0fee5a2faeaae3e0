"""Language-model scores of texts: word pairs with Katz backoff.

A word's probability after another one comes from their pair's count, reduced
by a Good-Turing discount. What the discounts free goes to words never seen
after that one, in proportion to their own frequency; a backoff weight for each
context makes the probabilities add up to one.

Word pairs are dealt to tasks by their first word (very frequent first words by
both), so counts, contexts and the texts that need them meet without a row for
each pair. Pairs travel sorted, as compressed differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored
from churnwise.llm.words import mixed, word_chunks
from churnwise.session import new_run_folder

START, END = 0, 1  # ids of the places before and after a text
ID_BITS = np.uint64((1 << 48) - 1)
LARGEST_DISCOUNTED = 5
#: What a pair with a larger count gives up, so that every context has something to share out.
LEAST_DISCOUNT = 0.01
ADDED = 0.1  # to each word's count in the distribution of single words
FREQUENT = 1 / 500  # share of all words from which a first word's pairs are spread over tasks
TOKENS_AT_ONCE = 1_500_000  # word pairs that are sorted together


class Tokens(NamedTuple):
    """All word pairs of some neighbouring rows: the text, and ids of the first and second word."""

    first: int
    text: np.ndarray
    before: np.ndarray
    word: np.ndarray


def token_chunks(texts: pa.Array) -> Iterator[Tokens]:
    """Word pairs of a string column; each text also has an end, and its first word follows the start."""
    for first, hashes, starts in word_chunks(texts):
        n = len(starts) - 1
        text = np.repeat(np.arange(n), np.diff(starts) + 1)
        last = starts[1:] + np.arange(n)
        word = np.full(len(text), END, np.uint64)
        inner = np.ones(len(text), bool)
        inner[last] = False
        word[inner] = (hashes & ID_BITS) | np.uint64(2)
        before = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
        before[starts[:-1] + np.arange(n)] = START
        yield Tokens(first, text, before, word)


def joined(chunks: Iterator[Tokens]) -> Iterator[Tokens]:
    """Join neighbouring chunks up to TOKENS_AT_ONCE word pairs, as larger ones pack better."""

    def one() -> Tokens:
        text = np.concatenate([t.text + (t.first - held[0].first) for t in held])
        return Tokens(held[0].first, text, np.concatenate([t.before for t in held]), np.concatenate([t.word for t in held]))

    held: list[Tokens] = []
    for tokens in chunks:
        if held and sum(len(t.text) for t in held) + len(tokens.text) > TOKENS_AT_ONCE:
            yield one()
            held = []
        held.append(tokens)
    if held:
        yield one()


def packed(values: np.ndarray) -> bytes:
    """Compress numbers by their bytes' places, as high bytes are mostly alike."""
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.zeros(1, values.dtype))


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Ids of all words that make up at least FREQUENT of the corpus; at most 2 / FREQUENT of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in token_chunks(batch.column("text")):
                ids, n = np.unique(tokens.before, return_counts=True)
                often = n >= FREQUENT / 2 * len(tokens.before)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(ids[often], ID_BITS + np.uint64(1)).astype(np.int64)), pa.array(np.append(n[often], len(tokens.before)))], names=["word", "n"]
                )

    counts = stored(texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = counts.where(F.col("word") == int(ID_BITS) + 1).first()
    if total is None:
        return np.zeros(0, np.uint64)
    found = counts.where((F.col("n") >= FREQUENT / 2 * total.n) & (F.col("word") <= int(ID_BITS))).select("word").orderBy("word").toArrow()
    return found["word"].to_numpy().astype(np.uint64)


def training_counts(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of some sorted word ids comes first in a pair of a training text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for tokens in token_chunks(batch.column("text")):
                at = np.minimum(np.searchsorted(words, tokens.before), len(words) - 1)
                total += np.bincount(at[words[at] == tokens.before], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["place", "n"])

    found = np.zeros(len(words), np.int64)
    if len(words):
        for place, n in texts.where("learn").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
            found[place] = n
    return found


def dealt_pairs(texts: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """One row for each chunk of texts and part: that part's word pairs, sorted and packed.

    The first part's row also has the texts' doc_ids.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 20
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for first, text, before, word in joined(token_chunks(batch.column("text"))):
                at = np.minimum(np.searchsorted(frequent, before), max(len(frequent) - 1, 0))
                spread = frequent[at] == before if len(frequent) else np.zeros(len(before), bool)
                part = mixed(np.where(spread, before ^ mixed(word), before)) % np.uint64(parts)
                order = np.lexsort((text, word, before, part))
                ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
                n = int(text[-1]) + 1
                own = packed(learn[first : first + n].astype(np.uint8))
                ids = pa.array([batch.column("doc_id").slice(first, n).to_pylist()] + [None] * (parts - 1), pa.list_(pa.int64()))
                rows = [[packed(steps(x[order[lo:hi]])) for x in (before, word, text.astype(np.int32))] for lo, hi in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array(np.full(parts, chunk)), pa.array([own] * parts), *[pa.array([r[i] for r in rows], pa.binary()) for i in range(3)], ids],
                    names=["part", "chunk", "learn", "before", "word", "text", "doc_ids"],
                )
                chunk += 1

    return texts.mapInArrow(deal, "part bigint, chunk bigint, learn binary, before binary, word binary, text binary, doc_ids array<bigint>")


FOUND = "kind string, chunk bigint, text bigint, before bigint, word bigint, counts array<bigint>, sums binary, doc_ids array<bigint>"


def counted(pairs: DataFrame, frequent: np.ndarray, frequent_counts: np.ndarray) -> DataFrame:
    """Count each part's pairs and apply the counts to its texts.

    Gives rows of several kinds: ``scores``, sums for all texts of a chunk;
    ``unseen``, a pair that training texts don't have; ``context``, a first
    word with its count and its numbers of pairs by count; ``follower``, the
    pairs of contexts that need a backoff weight.
    """

    def count(table: pa.Table) -> pa.Table:
        rows = table.select(["chunk", "learn", "before", "word", "text"]).to_pylist()
        learn = [unpacked(r["learn"], np.uint8) for r in rows]
        offsets = np.cumsum([0, *map(len, learn)])
        before, word = (np.concatenate([np.cumsum(unpacked(r[name], np.uint64), dtype=np.uint64) for r in rows]) for name in ("before", "word"))
        text = np.concatenate([np.cumsum(unpacked(r["text"], np.int32)) + o for r, o in zip(rows, offsets, strict=False)]).astype(np.int64)
        order = np.lexsort((word, before))
        before, word, text = before[order], word[order], text[order].astype(np.int32)
        del order
        trained = np.concatenate(learn)[text]

        # A part may have no word pair at all.
        new_context = np.append(True, before[1:] != before[:-1])[: len(before)]
        new_pair = new_context | np.append(True, word[1:] != word[:-1])[: len(word)]
        context, pair = (np.cumsum(x, dtype=np.int32) - np.int32(1) for x in (new_context, new_pair))
        pair_count = np.bincount(pair, trained)
        contexts = before[new_context]
        context_count = np.bincount(context, trained)
        at = np.minimum(np.searchsorted(frequent, contexts), max(len(frequent) - 1, 0))
        spread = frequent[at] == contexts if len(frequent) else np.zeros(len(contexts), bool)
        context_count[spread] = frequent_counts[at[spread]]

        c, total = pair_count[pair].astype(np.float32), context_count[context]
        seen, real = c > 0, before != START
        n = offsets[-1]
        large = np.where(c > LARGEST_DISCOUNTED, LEAST_DISCOUNT, 0)
        add = lambda where, values: np.bincount(text[where], values[where], minlength=n)
        sums = np.column_stack([
            add(seen, np.log10(np.maximum(c - large, 1e-9) / np.maximum(total, 1))), add(real, np.log10(total + ADDED)), add(real & (total > 0), np.ones(len(text))), np.bincount(text, minlength=n),
            *[np.bincount(text[c == r], minlength=n) for r in range(1, LARGEST_DISCOUNTED + 1)],
        ]).astype(np.float32)

        pair_context = context[new_pair]
        by_count = [np.bincount(pair_context[pair_count == r], minlength=len(contexts)) for r in range(1, LARGEST_DISCOUNTED + 2)]
        by_count.append(np.bincount(pair_context[pair_count > LARGEST_DISCOUNTED], minlength=len(contexts)))
        known = context_count > 0
        needs = spread | (np.bincount(context[~seen], minlength=len(contexts)) > 0)
        follows = needs[pair_context] & (pair_count > 0)
        chunk_of = np.searchsorted(offsets, text[~seen], side="right") - 1
        chunks = np.array([r["chunk"] for r in rows], np.int64)
        long = lambda x: pa.array(np.asarray(x).astype(np.int64))
        counts = np.column_stack([context_count, *by_count])[known].astype(np.int64)
        made = [
            {"kind": ["scores"] * len(rows), "chunk": long(chunks), "sums": pa.array([packed(sums[a:b].T.ravel()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()), "doc_ids": table["doc_ids"].combine_chunks()},
            {"kind": ["unseen"] * len(chunk_of), "chunk": long(chunks[chunk_of]), "text": long(text[~seen] - offsets[chunk_of]), "before": long(before[~seen]), "word": long(word[~seen])},
            {"kind": ["context"] * int(known.sum()), "before": long(contexts[known]), "counts": pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]), pa.array(counts.ravel()))},
            {"kind": ["follower"] * int(follows.sum()), "before": long(before[new_pair][follows]), "word": long(word[new_pair][follows])},
        ]
        schema = pa.schema([("kind", pa.string()), *[(x, pa.int64()) for x in ("chunk", "text", "before", "word")], ("counts", pa.list_(pa.int64())), ("sums", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
        return pa.concat_tables([
            pa.table([m[f.name] if f.name in m else pa.nulls(len(m["kind"]), f.type) for f in schema], schema=schema) for m in made
        ])

    return pairs.groupBy("part").applyInArrow(count, FOUND)


def text_sums(scores: DataFrame) -> DataFrame:
    """Add up the parts' sums for each text of a chunk."""
    names = ["seen", "base", "n_known", "n_tokens", *[f"n{r}" for r in range(1, LARGEST_DISCOUNTED + 1)]]

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpacked(x.as_py(), np.float32).astype(np.float64) for x in table["sums"]).reshape(len(names), -1)
        n = total.shape[1]
        doc_ids = next(x for x in table["doc_ids"] if x.is_valid).values
        ids = [pa.array(np.full(n, table["chunk"][0].as_py())), pa.array(np.arange(n)), doc_ids]
        return pa.table([*ids, *map(pa.array, total)], names=["chunk", "text", "doc_id", *names])

    return scores.groupBy("chunk").applyInArrow(add, "chunk bigint, text bigint, doc_id bigint, " + ", ".join(f"{n} double" for n in names))


def discounts(pairs_by_count: list[int]) -> list[float]:
    """Good-Turing discounts for pairs seen 1 to 5 times, from the numbers of pairs seen 1 to 6 times.

    Where these numbers are too few or too uneven for a discount between 0 and
    1, as in small corpora, half an occurrence is taken off.
    """
    n, k = [0, *pairs_by_count], LARGEST_DISCOUNTED
    shared = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, k + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - shared) / (1 - shared) if n[r] and shared != 1 else 0.0
        found.append(ratio if 0 < ratio < 1 else (r - 0.5) / r)
    return found


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """log10 probabilities of all texts under a model of the documents that ``learn_from`` admits.

    Words are runs of anything but white space, A to Z in lower case, and each
    text ends with a token of its own. Returns one row for each input row:
    doc_id, n_tokens, n_known (tokens that training texts have), train_tokens,
    base_score (under smoothed frequencies of single tokens) and score (with
    Katz backoff over word pairs).

    Null and empty texts consist of the end alone. Rows that repeat a doc_id
    are texts of their own. Where ``learn_from`` is null or nothing is admitted,
    there is nothing to learn from, and all tokens are unknown. An empty table
    gives an empty result. Other columns are neither read nor returned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    frequent = frequent_words(texts)
    frequent_counts = training_counts(texts, frequent)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    path = new_run_folder(spark, "word-pairs")
    counted(dealt_pairs(texts, frequent, parts), frequent, frequent_counts).write.partitionBy("kind").parquet(path)
    found = spark.read.schema(FOUND).parquet(path)

    of = [F.col("counts")[i] for i in range(LARGEST_DISCOUNTED + 3)]
    contexts = found.where("kind = 'context'").groupBy("before").agg(F.max(of[0]).alias("n"), *[F.sum(of[i]).alias(f"n{i}") for i in range(1, len(of))])
    contexts = stored(contexts, "word-contexts")
    total = contexts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("kinds"), *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(1, len(of) - 1)]).first()
    ends = contexts.where(F.col("before") == START).select("n").first()
    ends = ends.n if ends else 0
    kept = discounts([total[f"n{i}"] for i in range(1, len(of) - 1)])
    size = max(total.tokens + ADDED * (total.kinds + 1), ADDED)

    # Each text has one start and one end, so the start's count is the end's.
    single = contexts.select(F.when(F.col("before") == START, END).otherwise(F.col("before")).alias("word"), ((F.col("n") + ADDED) / size).alias("p"))
    taken = found.where("kind = 'follower'").select("before", "word").join(single, "word").groupBy("before").agg(F.sum("p").alias("taken"))
    freed = sum((F.col(f"n{r}") * (r * (1 - kept[r - 1])) for r in range(1, LARGEST_DISCOUNTED + 1)), F.col(f"n{LARGEST_DISCOUNTED + 2}") * LEAST_DISCOUNT)
    backoff = contexts.join(taken, "before").select("before", F.log10(freed / F.col("n") / (1 - F.col("taken"))).alias("backoff"))
    unseen = (
        found.where("kind = 'unseen'").select("chunk", "text", "before", "word").join(single, "word", "left").join(backoff, "before", "left")
        .groupBy("chunk", "text").agg(F.sum(F.coalesce("backoff", F.lit(0.0)) + F.log10(F.coalesce("p", F.lit(ADDED / size)))).alias("unseen"))
    )
    sums = text_sums(found.where("kind = 'scores'").select("chunk", "sums", "doc_ids")).join(unseen, ["chunk", "text"], "left")
    discounted = sum((F.col(f"n{r}") * float(np.log10(kept[r - 1])) for r in range(1, LARGEST_DISCOUNTED + 1)), F.coalesce("unseen", F.lit(0.0)))
    return sums.select(
        "doc_id", F.col("n_tokens").cast("bigint"), (F.col("n_known") + int(ends > 0)).cast("bigint").alias("n_known"), F.lit(total.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + ADDED)) - F.col("n_tokens") * float(np.log10(size))).alias("base_score"), (F.col("seen") + discounted).alias("score"),
    )
