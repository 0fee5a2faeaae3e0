"""Language identification with a small convolutional network over bytes.

The network reads windows of bytes: filters of several widths slide over
learned byte vectors, each filter keeps its strongest response in the window,
and a softmax turns those into language probabilities. It is trained in numpy
on a bounded sample of labelled text and then applied to whole texts, window
by window; a text's probabilities are the mean over its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import with_ids
from churnwise.llm.words import LOWER, text_chunks

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


class ByteConvNet:
    """Convolution with filters two to four bytes wide, max pooling and softmax over byte windows."""

    def __init__(self, classes: list[str], width: int = 256, filters: int = 12, size: int = 6, widths: tuple[int, ...] = (2, 3, 4), seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.classes, self.width, self.widths = classes, width, widths
        self.weights = {"bytes": normal(256, size) * 4, "out": normal(filters * len(widths), len(classes)), "bias": np.zeros(len(classes), np.float32)}
        for w in widths:
            self.weights[f"conv{w}"] = normal(w * size, filters)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each filter's strongest response in each window; and the responses and inputs by width."""
        x = self.weights["bytes"][windows]
        parts, seen = [], []
        for w in self.widths:
            span = x.shape[1] - w + 1
            inputs = np.concatenate([x[:, j : j + span] for j in range(w)], axis=2)
            response = inputs @ self.weights[f"conv{w}"]
            parts.append(response.max(axis=1))
            seen.append((response, inputs))
        return np.maximum(np.concatenate(parts, axis=1), 0), seen

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to every filter, as its first two inputs and as its later ones.

        Sums of table rows equal the convolution, at a fraction of its cost.
        """
        size = self.weights["bytes"].shape[1]
        first, later = [], []
        for w in self.widths:
            taps = [self.weights["bytes"] @ self.weights[f"conv{w}"][j * size : (j + 1) * size] for j in range(w)]
            taps += [np.zeros_like(taps[0])] * (4 - w)
            first.append(taps[0][:, None] + taps[1][None])
            later.append(taps[2][:, None] + taps[3][None])
        return tuple(np.concatenate(t, axis=2).reshape(1 << 16, -1) for t in (first, later))

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Class probabilities of uint8 windows, a few at a time to stay in the CPU's cache."""
        out = [np.zeros((0, len(self.classes)), np.float32)]
        pairs = (windows[:, :-1].astype(np.intp) << 8) | windows[:, 1:]
        for i in range(0, len(windows), 16):
            response = tables[0].take(pairs[i : i + 16, :-2], axis=0)
            response += tables[1].take(pairs[i : i + 16, 2:], axis=0)
            logits = np.maximum(response.max(axis=1), 0) @ self.weights["out"] + self.weights["bias"]
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            out.append(e / e.sum(axis=1, keepdims=True))
        return np.concatenate(out)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Cross-entropy gradients; a max pool passes its own on to the strongest place only."""
        top, seen = self.pooled(windows)
        logits = top @ self.weights["out"] + self.weights["bias"]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        d = e / e.sum(axis=1, keepdims=True)
        d[np.arange(len(labels)), labels] -= 1
        d /= len(labels)
        found = {"out": top.T @ d, "bias": d.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (d @ self.weights["out"].T) * (top > 0)
        size, filters = self.weights["bytes"].shape[1], back.shape[1] // len(self.widths)
        row = np.arange(len(labels))[:, None]
        for k, w in enumerate(self.widths):
            response, inputs = seen[k]
            at = response.argmax(axis=1)
            own = back[:, k * filters : (k + 1) * filters]
            found[f"conv{w}"] = np.einsum("nfi,nf->if", inputs[row, at], own)
            into = own[:, :, None] * self.weights[f"conv{w}"].T[None]
            for j in range(w):
                np.add.at(found["bytes"], windows[row, at + j], into[:, :, j * size : (j + 1) * size])
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.01) -> ByteConvNet:
        """Train with Adam."""
        draw, step = np.random.default_rng(1), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for i in range(0, len(order), batch):
                step += 1
                for k, g in self.gradients(windows[order[i : i + batch]], labels[order[i : i + batch]]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def cut(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of ``width`` bytes, and give each window's text.

    Neighbours share three bytes, so that no filter misses a place between
    them; the last window of a text is filled up with spaces.
    """
    sizes, step = np.diff(starts), width - 3
    counts = -(-sizes // step)
    text = np.repeat(np.arange(len(sizes)), counts)
    offset = (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * step
    at = (starts[:-1][text] + offset)[:, None] + np.arange(width)
    inside = at < starts[1:][text][:, None]
    return np.where(inside, LOWER[data[np.minimum(at, max(len(data) - 1, 0))]] if len(data) else 32, 32).astype(np.uint8), text


def labelled_windows(docs: DataFrame, learn_from: Column, per_language: int, width: int) -> list[tuple[str, str]]:
    """At most ``per_language`` pieces of text for each language, chosen by a hash of doc_id.

    Each document gives one piece, cut at a place that the hash decides too.
    """
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - width, F.lit(1))) + 1
    pieces = labelled.where(draw < share[F.col("lang")]).select("lang", F.substring("text", place.cast("int"), F.lit(width)).alias("piece"), "doc_id")
    return [tuple(r) for r in pieces.orderBy("doc_id", "lang", "piece").drop("doc_id").collect()]


def train(docs: DataFrame, learn_from: Column, per_language: int = 600, width: int = 96) -> ByteConvNet | None:
    """Fit the network on the labelled documents that ``learn_from`` admits; None without any.

    ``per_language`` bounds the expected number of training pieces for each
    language, and ``width`` is their length in characters. As filters are
    pooled, the windows of whole texts may be longer than that.
    """
    sample = labelled_windows(docs, learn_from, per_language, width)
    if not sample:
        return None
    classes = sorted({lang for lang, _ in sample})
    windows = np.full((len(sample), width), 32, np.uint8)
    for row, (_, piece) in zip(windows, sample, strict=True):
        data = np.frombuffer(piece.encode()[:width], np.uint8)
        row[: len(data)] = LOWER[data]
    labels = np.array([classes.index(lang) for lang, _ in sample])
    short = windows.copy()  # so that texts of a few words are known too
    short[:, 24:] = 32
    return ByteConvNet(classes).fit(np.concatenate([windows, short]), np.concatenate([labels, labels]))


def identify_language(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """doc_id, lang_pred and score (its probability) for every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if there is no trained network. Repeated rows are repeated;
    other columns are neither read nor returned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.pair_tables() if net else None
        for batch in batches:
            texts = batch.column("text")
            known = [bool(net) and bool(t) and LETTER.search(t) is not None for t in texts.to_pylist()]
            rows: list[tuple[str, float]] = []
            for first, data, starts in text_chunks(texts) if net else ():
                windows, text = cut(data, starts, net.width)
                sums = np.zeros((len(starts) - 1, len(net.classes)))
                np.add.at(sums, text, net.probabilities(windows, tables))
                for i, total in enumerate(sums):
                    best = int(total.argmax())
                    rows.append((net.classes[best], min(1.0, float(total[best] / total.sum()))) if known[first + i] else (UNKNOWN, 0.0))
            yield with_ids(batch.column("doc_id"), rows or [(UNKNOWN, 0.0)] * len(texts), {"lang_pred": pa.string(), "score": pa.float64()})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
