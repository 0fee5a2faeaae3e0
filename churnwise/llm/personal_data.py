"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find well-formed ones. A character tagger (bidirectional LSTM
with conditional-random-field transitions), trained on labelled spans, adds
those that the patterns miss, such as phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.secrets import Span, spans_text
from churnwise.llm.tables import with_ids
from churnwise.llm.tagger import SpanTagger, character_codes

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")  # every kind of personal data here holds one
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[\x20.-]?(?=\(?[0-9])")

WINDOW, STEP = 96, 48
RESULT = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, n_tagged bigint, base_sha256 string, spans string"
COLUMNS = {f"n_{kind}": pa.int64() for kind in (*KINDS, "tagged")} | {"base_sha256": pa.string(), "spans": pa.string()}


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """Addresses around each @. Looking back from there takes time in proportion to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        elif start < at:
            end = at + 1
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by start and then kind; positions are code points."""
    if not MARK.search(text):
        return []
    found = list(email_spans(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_passages(docs: DataFrame, learn_from: Column, passages: int) -> list[tuple[str, str]]:
    """Up to ``passages`` passages around digits and @ with their spans' text, chosen by a hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans, end = pattern_spans(text), 0
                for m in MARK.finditer(text):
                    if m.start() >= end:
                        start = max(0, m.start() - 20 - m.start() % 40)
                        end = start + WINDOW
                        inside = [(max(s, start) - start, min(e, end) - start, k) for s, e, k in spans if s < end and e > start]
                        piece = text[start:end]
                        rows.append((hashlib.md5(piece.encode("utf-8", "replace")).hexdigest(), piece, spans_text(inside)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], names=["draw", "piece", "spans"])

    marked = docs.where(learn_from & F.col("text").rlike("[0-9@]")).select("text")
    found = marked.mapInArrow(cut, "draw string, piece string, spans string").distinct()
    return [(r.piece, r.spans) for r in found.orderBy("draw").limit(passages).collect()]


def train_tagger(docs: DataFrame, learn_from: Column | None = None, passages: int = 1000) -> SpanTagger | None:
    """Fit the tagger on at most ``passages`` labelled passages; None if there are no spans.

    Labels come from the patterns. Each passage with a phone number is used
    once more without the country code, so that the tagger learns to know
    phone numbers by their digit groups and surroundings.
    """
    codes, states = [], []
    for piece, spans in labelled_passages(docs, F.lit(True) if learn_from is None else learn_from, passages):
        own = [(int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)]
        versions = [(piece, own)]
        for s, _, k in own:
            if k == "phone" and (m := COUNTRY_CODE.match(piece, s)):
                gone = m.end() - s
                versions.append((piece[:s] + piece[m.end() :], [(a - gone * (a > s), b - gone * (b > s), kind) for a, b, kind in own]))
                break
        for text, marked in versions:
            row, state = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
            row[: len(text)] = character_codes(text)
            for s, e, k in marked:
                state[s:e] = KINDS.index(k) + 1
            codes.append(row)
            states.append(state)
    if not codes or not np.any(states):
        return None
    return SpanTagger(len(KINDS) + 1).fit(np.array(codes), np.array(states))


def whole_words(text: str, start: int, end: int, kind: str) -> Span | None:
    """Widen a span to the words it cuts; None if the result can't be of its kind."""
    while start < end and text[start].isspace():
        start += 1
    while end > start and text[end - 1].isspace():
        end -= 1
    while start and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum():
        end += 1
    piece = text[start:end]
    if kind == "email":
        return (start, end, kind) if "@" in piece[1:-1] else None
    digits = sum(c.isdigit() for c in piece)
    return (start, end, kind) if digits >= 7 and not any(c.isalpha() for c in piece) else None


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """Spans that the tagger sees in whole texts.

    Windows overlap by half and are needed only where a digit or @ is near.
    Their scores are averaged, with less weight towards a window's ends, and
    each unbroken stretch of windows is then decoded as one sequence, so that
    a span across windows comes out once.
    """
    windows, homes, stretches = [], [], []
    for i, text in enumerate(texts):
        at = -1
        for m in MARK.finditer(text):
            for k in range(max(0, (m.start() - WINDOW) // STEP + 1), m.start() // STEP + 1):
                if k > at:
                    if k * STEP > (stretches[-1][2] if stretches and stretches[-1][0] == i else -1):
                        stretches.append([i, k * STEP, 0])
                    stretches[-1][2] = min(k * STEP + WINDOW, len(text))
                    windows.append(text[k * STEP : k * STEP + WINDOW])
                    homes.append((len(stretches) - 1, k * STEP - stretches[-1][1]))
                    at = k
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    labels = len(tagger.weights["bias"])
    sizes = np.array([end - start for _, start, end in stretches])
    begins = np.cumsum(sizes) - sizes
    total, weight = np.zeros((sizes.sum(), labels)), np.zeros((sizes.sum(), 1))
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for lo in range(0, len(windows), 512):
        codes = np.zeros((len(windows[lo : lo + 512]), WINDOW), np.int64)
        for row, piece in zip(codes, windows[lo : lo + 512], strict=True):
            row[: len(piece)] = character_codes(piece)
        for scores, piece, (home, offset) in zip(tagger.emissions(codes), windows[lo : lo + 512], homes[lo : lo + 512], strict=True):
            place = slice(begins[home] + offset, begins[home] + offset + len(piece))
            total[place] += scores[: len(piece)] * trust[: len(piece)]
            weight[place] += trust[: len(piece)]
    total /= weight
    order = np.argsort(sizes, kind="stable")
    for lo in range(0, len(order), 256):
        group = order[lo : lo + 256]
        scores = np.zeros((len(group), sizes[group].max(), labels))
        for row, s in zip(scores, group, strict=True):
            row[: sizes[s]] = total[begins[s] : begins[s] + sizes[s]]
        for states, s in zip(tagger.best_states(scores, sizes[group]), group, strict=True):
            i, start, _ = stretches[s]
            edges = np.flatnonzero(np.diff(states, prepend=0, append=0))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if states[a]:
                    span = whole_words(texts[i], start + int(a), start + int(b), KINDS[states[a] - 1])
                    if span and (not found[i] or span[0] >= found[i][-1][1]):
                        found[i].append(span)
    return [sorted(spans) for spans in found]


def all_spans(texts: list[str], tagger: SpanTagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """Each text's pattern spans, and the tagger's that overlap none of them."""
    for lo in range(0, len(texts), 500):
        part = texts[lo : lo + 500]
        for text, more in zip(part, tagged_spans(part, tagger) if tagger else [[]] * len(part), strict=True):
            base = pattern_spans(text)
            yield base, [s for s in more if all(s[1] <= b[0] or s[0] >= b[1] for b in base)]


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Personal data in the whole text of every document, one row for each input row.

    Columns: doc_id; counts of pattern spans by kind; n_tagged, the spans that
    only the tagger found; base_sha256, a digest of the pattern spans; spans,
    all of them as text. Null and empty texts have none; repeated rows are
    repeated; other columns are neither read nor returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, more in all_spans(batch.column("text").to_pylist(), tagger):
                count = Counter(s[2] for s in base)
                every = sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((*(count[k] for k in KINDS), len(more), hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(every)))
            yield with_ids(batch.column("doc_id"), rows, COLUMNS)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, RESULT)


def mask_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, as in ``[EMAIL]``.

    All columns and rows stay; ``n_chars``, if there, is the new text's
    length. A null text stays null.
    """

    @F.pandas_udf("string")
    def masked(texts):  # pandas Series of text or None
        out = []
        for text, (base, more) in zip(texts, all_spans([t or "" for t in texts], tagger), strict=True):
            end, parts = 0, []
            for s, e, kind in sorted(base + more):
                if e > end:
                    parts += [text[end : max(s, end)], f"[{kind.upper()}]" if s >= end else ""]
                    end = e
            out.append(text if text is None else "".join(parts) + text[end:])
        return texts.__class__(out, dtype=object)

    found = docs.withColumn("text", F.when(F.col("text").rlike("[0-9@]"), masked("text")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found
