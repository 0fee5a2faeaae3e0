"""Secrets in texts: plain patterns, and credentials that come in several parts.

Keys, tokens and hashes of a known form are reported on their own. Parts that
prove nothing alone (a random-looking string, a host name, a user name) are
weak candidates: they are reported only when parts that complete each other
stand close together in one scope, as in a configuration block. A random-looking
string is complete with a key identifier, or with a user name and a host name.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import with_ids

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

#: Names a key, which only needs its secret.
KEY_ID = re.compile(r"""(?:AKIA[A-Z0-9]{16,}|\baccess_?key(?:_?id)?["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,}))""", re.I | re.A)
#: Names a user or client that is set to a value.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.I | re.A)
#: Where it is used: a URL, or a host or endpoint that is set to a value.
ENDPOINT = re.compile(r"""(?:\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.:/-]{4,}))""", re.I | re.A)
#: May be a secret: a long unbroken run of letters, digits and base64 signs.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", re.A)
#: Stands before a value in the query part of a URL.
PARAMETER = re.compile(r"[?&#][^=&/\s]*=[^&/\s]*$", re.A)
DIGIT_AND_LETTER = re.compile(r"(?=[^0-9]*[0-9])(?=.*[A-Z])(?=.*[a-z])", re.A)
BLOCK_END = re.compile(r"\n[\x20\t\r]*\n")

COLUMNS = {f"n_{kind}": pa.int64() for kind in (*KINDS, "linked")} | {"base_sha256": pa.string(), "spans": pa.string()}
RESULT = (
    "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_linked bigint,"
    " base_sha256 string, spans string"
)

Span = tuple[int, int, str]


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def pattern_spans(text: str) -> list[Span]:
    """Secrets of a known form, by start and then kind; positions are code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def bits_per_character(value: str) -> float:
    """Shannon entropy of a string's characters."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def nearest(spans: list[Span], starts: list[int], at: Span, ends: list[int], reach: int) -> Span | None:
    """The closest of some sorted spans in the scope of ``at`` that does not overlap it and starts within ``reach``.

    The spans don't overlap each other. So if the first one on a side is out
    of scope or reach, all behind it are too. ``ends`` are the scopes' ends.
    """
    i, after = bisect_left(starts, at[0]), bisect_left(starts, at[1])
    before = i - 1 if i and spans[i - 1][1] <= at[0] else i - 2
    sides = [spans[k] for k in (before, after) if 0 <= k < len(spans)]
    near = [s for s in sides if bisect_left(ends, s[0]) == bisect_left(ends, at[0]) and abs(s[0] - at[0]) <= reach]
    return min(near, key=lambda s: abs(s[0] - at[0]), default=None)


def linked_spans(text: str, reach: int, min_entropy: float) -> list[Span]:
    """Opaque strings that other parts nearby turn into credentials.

    A scope is a block of lines without an empty one. Within it, each weak
    secret is joined to the nearest key identifier, user or client name, and
    endpoint that start at most ``reach`` characters away. It is reported with
    them if there is a key identifier, or both a name and an endpoint. Pieces of
    an endpoint don't count, except values of its query parameters.
    """
    opaque = [
        m for m in OPAQUE.finditer(text)
        if DIGIT_AND_LETTER.match(m[0]) and not m[0].startswith("AKIA") and bits_per_character(m[0]) >= min_entropy
    ]
    if not opaque:
        return []
    parts = [
        [(m.start(), m.end(), kind) for m in pattern.finditer(text)]
        for pattern, kind in ((KEY_ID, "identifier"), (IDENTIFIER, "identifier"), (ENDPOINT, "endpoint"))
    ]
    if not (parts[0] or (parts[1] and parts[2])):
        return []
    ends = [m.start() for m in BLOCK_END.finditer(text)]
    starts = [[s[0] for s in spans] for spans in parts]
    found = set()
    for m in opaque:
        around = bisect_right(starts[2], m.start()) - 1
        if around >= 0 and parts[2][around][1] > m.start() and not PARAMETER.search(text, parts[2][around][0], m.start()):
            continue  # a piece of an address
        weak = (m.start(), m.end(), "linked")
        key, name, endpoint = (nearest(spans, at, weak, ends, reach) for spans, at in zip(parts, starts, strict=True))
        if key or (name and endpoint):
            found.update(s for s in (weak, key, name, endpoint) if s)
    return sorted(found)


def find_secrets(docs: DataFrame, reach: int = 400, min_entropy: float = 3.5) -> DataFrame:
    """Secrets in the whole text of every document, one row for each input row.

    Columns: doc_id; n_assign, n_access, n_hex and n_linked, the secrets found
    by kind; base_sha256, a digest of the pattern spans; spans, all of them as
    text. ``reach`` and ``min_entropy`` decide which weak candidates count.

    Null and empty texts give counts of 0 and no spans; repeated rows are
    repeated; other columns are neither read nor returned. Linked parts that
    overlap a pattern span are not reported twice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text)
                linked = [s for s in linked_spans(text, reach, min_entropy) if all(s[1] <= b[0] or s[0] >= b[1] for b in base)]
                count = Counter(s[2] for s in base + linked)
                rows.append((
                    *(count[k] for k in KINDS), count["linked"],
                    hashlib.sha256(spans_text(base).encode()).hexdigest(),
                    spans_text(sorted(base + linked, key=lambda s: s[0])),
                ))
            yield with_ids(batch.column("doc_id"), rows, COLUMNS)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, RESULT)
