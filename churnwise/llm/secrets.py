"""Credential scan of whole texts, with linking of multipart credentials.

Three kinds of span speak for themselves: an assignment to a secret's name
(``assign``), a cloud access identifier (``access``) and a long hexadecimal run
(``hex``).  Other parts of a credential look like ordinary text alone: an
account name, a random-looking word, a service's address.  They are reported
only when the parts that complete them lie in the same scope: a ``key`` beside
an identifier, an ``account`` beside a secret, an ``endpoint`` beside both.

Parts are matched by an interval join inside each text: every identifier opens
a scope that reaches ``scope_chars`` to either side, and sorted spans are looked
up in the sorted scopes.  A text never meets another text, so the scan is one
pass over the table without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import in_small_batches

#: Kinds of span, in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# Runs are matched greedily, so asking for the least length finds the same runs as filtering them.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ACCOUNT = re.compile(
    r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.ASCII | re.IGNORECASE
)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
# The end of a url's scheme, or an address in numbers.
_ENDPOINT = re.compile(r"""(?<=[a-z0-9+])://(?=[^\s"'<>])|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b""", re.ASCII)
_URL_REST = re.compile(r"""[^\s"'<>]+""", re.ASCII)
_NO_SCHEME_START = "0123456789+"
_SCHEME = "abcdefghijklmnopqrstuvwxyz" + _NO_SCHEME_START
_LEAST_SECRET = 12

Span = tuple[int, int, int]  # start, place in KINDS, end


def _near(parts: list[Span], others: list[Span], scope_chars: int) -> list[Span]:
    """The ``parts`` within ``scope_chars`` of any of ``others``; both are sorted by start."""
    if not parts or not others:
        return []
    starts = [span[0] for span in others]
    # The farthest end so far tells whether any earlier span reaches a part.
    ends, farthest = [], -1
    for span in others:
        ends.append(farthest := max(farthest, span[2]))
    found = []
    for part in parts:
        before = bisect_left(starts, part[2] + scope_chars + 1)
        if before and ends[before - 1] >= part[0] - scope_chars:
            found.append(part)
    return found


def _endpoints(text: str) -> list[Span]:
    """Urls and numeric addresses; a scheme is read backwards from its end, so long words take no longer than others."""
    spans, done = [], 0
    while found := _ENDPOINT.search(text, done):
        start, end = found.span()
        if text[start] == ":":
            before = text[done:start]
            scheme = before[len(before.rstrip(_SCHEME)) :].lstrip(_NO_SCHEME_START)
            if not scheme:
                done = end
                continue
            start, end = start - len(scheme), _URL_REST.match(text, end).end()
        spans.append((start, KINDS.index("endpoint"), end))
        done = end
    return spans


def secret_spans(text: str | None, scope_chars: int = 200) -> list[Span]:
    """All spans of a text, sorted by start and kind; positions count code points, ends are exclusive."""
    text = text or ""
    named = ":" in text or "=" in text
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_SECRET] if named else []
    assign = [(m.start(), 0, m.end()) for m in assigned]
    access = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    hexes = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    accounts = [(m.start(), 3, m.end()) for m in _ACCOUNT.finditer(text)] if named else []
    spans = assign + access + hexes
    if access or accounts:
        taken = sorted(spans)
        inside = lambda m: any(s[0] < m.end() and m.start() < s[2] for s in taken[max(0, bisect_left(taken, (m.start(),)) - 3) :][:6])
        identifiers = sorted(access + accounts)
        keys = [(m.start(), 4, m.end()) for m in _KEY.finditer(text) if not inside(m)]
        keys = _near(keys, identifiers, scope_chars)
        secrets = sorted(assign + hexes + keys)
        accounts = _near(accounts, secrets, scope_chars)
        identifiers = sorted(access + accounts)
        endpoints = _endpoints(text) if secrets and identifiers else []
        endpoints = _near(_near(endpoints, identifiers, scope_chars), secrets, scope_chars)
        spans += keys + accounts + endpoints
    return sorted(spans)


def find_secrets(docs: DataFrame, scope_chars: int = 200) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), of every row of ``docs``.

    Null and empty texts have no secrets; rows are kept as they are, repeated ones included, and
    an empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in secret_spans(text.as_py(), scope_chars)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def redact(text: str | None, mark: str = "[secret]", scope_chars: int = 200) -> str | None:
    """The text with every secret replaced by ``mark``; overlapping spans share one mark."""
    parts, done = [], 0
    for start, _, end in secret_spans(text, scope_chars):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def redact_secrets(docs: DataFrame, mark: str = "[secret]", scope_chars: int = 200) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by ``mark`` and ``n_chars`` counted anew where text changed."""

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(lambda text: redact(text, mark, scope_chars), na_action="ignore")

    clean = in_small_batches(docs).withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
