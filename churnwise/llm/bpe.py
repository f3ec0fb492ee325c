"""BPE encoding and decoding by the pairs of tokens that merging can leave side by side.

A sequence of tokens is what merging makes of its string exactly if each token may
follow the one before it, and every string has one such sequence.  Whether a token
may follow another is worked out from the merges when a text first needs it: the
full table of pairs would have billions of entries for tens of thousands of tokens.

A word is read symbol by symbol through the automaton of all tokens, whose table of
transitions gives the tokens that end at each place.  The one that may follow the last
token before it is kept, with where it begins, so the tokens are read off backwards from
the end.  Time and memory grow with the length of a word and not with its square.
Decoding emits the labels of the tokens.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import in_small_batches
from churnwise.llm.pieces import PieceCache, laid_out, text_chunks


_END = "\0"
# What a worker handles at once, so that its memory stays small beside that of Spark.
_TEXT_BYTES_AT_ONCE, _IDS_AT_ONCE = 1_000_000, 250_000


class MergeAutomaton:
    """Encoder of words by a BPE vocabulary and its merges, in order."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = "", most_pairs: int = 300_000):
        self.most_pairs = most_pairs
        # Tokens by their symbols, with their length; an end mark stands for the end of a word.
        self.tokens = ahocorasick.Automaton()
        for text, token in vocab.items():
            closes = bool(word_end) and text.endswith(word_end)
            symbols = text.removesuffix(word_end) if closes else text
            if symbols:
                self.tokens.add_word(symbols + _END * closes, (token, len(symbols), closes))
        self.tokens.make_automaton()
        self.closing = bool(word_end)
        self.never = len(merges)
        # By token: the merge that made it and its two parts; symbols were there from the start.
        self.born = dict.fromkeys(vocab.values(), -1)
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for step, (u, v) in enumerate(merges):
            w, u, v = vocab[u + v], vocab[u], vocab[v]
            self.merged.setdefault((u, v), step)
            if w not in self.left:
                self.born[w], self.left[w], self.right[w] = step, u, v
        self.joined: dict[tuple[int, int], bool] = {}

    def follows(self, x: int, y: int) -> bool:
        """Whether merging can leave token ``y`` right behind token ``x``.

        It cannot if some merge joins a right end of ``x`` to a left end of ``y`` before either end
        had become part of something larger.
        """
        known = self.joined.get((x, y))
        if known is None:
            if len(self.joined) >= self.most_pairs:
                self.joined.clear()
            known = self.joined[x, y] = self._follows(x, y)
        return known

    def _follows(self, x: int, y: int) -> bool:
        starts, limit = [], self.never
        while y is not None:
            starts.append((y, limit))
            limit, y = self.born[y], self.left.get(y)
        end, end_limit = x, self.never
        while end is not None:
            for start, limit in starts:
                step = self.merged.get((end, start))
                # In a run of equal symbols the leftmost pair merges first.
                if step is not None and step < end_limit and step <= limit:
                    return False
            end_limit, end = self.born[end], self.right.get(end)
        return True

    def encode_word(self, word: str) -> list[int]:
        """Tokens of a word of known symbols."""
        size, joined, follows = len(word), self.joined, self.follows
        # By place: the last token of the word up to there, and where it begins.
        last, begin = [-1] * (size + 1), [0] * (size + 1)
        for end, (token, length, closes) in self.tokens.iter(word + _END * self.closing):
            end += not closes
            # Only one token fits, and the last one closes the word.
            if last[end] < 0 and (closes or end < size or not self.closing):
                start = end - length
                if not start or (joined[pair] if (pair := (last[start], token)) in joined else follows(*pair)):
                    last[end], begin[end] = token, start
        ids = []
        while size:
            if last[size] < 0:
                raise ValueError(f"no token ends at symbol {size} of {word[:100]!r}")
            ids.append(last[size])
            size = begin[size]
        return ids[::-1]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


_SYMBOLS = dict(enumerate(byte_symbols()))


def lower_case(text: str) -> str:
    """A text as lower-casing tokenizers see it: composed, and letter by letter, so that a capital sigma has one form."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def as_symbols(word: str) -> str:
    """The bytes of a word, each as its printable character."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_SYMBOLS)


class WordTokenizer:
    """Encoder of a lower-casing, byte-level BPE tokenizer file whose words never contain white space."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model, split = file["model"], file["pre_tokenizer"]["pretokenizers"][0]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.marks.split(text) if self.marks and "<" in text else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            plain = lower_case(part)
            for word in [plain] if plain.isalpha() else self.words.findall(plain):
                ids += self.automaton.encode_word(as_symbols(word))
        return struct.pack(f"<{len(ids)}I", *ids)


_tokenizers: dict[str, tuple[WordTokenizer, PieceCache]] = {}


def _tokenizer(tokenizer_json: str) -> tuple[WordTokenizer, PieceCache]:
    """This Python worker's automaton, with what it has encoded so far."""
    if tokenizer_json not in _tokenizers:
        tokenizer = WordTokenizer(tokenizer_json)
        _tokenizers[tokenizer_json] = tokenizer, PieceCache(tokenizer.encode, most_bytes=24_000_000)
    return _tokenizers[tokenizer_json]


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit integers) of every row of ``docs``.

    Null and empty texts have no ids; repeated rows are kept; an empty table gives an empty result;
    other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = _tokenizer(tokenizer_json)
        for batch in batches:
            first = 0
            for texts in text_chunks(batch.column(1), _TEXT_BYTES_AT_ONCE):
                lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
                coded = pc.list_flatten(lists).dictionary_encode()
                ids, lengths = laid_out(cache.all(coded.dictionary.to_pylist()), coded.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
                data, ends = memoryview(ids.tobytes()), np.cumsum(lengths) * 4
                packed = pa.array([data[e - 4 * n : e] for n, e in zip(lengths.tolist(), ends.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), packed], ["doc_id", "ids"])
                first += len(texts)
        # The worker outlives its task and may do other work next.
        cache.clear()
        tokenizer.automaton.joined.clear()

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def _labels(tokenizer_json: str) -> pa.Array:
    """The text of every id; ids without a token have none."""
    file = json.loads(tokenizer_json)
    labels = {i: token for token, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    return pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.large_string())


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``decoded``: the labels of the ids, joined by spaces, as a tokenizer without a decoder gives them."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = _labels(tokenizer_json)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // 4
            first = 0
            while first < len(batch):
                done = ends[first - 1] if first else 0
                stop = max(first + 1, int(np.searchsorted(ends, done + _IDS_AT_ONCE, side="right")))
                part = batch.slice(first, stop - first)
                ids = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u4")
                offsets = np.concatenate([[0], ends[first:stop] - done])
                lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), labels.take(pa.array(ids)))
                texts = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "decoded"])
                first = stop

    return in_small_batches(encoded).select("doc_id", "ids").mapInArrow(labelled, "doc_id long, ids binary, decoded string")
