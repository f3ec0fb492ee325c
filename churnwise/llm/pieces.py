"""Encoding texts by their distinct pieces.

Natural text repeats its words.  A batch of texts is cut at spaces and line
breaks, equal pieces are found in Arrow, each distinct piece is encoded once and
the results are laid out in the order of the text.  Encoded pieces are kept for
the following batches of a Python worker, up to a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stands for a line break while a text is cut at spaces.
_BREAK = "\x01"


def text_chunks(texts: pa.Array, most_bytes: int = 3_000_000) -> Iterator[pa.Array]:
    """Slices of a string column of up to ``most_bytes`` or one text, nulls as empty texts.

    Only one slice is copied at a time, and memory freed on the way goes back to the machine.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield pc.fill_null(texts.slice(start, stop - start).cast(pa.large_string()), "")
        start = stop
    pa.default_memory_pool().release_unused()


# What an entry takes beside its text and its result.
_ENTRY_BYTES = 200


class PieceCache:
    """Encoded pieces by their text; emptied when they take more than about ``most_bytes``."""

    def __init__(self, encode: Callable[[str], bytes], most_bytes: int = 100_000_000):
        self.encode, self.most_bytes, self.known, self.bytes = encode, most_bytes, {}, 0

    def clear(self) -> None:
        self.known, self.bytes = {}, 0

    def all(self, pieces: list[str]) -> list[bytes]:
        if self.bytes > self.most_bytes:
            self.clear()
        known, encode = self.known, self.encode
        out = [known.get(piece) for piece in pieces]
        for i, found in enumerate(out):
            if found is None:
                piece = pieces[i]
                out[i] = known[piece] = found = encode(piece)
                self.bytes += _ENTRY_BYTES + len(piece) + len(found)
        return out


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the place of each piece in that list, and how many pieces each text has.

    Pieces are the words between single spaces with the space before them, and line breaks; they
    add up to the text.  Cuts are made only between a character that is no white space and a space or
    line break, so a tokenizer that keeps words apart gives the same tokens for pieces as for the
    text.  Texts must have no two white-space characters in a row (see ``plain``).
    """
    lists = pc.split_pattern(pc.replace_substring(texts, "\n", f" {_BREAK} "), " ")
    coded = pc.list_flatten(lists).dictionary_encode()
    words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    # Without a space before them: the first piece of a text, line breaks, and what follows one.
    bare = np.zeros(len(at), bool)
    bare[offsets[:-1]] = True
    if _BREAK in words:
        breaks = at == words.index(_BREAK)
        bare |= breaks
        bare[1:] |= breaks[:-1]
    keys = at * 2 + bare
    # Keys are below twice the number of words, so marking them finds the distinct ones without a sort.
    present = np.zeros(2 * len(words), bool)
    present[keys] = True
    used, places = np.flatnonzero(present), (np.cumsum(present) - 1)[keys]
    pieces = [("\n" if words[k >> 1] == _BREAK else words[k >> 1]) if k & 1 else " " + words[k >> 1] for k in used.tolist()]
    return pieces, places, np.diff(offsets)


# White space beside white space, or the mark itself.
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def plain(texts: pa.Array) -> np.ndarray:
    """Which texts ``cut`` can cut."""
    return ~pc.match_substring_regex(texts, f"{_SPACE}{_SPACE}|\x01").to_numpy(zero_copy_only=False)


def laid_out(encoded: list[bytes], places: np.ndarray, counts: np.ndarray, kind: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and how many each text has, from the encoded distinct pieces."""
    width = np.dtype(kind).itemsize
    pool = np.frombuffer(b"".join(encoded), kind)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // width
    starts = np.cumsum(lengths) - lengths
    taken = lengths[places]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    # Half the width does for all but giant texts.
    kind = np.int32 if max(total, len(pool)) < 1 << 31 else np.int64
    at = np.repeat((starts[places] - (ends - taken)).astype(kind), taken)
    at += np.arange(total, dtype=kind)
    ids = pool[at]
    text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
    return ids, np.diff(text_ends, prepend=0)
