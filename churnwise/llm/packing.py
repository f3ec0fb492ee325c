"""Packing documents into as few sequences of a fixed length as it can.

Documents are dealt to partitions, and each partition packs its own by best-fit
decreasing: longest first, each into the sequence where it leaves the least room.
Dual-feasible functions give a number of sequences that no packing of the partition
can go below.  A partition that reaches it is certified.  What it still has to offer
is the room in its loosest sequence; a partition above its bound offers as much room
as closing the surplus would take.  The documents of the offered sequences change
partitions and are packed again, until they fit one partition or no sequence is saved.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.bpe import as_symbols, lower_case
from churnwise.llm.pieces import PieceCache, laid_out, text_chunks
from churnwise.llm.stored import store

PIECES_PER_PARTITION = 50_000
_caches: dict[str, PieceCache] = {}


def _word_cache(tokenizer_json: str) -> PieceCache:
    """This Python worker's tokenizer with the words it has encoded so far."""
    if tokenizer_json not in _caches:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        marks = {mark: whole(mark) for mark in ",."}

        def encode(piece: str) -> bytes:
            word, mark = (piece[:-1], marks[piece[-1]]) if piece[-1:] in marks else (piece, b"")
            plain = lower_case(word)
            if not plain.isalpha():
                return whole(piece)
            # A word of letters is what the vocabulary's merges work on, and a mark behind it a token of its own.
            known = cache.known.get(word) if mark else None
            if known is None:
                ids = [t.id for t in tokenizer.model.tokenize(as_symbols(plain))]
                known = struct.pack(f"<{len(ids)}I", *ids)
            return known + mark

        cache = _caches[tokenizer_json] = PieceCache(encode, most_bytes=150_000_000)
    return _caches[tokenizer_json]


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, most_tokens: int = 2048) -> DataFrame:
    """The token ids of every text with ``end_id`` behind them, in pieces of ``most_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).  The tokenizer must lower-case, keep words apart and
    drop white space.  Null and empty texts are one piece, the end id; repeated rows are kept; an
    empty table gives an empty table; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(tokenizer_json)
        for batch in batches:
            first = 0
            for texts in text_chunks(batch.column(1)):
                lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
                words = pc.list_flatten(lists).dictionary_encode()
                coded = cache.all(words.dictionary.to_pylist())
                ids, lengths = laid_out(coded, words.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                pieces = -(-lengths // most_tokens)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * most_tokens
                length = np.minimum(np.repeat(lengths, pieces) - start, most_tokens)
                ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                doc_ids = batch.column(0).slice(first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), pieces)))
                columns = [doc_ids, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
                first += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, in the order given, and the number of bins."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    roomy = bins = 0  # bit r of roomy: some bin has room for r
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        fitting = roomy >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                roomy ^= 1 << left
        else:
            left, place, bins = capacity, bins, bins + 1
        places[i], offsets[i] = place, capacity - left
        left -= length
        if not room[left]:
            roomy |= 1 << left
        room[left].append(place)
    return places, offsets, bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below, the best of two families of dual-feasible functions."""
    size, count = np.arange(capacity + 1), np.bincount(lengths, minlength=capacity + 1)
    rows, total = np.cumsum(count), np.cumsum(count * size)
    # Lengths over capacity - k fill a bin, those under k take nothing, the others what they are.
    k = np.arange(1, capacity // 2 + 1)
    full = rows[-1] - rows[capacity - k]
    best = max(-(-int(total[-1]) // capacity), int((full - (total[k - 1] - total[capacity - k]) // capacity).max(initial=0)))
    # Lengths rounded down to k-ths of a bin, unless they divide it evenly into k + 1.
    for k in range(1, 30):
        steps, rest = np.divmod((k + 1) * size, capacity)
        value = int((count * np.where(rest == 0, size * k, steps * capacity)).sum())
        best = max(best, -(-value // (k * capacity)))
    return best


def _packed_group(capacity: int):
    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.lexsort((group["key"].to_numpy(), -lengths))
        lengths = lengths[order]
        places, offsets, bins = best_fit(lengths.tolist(), capacity)
        # Offer the loosest sequences, until their room would hold what lies above the bound and one sequence more.
        room = capacity - np.bincount(places, lengths, bins).astype(np.int64)
        loosest = np.argsort(-room, kind="stable")
        wanted = (bins - fewest_bins(lengths, capacity) + 1) * capacity
        before = np.cumsum(room[loosest]) - room[loosest]
        offered = np.zeros(bins, bool)
        offered[loosest[(before < wanted) & (room[loosest] > 0)]] = True
        columns = {"key": group["key"].take(pa.array(order)), "length": lengths, "part": group["part"], "place": places}
        return pa.table({**columns, "offset": offsets, "offered": offered[places]})

    return pack


def pack(pieces: DataFrame, capacity: int = 2048, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from 0) to rows with a ``length``.

    No length may exceed ``capacity``; rows of length 0 lie anywhere.  Other columns, repeated rows
    and ties are kept, but for columns named like the two that are added; an empty table gives an
    empty table.
    """
    kept = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row")
    rows, _ = store(pieces.select(F.monotonically_increasing_id().alias("key"), kept), "pieces")
    n, longest = rows.agg(F.count("*"), F.max("row.length")).first()
    if n and longest > capacity:
        raise ValueError(f"a piece of {longest} does not fit a sequence of {capacity}")
    waiting, settled, turn, offered_bins = rows.select("key", F.col("row.length").cast("long").alias("length")), [], 0, None
    while True:
        parts = max(1, -(-n // per_partition))
        dealt = waiting.select("key", "length", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(parts)).alias("part"))
        schema = "key long, length long, part long, place long, offset long, offered boolean"
        packed, _ = store(dealt.groupBy("part").applyInArrow(_packed_group(capacity), schema), "packed")
        sequence = F.shiftleft(F.lit(turn).cast("long"), 56) + F.shiftleft("part", 32) + F.col("place")
        packed = packed.select("key", "length", sequence.alias("sequence_id"), "offset", "offered")
        n, bins = packed.where("offered").agg(F.count("*"), F.count_distinct("sequence_id")).first()
        done = parts == 1 or not n or (offered_bins is not None and bins >= offered_bins)
        settled.append((packed if done else packed.where("not offered")).select("key", "sequence_id", "offset"))
        if done:
            break
        waiting, offered_bins, turn = packed.where("offered"), bins, turn + 1
    places = reduce(DataFrame.union, settled)
    return rows.join(places, "key").select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, from pieces with their ``ids`` and places."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )
