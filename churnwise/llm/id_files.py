"""Token-id files: documents as one sorted stream of ids, packed with Simple-8b.

Texts are put in order first, so their ids are written once, in place.  A file
is a Parquet file whose rows are segments of the stream: the documents' ids and
lengths, the packed words, and the place of each block's first word, by which a
reader can decode any part.  Spark's writer commits the files, so a lost executor
leaves none half written, and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm import simple8b
from churnwise.llm.bpe import byte_symbols
from churnwise.llm.pieces import PieceCache, cut, laid_out, plain, text_chunks

_SEGMENT = (
    "part int, segment long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, block_starts array<long>"
)
# Rare words are most of all distinct ones; what is forgotten has to be encoded again.
_CACHE_BYTES = 200_000_000
_caches: dict[str, PieceCache] = {}


def _piece_cache(tokenizer_json: str) -> PieceCache:
    """This Python worker's tokenizer with the pieces it has encoded so far."""
    if tokenizer_json not in _caches:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        model, symbols = tokenizer.model, dict(enumerate(byte_symbols()))
        space = symbols[ord(" ")]
        # Pieces have few ids, for which this takes a fraction of an array's time.
        as_bytes = lambda ids: struct.pack(f"<{len(ids)}I", *ids)

        def encode(piece: str) -> bytes:
            word, mark = piece, b""
            if piece[-1:] in (",", ".") and piece[:1] == " " and piece[1:-1].isalpha():
                # A mark that ends a word is a token of its own.
                word, mark = piece[:-1], marks[piece[-1]]
                known = cache.known.get(word)
                if known is not None:
                    return known + mark
            if word[:1] == " " and word[1:].isalpha():
                # One word with its space is what the vocabulary's merges work on, as they are.
                plain = word[1:] if word.isascii() else word[1:].encode().decode("latin-1").translate(symbols)
                return as_bytes([token.id for token in model.tokenize(space + plain)]) + mark
            return as_bytes(tokenizer.encode(piece, add_special_tokens=False).ids)

        marks = {m: as_bytes(tokenizer.encode(m, add_special_tokens=False).ids) for m in ",."}
        cache = _caches[tokenizer_json] = PieceCache(encode, _CACHE_BYTES)
    return _caches[tokenizer_json]


def encode_texts(texts: pa.Array, tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each text has.

    For tokenizers that split a text at white space first, as byte-level BPE does, and have no other
    step before; ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """
    cache = _piece_cache(tokenizer_json)
    fits = plain(texts)
    if fits.all():
        pieces, places, counts = cut(texts)
        return laid_out(cache.all(pieces), places, counts)
    parts = [
        encode_texts(texts.slice(i, 1), tokenizer_json)[0] if fits[i] else np.frombuffer(cache.encode(texts[i].as_py()), "<u4")
        for i in range(len(texts))
    ]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def write_id_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the ids of every text, each closed by ``end_id``, in ascending ``doc_id``.

    Null and empty texts have the end id alone.  Rows with equal ids follow each other in an order
    that depends on their texts only; null ids come first.  An empty table gives files without
    segments.  Other columns of ``docs`` are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("part", pa.int32()), ("segment", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("block_starts", pa.list_(pa.int64()))]
        )
        for batch in batches:
            first = 0
            for texts in text_chunks(batch.column(1)):
                ids, lengths = encode_texts(texts, tokenizer_json)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                words, starts = simple8b.encode(ids)
                row = {
                    "part": part, "segment": segment, "n_ids": len(ids),
                    "doc_ids": batch.column(0).slice(first, len(texts)).to_pylist(),
                    "lengths": lengths + 1, "words": words.astype("<u8").tobytes(), "block_starts": starts,
                }
                yield pa.RecordBatch.from_pylist([row], schema)
                first, segment = first + len(texts), segment + 1

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, _SEGMENT).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of every document in the files.

    The checksum is that of the decoded ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = batch.column(4)[i].values.to_numpy()
                ends = np.cumsum(lengths)
                words = np.frombuffer(batch.column(5)[i].as_buffer(), "<u8")
                data = memoryview(simple8b.decode(words, batch.column(2)[i].as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for n, e in zip(lengths.tolist(), ends.tolist(), strict=True)]
                place = [pa.array(np.full(len(ends), batch.column(c)[i].as_py())) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*place, batch.column(3)[i].values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    # Ids before each segment: those of earlier parts, then those of earlier segments of its part.
    sizes = segments.select("part", "segment", "n_ids")
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before_part = F.coalesce(F.sum("n_ids").over(so_far.orderBy("part")), F.lit(0))
    before_segment = F.coalesce(F.sum("n_ids").over(so_far.partitionBy("part").orderBy("segment")), F.lit(0))
    offsets = sizes.withColumn("earlier", before_segment).join(parts.select("part", before_part.alias("before")), "part")
    offsets = offsets.select("part", "segment", (F.col("before") + F.col("earlier")).alias("offset"))
    docs = segments.mapInArrow(decoded, "part long, segment long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
