"""Packing of documents against brute force and the tokenizer."""

import os
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import packing
from churnwise.llm.queries import tokenizer_file


def _fewest(lengths, capacity):
    """Fewest bins by trying every place for every length."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i] and room not in rooms[:j]:
                place(i + 1, [*rooms[:j], room - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bounds_never_exceed_the_fewest_bins():
    rng = np.random.default_rng(8)
    tight = 0
    for _ in range(150):
        capacity = int(rng.integers(5, 40))
        lengths = sorted(rng.integers(1, capacity + 1, int(rng.integers(1, 9))).tolist(), reverse=True)
        fewest = _fewest(lengths, capacity)
        bound = packing.fewest_bins(np.array(lengths), capacity)
        assert bound <= fewest <= packing.best_fit(lengths, capacity)[2]
        tight += bound == fewest
    assert tight > 120
    # Three of these never share a bin, which their sum does not show.
    assert packing.fewest_bins(np.array([41] * 10), 100) == 5


@pytest.mark.parametrize("per_partition", [40, 50_000])
def test_packing_is_gapless_and_close_to_the_bound(spark, per_partition):
    rng = np.random.default_rng(9)
    lengths = [*np.minimum(rng.exponential(25, 2000).astype(int) + 1, 100).tolist(), 0, 100, 100]
    rows = spark.createDataFrame([(i % 1500, n, "x") for i, n in enumerate(lengths)], "key long, length int, sequence string")
    packed = packing.pack(rows, 100, per_partition).collect()
    assert sorted((r.key, r.length) for r in packed) == sorted((i % 1500, n) for i, n in enumerate(lengths))
    bins = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for places in bins.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 100 and all(a[1] == b[0] for a, b in pairwise(places))
    bound = packing.fewest_bins(np.array(lengths), 100)
    assert bound <= len(bins) <= bound * 1.01 + 1
    assert packing.pack(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(rows, 99)


def test_pieces_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(file)
    texts = ["Élan,  ΑΣ. don't <|endoftext|> é, 12½ naïve.\nÀ́ İx ﬁn, end.", "", None, "word " * 50, "x" * 3000 + ", tail"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("ids", F.lit(1))
    pieces = packing.cut_documents(docs, file, end_id=7, most_tokens=16)
    found = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        rows = found[i][::2] if i == 0 else found[i]
        assert [x for r in rows for x in np.frombuffer(r.ids, "<u4").tolist()] == expected
        assert [r.start for r in rows] == list(range(0, len(expected), 16)) and all(r.length == len(r.ids) / 4 for r in rows)
    sequences = packing.sequences(packing.pack(pieces, 16)).collect()
    assert sum(len(r.ids) for r in sequences) == sum(len(r.ids) for rows in found.values() for r in rows)
    assert max(len(r.ids) for r in sequences) <= 64
