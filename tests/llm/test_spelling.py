"""Spelling variants against brute force."""

import itertools

import numpy as np
import pytest

from churnwise.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows, key=str)


def test_pairs_are_found_once():
    rng = np.random.default_rng(4)
    for turn in range(100):
        text = lambda n: "".join(rng.choice(list("ab" if turn % 2 else "abcé"), n))
        size = int(rng.integers(0, 6))
        shorter, longer = (sorted({text(size + more) for _ in range(rng.integers(1, 30))}) for more in (0, 1))
        found = [frozenset(p) for p in spelling.near_pairs(shorter, longer)]
        expected = [frozenset(p) for p in [*itertools.combinations(shorter, 2), *itertools.product(shorter, longer)] if _near(*p)]
        assert sorted(map(sorted, found)) == sorted(map(sorted, expected))


@pytest.mark.parametrize("letters", [1, 60, 200_000])
def test_variants_match_brute_force_however_words_are_dealt(spark, letters):
    # Made-up words: many with a beginning in common, short ones, and long ones.
    rng = np.random.default_rng(5)
    words = {"common" + "".join(rng.choice(list("abc"), rng.integers(0, 5))) for _ in range(150)}
    words |= {"".join(rng.choice(list("xyé"), rng.integers(1, 5))) for _ in range(60)} | {"z" * 400, "z" * 401, "z" * 200 + "a" + "z" * 200}
    counts = {w: int(2 ** rng.integers(0, 12)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.variants(table, letters_per_partition=letters).collect()), key=str) == _expected(counts)


def test_chains_lead_to_their_last_word_and_empty_tables_stay_empty(spark):
    counts = {"a" * (i + 1): 2**i for i in range(12)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.root for r in spelling.variants(table).collect()} == {"a" * 12}
    assert spelling.variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Élan élan ÉLAN, abcde-Abcde x"), (1, "ABCDE\nabcd"), (2, None), (None, ""), (None, "ßtraße " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, spelling.word_counts(spelling.letter_runs(docs)).collect())) == [("abcde", 3), ("ßtraße", 3)]
