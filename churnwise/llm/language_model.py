"""Language-model scores from a weighted backoff automaton.

A state is what the automaton remembers of a text: its last two words, its last
word, or nothing (the root).  What training saw next is an arc with its own weight;
for all else a weighted failure arc leads to the state that remembers one word less,
down to the root, whose arcs are single words.  Reading a text means one walk from
the start state, adding up weights.

The automaton of a large corpus fits in no single memory, so texts are dealt to
blocks and each block gets the part of the automaton that its texts can reach:
a block asks for the counts of its distinct words and phrases (two or three words),
owners of hash ranges add up what all blocks saw, and answer in the order of the
question.  Questions and answers are packed arrays with each word or phrase once per
block, so even the most frequent ones weigh no more than others; a block asks only
the owners of something it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.stored import store

# Hashes of the marks that open and close a text; no word hashes to them in practice.
_START, _END = np.uint64(1), np.uint64(2)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Block:
    """Distinct words and phrases of a block of texts, with their places in the texts."""

    def __init__(self, texts: pa.ChunkedArray, owners: int):
        words, sizes = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            sizes[i] = len(own) + 1
            words.append(np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)))
            words.append(np.array([_END]))
        tokens = np.concatenate(words or [np.zeros(0, np.uint64)])
        ends = np.cumsum(sizes)
        self.sizes = sizes
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)
        self.starts = ends - sizes
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[self.starts] = _START
        pairs = _joined(before, tokens)
        # Three words are a pair and the word after it; at the start of a text nothing lies before the pair.
        self.third = np.ones(len(tokens), bool)
        self.third[self.starts] = False
        triples = _joined(pairs[np.flatnonzero(self.third) - 1], tokens[self.third])
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.phrases, at = np.unique(np.concatenate([pairs, triples]), return_inverse=True)
        self.pair_at, self.triple_at = at[: len(pairs)], at[len(pairs) :]
        self.word_owner = (self.words % np.uint64(owners)).astype(np.int64)
        self.phrase_owner = (self.phrases % np.uint64(owners)).astype(np.int64)

    def counts(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the words and phrases in the texts flagged as ``training``."""
        weight = training[self.text_of]
        phrases = np.concatenate([self.pair_at[weight], self.triple_at[weight[self.third]]])
        return (
            np.bincount(self.word_at[weight], minlength=len(self.words)).astype(np.uint32),
            np.bincount(phrases, minlength=len(self.phrases)).astype(np.uint32),
        )

    def questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each owner of something in the block, with the places of its words and phrases."""
        owners = 1 + max(self.word_owner.max(initial=-1), self.phrase_owner.max(initial=-1))
        both = zip(_slices(self.word_owner, owners), _slices(self.phrase_owner, owners), strict=True)
        return ((owner, w, p) for owner, (w, p) in enumerate(both) if len(w) or len(p))


def _joined(history: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash of a word or phrase and the word after it."""
    mixed = (history ^ (history >> np.uint64(29))) * _MIX + token
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _packed(counts: np.ndarray) -> bytes:
    """Counts with all their lowest bytes first, then the next ones: those are nearly all zero and compress away."""
    return counts.view(np.uint8).reshape(-1, counts.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _slices(owner: np.ndarray, owners: int) -> Iterator[np.ndarray]:
    """Places of each owner's entries, in order."""
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=owners))[:-1])


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Total count of each distinct key, and the totals in the order of every list of keys."""
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.uint64)
    return totals, np.split(totals[at], ends)


def score_texts(
    docs: DataFrame,
    training: Column,
    strengths: tuple[float, float] = (1000.0, 20.0),
    discount: float = 0.6,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """Log10 probability of every row's text under a model of the rows where ``training`` holds.

    Words are what ASCII white space separates, with A-Z in lower case; a closing mark counts as a
    token.  All words outside the training texts are one unknown word.  ``discount`` is what each
    known word's count gives up to it; ``strengths`` is how many words seen after one word, and after
    two, weigh as much as what the next shorter memory says.  Phrases are told apart by 32 bits among
    those of their owner, so about one unseen phrase in 1,500 counts as a seen one.

    Returns ``doc_id``, ``trained`` (boolean), ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (the same text under single words with one added to each count) and ``score``.
    Null and empty texts consist of the closing mark; rows are kept, repeated ones included; without
    training texts all tokens are unknown; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("trained"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(1, math.ceil((size[0] + 100 * size[1]) / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    rows = rows.withColumn("block", block)

    def asked(table: pa.Table) -> pa.Table:
        texts = _Block(table.column("text"), blocks)
        word_counts, phrase_counts = texts.counts(table.column("trained").to_numpy())
        number = table.column("block")[0].as_py()
        keys = (texts.phrases >> np.uint64(32)).astype(np.uint32)
        out = [
            {
                "block": number, "owner": owner, "words": texts.words[w].tobytes(), "phrases": keys[p].tobytes(),
                "word_counts": _packed(word_counts[w]), "phrase_counts": _packed(phrase_counts[p]),
            }
            for owner, w, p in texts.questions()
        ]
        return pa.Table.from_pylist(out, question)

    def answered(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        counts = lambda name: [_unpacked(x, np.uint32) for x in table.column(name).to_pylist()]
        words, word_totals = _add_up(read("words", np.uint64), counts("word_counts"))
        _, phrase_totals = _add_up(read("phrases", np.uint32), counts("phrase_counts"))
        return pa.table(
            {
                "block": table.column("block"),
                "owner": table.column("owner"),
                "word_totals": pa.array([_packed(t) for t in word_totals], pa.binary()),
                "phrase_totals": pa.array([_packed(t.astype(np.uint32)) for t in phrase_totals], pa.binary()),
                # The owner's share of the vocabulary, told once.
                "tokens": [int(words.sum())] + [0] * (len(table) - 1),
                "vocabulary": [int((words > 0).sum())] + [0] * (len(table) - 1),
            }
        )

    question = pa.schema(
        [("block", pa.int32()), ("owner", pa.int32()), *((n, pa.binary()) for n in ("words", "phrases", "word_counts", "phrase_counts"))]
    )
    questions = rows.groupBy("block").applyInArrow(
        asked, "block int, owner int, words binary, phrases binary, word_counts binary, phrase_counts binary"
    )
    answers, _ = store(
        questions.groupBy("owner").applyInArrow(
            answered, "block int, owner int, word_totals binary, phrase_totals binary, tokens long, vocabulary long"
        ),
        "model-answers",
    )
    tokens, vocabulary = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()
    starts = rows.where("trained").count()

    def scored(texts: pa.Table, answer: pa.Table) -> pa.Table:
        own = _Block(texts.column("text"), blocks)
        word_totals, phrase_totals = np.zeros(len(own.words)), np.zeros(len(own.phrases))
        packed = {r["owner"]: r for r in answer.select(["owner", "word_totals", "phrase_totals"]).to_pylist()}
        for owner, w, p in own.questions():
            word_totals[w] = _unpacked(packed[owner]["word_totals"], np.uint64)
            phrase_totals[p] = _unpacked(packed[owner]["phrase_totals"], np.uint32)
        steps = walk(own, word_totals, phrase_totals, tokens, vocabulary, starts, strengths, discount)
        count = word_totals[own.word_at]
        per_text = lambda values: np.bincount(own.text_of, values, len(own.sizes))
        base = np.log10(count + 1) - math.log10(tokens + vocabulary + 1)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "trained": texts.column("trained"),
                "n_tokens": own.sizes,
                "n_known": per_text(count > 0).astype(np.int64),
                "train_tokens": np.full(len(own.sizes), tokens, np.int64),
                "base_score": per_text(base),
                "score": per_text(steps),
            }
        )

    return (
        rows.groupBy("block")
        .cogroup(answers.select("block", "owner", "word_totals", "phrase_totals").groupBy("block"))
        .applyInArrow(
            scored,
            "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def walk(
    texts: _Block,
    word_totals: np.ndarray,
    phrase_totals: np.ndarray,
    tokens: int,
    vocabulary: int,
    starts: int,
    strengths: tuple[float, float],
    discount: float,
) -> np.ndarray:
    """Log10 weight of each step of the walk through the automaton.

    The state after a word is the longest memory that training left at least once: two words, one, or
    none.  It follows from the counts at the places before, so the chains of failure arcs of all steps are
    followed together: from the root upwards, each longer memory adds its arc to what lies behind its
    failure arc.  A state that training never left has a failure arc of weight one.
    """
    unknown = discount * vocabulary / tokens if tokens else 1.0
    weight = np.where(word_totals > 0, (word_totals - discount) / max(tokens, 1), unknown)[texts.word_at]

    # How often training left the state of one word that each step starts in.
    left = np.empty(len(texts.word_at))
    left[1:] = word_totals[texts.word_at[:-1]]
    left[texts.starts] = starts
    seen = phrase_totals[texts.pair_at]
    weight = (seen + strengths[0] * weight) / (left + strengths[0])

    left = seen[np.flatnonzero(texts.third) - 1]
    weight[texts.third] = (phrase_totals[texts.triple_at] + strengths[1] * weight[texts.third]) / (left + strengths[1])
    return np.log10(weight)
