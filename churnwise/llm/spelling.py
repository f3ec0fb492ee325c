"""Words one edit apart, by composing the vocabulary's acceptor with a one-edit transducer and itself.

The composition runs in partitions that begin in one state each.  Two words one edit apart agree
in all that lies before the edit and behind it.  So if a window is halved, they agree in one of
the halves, and the edit is in the other.  Words that agree outside a window start from the same
state and meet in one partition; each pair has exactly one partition, that of the first place where
the words differ.  A partition with too many letters for a task is halved again, whatever word or
beginning it is that so many others share.

In a partition the words between the agreed ends become a minimal acyclic automaton.  Walks through
it that have made no edit yet are in the same state on both sides; an edit splits them, and
whatever both sides still accept completes a pair.  Pairs are counted where they are found, so what
leaves a partition is one row a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.stored import store

LETTERS_PER_PARTITION = 200_000

State = int


class Acceptor:
    """The minimal acyclic automaton of some words, with the states reached from one another by symbol."""

    def __init__(self, words: list[str]):
        """``words`` in ascending order, without repeats."""
        self.arcs: list[dict[str, State]] = []
        self.final: list[bool] = []
        self.registered: dict[tuple, State] = {}
        # States on the path of the latest word, which may still grow: arcs and whether a word ends there.
        path: list[tuple[dict, bool]] = [({}, False)]
        latest = ""
        for word in [*words, ""]:
            same = 0
            while same < min(len(word), len(latest)) and word[same] == latest[same]:
                same += 1
            while len(path) > same + 1:
                state = self._register(*path.pop())
                path[-1][0][latest[len(path) - 1]] = state
            if not word:
                path[0] = (path[0][0], path[0][1] or "" in words[:1])
                continue
            path += [({}, i == len(word) - 1) for i in range(same, len(word))]
            latest = word
        self.start = self._register(*path.pop())

    def _register(self, arcs: dict[str, State], final: bool) -> State:
        key = (final, *arcs.items())
        state = self.registered.get(key)
        if state is None:
            state = self.registered[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return state


def shared_endings(left: Acceptor, right: Acceptor) -> Callable[[State, State], list[str]]:
    """A function that gives all texts which a state of ``left`` and one of ``right`` both accept."""
    known: dict[tuple[State, State], list[str]] = {}

    def shared(x: State, y: State) -> list[str]:
        todo = [(x, y)]
        while todo:
            pair = todo[-1]
            if pair in known:
                todo.pop()
                continue
            a, b = left.arcs[pair[0]], right.arcs[pair[1]]
            both = [(c, (a[c], b[c])) for c in a if c in b]
            missing = [p for _, p in both if p not in known]
            if missing:
                todo += missing
                continue
            endings = [""] if left.final[pair[0]] and right.final[pair[1]] else []
            known[pair] = endings + [c + rest for c, p in both for rest in known[p]]
            todo.pop()
        return known[x, y]

    return shared


def near_pairs(shorter: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs one replaced symbol apart within ``shorter``, and one inserted symbol apart from ``shorter`` to ``longer``.

    Both lists are sorted, without repeats; ``shorter`` has words of one length, ``longer`` of one
    symbol more.  Each pair comes once.
    """
    left = Acceptor(shorter)
    shared = shared_endings(left, left)
    todo = [(left.start, "")]
    while todo:
        state, begin = todo.pop()
        arcs = list(left.arcs[state].items())
        for i, (c, x) in enumerate(arcs):
            todo.append((x, begin + c))
            for d, y in arcs[i + 1 :]:
                for end in shared(x, y):
                    yield begin + c + end, begin + d + end
    if not longer:
        return
    right = Acceptor(longer)
    shared = shared_endings(left, right)
    pairs = [(left.start, right.start, "")]
    while pairs:
        x, y, begin = pairs.pop()
        for c, after in right.arcs[y].items():
            # The inserted symbol differs from what follows it on the other side, or one insertion would count as several.
            for end in shared(x, after):
                if end[:1] != c:
                    yield begin + end, begin + c + end
            if c in left.arcs[x]:
                pairs.append((left.arcs[x][c], after, begin + c))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word in its partition: their number and the most frequent one."""

    def found(group: list[tuple]) -> Iterator[tuple]:
        base, begin, stop = group[0][1:4]
        behind = base - stop
        inside = {(w[begin : len(w) - behind]): (w, n) for _, _, _, _, w, n in group}
        split = lambda length: sorted(m for m, (w, _) in inside.items() if len(w) == length)
        best: dict[str, list] = {}
        for a, b in near_pairs(split(base), split(base + 1)):
            # A symbol inserted at the very end of the window belongs to the partition behind it.
            if behind and b[:-1] == a:
                continue
            for (word, _), (near, n) in ((inside[a], inside[b]), (inside[b], inside[a])):
                entry = best.setdefault(word, [0, 0, ""])
                entry[0] += 1
                if (-n, near) < (-entry[1], entry[2]):
                    entry[1:] = n, near
        return ((word, *entry) for word, entry in best.items())

    def rows() -> Iterator[tuple]:
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if group and row[0] != group[0][0]:
                    yield from found(group)
                    group = []
                group.append(row)
        if group:
            yield from found(group)

    names = ["word", "n_near", "form_n", "form"]
    waiting: list[tuple] = []
    for row in rows():
        waiting.append(row)
        if len(waiting) == 10_000:
            yield pa.record_batch(list(map(pa.array, zip(*waiting, strict=True))), names)
            waiting = []
    if waiting:
        yield pa.record_batch(list(map(pa.array, zip(*waiting, strict=True))), names)


def _halved(rows: DataFrame) -> DataFrame:
    """Each word in both halves of its window, with the key of the words that agree with it outside of the half."""
    middle = F.col("begin") + F.floor((F.col("stop") - F.col("begin")) / 2).cast("int")
    window = lambda begin, stop: F.struct(begin.alias("begin"), stop.alias("stop"))
    halves = F.explode(F.array(window(middle, F.col("stop")), window(F.col("begin"), middle))).alias("half")
    split = rows.select("word", "n", "base", halves).select("word", "n", "base", "half.*").where("begin < stop")
    before = F.substring("word", F.lit(1), F.col("begin"))
    behind = F.substring("word", F.char_length("word") - F.col("base") + F.col("stop") + 1, F.col("base") - F.col("stop"))
    return split.withColumn("key", F.md5(F.concat_ws("/", "base", "begin", "stop", before, behind).cast("binary")))


def near_words(words: DataFrame, letters_per_partition: int = LETTERS_PER_PARTITION) -> DataFrame:
    """``word``, ``n_near`` (words one edit away), ``form`` (the most frequent of them) and ``form_n`` of words that have any.

    ``words`` has distinct, non-empty ``word`` and its count ``n``.  An edit inserts, deletes or
    replaces one code point.  Of equally frequent words the first in code-point order counts.
    """
    length = F.char_length("word")
    # A word meets words of its own length and one more, and words of one less.
    bases = F.explode(F.array(length, length - 1)).alias("base")
    rows = words.select("word", "n", bases).where("base > 0").withColumn("begin", F.lit(0)).withColumn("stop", F.col("base"))
    ready = []
    while True:
        halves, _ = store(_halved(rows), "windows")
        inside = length - F.col("base") + F.col("stop") - F.col("begin")
        sizes = halves.groupBy(F.col("key").alias("group_key")).agg(
            F.count("*").alias("words"), F.sum(inside).alias("letters"), F.max((length == F.col("base")).cast("int")).alias("shorter")
        )
        # Words that meet nobody are done with; without a word of the base length there is no pair.
        met = halves.join(sizes.where("words > 1 and shorter = 1"), F.col("key") == F.col("group_key")).drop("group_key", "words", "shorter")
        wide = (F.col("letters") > letters_per_partition) & (F.col("stop") - F.col("begin") > 1)
        ready.append(met.where(~wide).drop("letters"))
        rows = met.where(wide).select("word", "n", "base", "begin", "stop")
        if rows.isEmpty():
            break
    together = ready[0]
    for more in ready[1:]:
        together = together.union(more)
    dealt = together.select("key", "base", "begin", "stop", "word", "n").repartition("key").sortWithinPartitions("key")
    counted = dealt.mapInArrow(_counted, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))).alias("best")
    return counted.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached from it by following ``form``, which never leads back.

    Every turn doubles the steps that a row has gone; counts at least double on each step, so there
    are few.
    """
    rows, _ = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = rows.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        further, _ = store(rows.join(ahead, rows["root"] == ahead["via"], "left"), "roots")
        moved = not further.where("beyond is not null").isEmpty()
        rows = further.select("word", F.coalesce("beyond", "root").alias("root"))
        if not moved:
            return rows


def variants(words: DataFrame, times: float = 2, letters_per_partition: int = LETTERS_PER_PARTITION) -> DataFrame:
    """Groups spelling variants: each word's usual ``form``, and the ``root`` that the forms lead to.

    ``words`` has distinct ``word`` and ``n``.  A word's form is its most frequent near word if that one
    is at least ``times`` (2 or more) as frequent, else null; the root of a word without form is the word.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; an empty table gives an empty table.
    """
    near, _ = store(near_words(words, letters_per_partition), "near-words")
    joined = words.select("word", "n").join(near, "word", "left")
    usual = F.col("form_n") >= F.col("n") * times
    formed, _ = store(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(runs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct ``word`` of at least ``least_length`` code points and ``least_count`` rows, with its count ``n``."""
    counts = runs.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def letter_runs(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """Each run of letters in every text, with its ``doc_id``; A to Z in lower case.  Null texts have none."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = F.translate("text", capitals, capitals.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"({letters})"))).alias("word"))
