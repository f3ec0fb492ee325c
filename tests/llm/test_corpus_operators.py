"""Corpus operators against brute force, exact round trips and held-out rows, on small tables made here."""

import itertools
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnwise.llm import bpe, id_files, language_model, mixing, queries, secrets, simhash, simple8b, toxicity, url_filter, vectors, weighted_sets
from churnwise.llm.components import connected_components

DOCS = "doc_id long, text string, source string, label string"
WORDS = "red green blue one two three four five six seven".split()


def _docs(spark):
    """Made-up texts: copies, near copies, null, empty, white space, one long text, repeated and missing ids."""
    rng = np.random.default_rng(3)
    base = " ".join(rng.choice(WORDS, 400))
    texts = [base, base, base + " end", None, "", " \n\t ", "One  two\nthree.", " ".join(rng.choice(WORDS, 30_000)), "a", "a"]
    rows = [(i, text, None if i == 4 else f"s{i % 3}", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (8, "a", "s2", "x"), (None, "no id", "s0", "x")], DOCS)


def _components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 40)] + [(30, 31), (50, 50)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 21)} | {i: 30 for i in range(31, 40)}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.25).tolist()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, [2 * x for x in rows[0][1]]), (202, rows[0][1])]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table, tile_rows=16, leading=(2, 4)).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = _components(len(rows), np.argwhere(near).tolist())
    expected = {rows[i][0]: (int(near[i].sum()), rows[root[i]][0]) for i in range(len(rows))}
    assert got == expected | {i: (0, i) for i, _ in odd}
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_similar_vectors_link_within_every_length(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(0, 50, 10)]
    rows += [(100, [1.0, 0.0]), (101, [1.0, 0.0]), (102, [5.0, 0.1]), (103, [0.0, 1.0]), (200, [2.0]), (201, [3.0]), (202, [-1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table).collect()}
    assert got == {
        **{0: (0, 0), 10: (3, 10), 20: (3, 10), 30: (3, 10), 40: (3, 10)},
        **{100: (2, 100), 101: (2, 100), 102: (2, 100), 103: (0, 103)},
        **{200: (1, 200), 201: (1, 200), 202: (0, 202)},
    }


def test_simhash_groups_match_brute_force(spark):
    docs = _docs(spark)
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = [simhash.fingerprint(r.text) for r in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = _components(len(rows), links)
    expected = sorted((r.doc_id, rows[root[i]].doc_id) for i, r in enumerate(rows))
    got = simhash.near_duplicate_groups(docs).where("doc_id is not null").select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == expected
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up texts: an id delivered twice, an id with two unrelated texts, and copies without an id.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcd")
    rows = [(5, one), (5, one), (7, one), (5, two), (3, two), (None, two), (None, three), (None, three), (8, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (3, two), (None, three), (8, four)], key=str)
    assert simhash.keep_first(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_fingerprint_links_are_complete(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    start = int(rng.integers(1 << 62))
    prints = {start} | {start ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(1, 6))) for _ in range(60)}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}
    assert {tuple(r) for r in links.collect()} == expected


def test_secrets_are_found_linked_and_masked(spark):
    # Credentials below are made up for this test.
    access, key = "AKIA" + "A1B2C3D4E5F6G7H8", "wJalr9XUtnFEMIzK7MDENGbPxRfiCYEXAMPLEKEY"
    text = f"é Password: 'abcdef123456' and {access} with {key} at https://store.example.com/x"
    kinds = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.secret_spans(text)]
    assert kinds == [
        ("assign", "Password: 'abcdef123456"), ("access", access), ("key", key), ("endpoint", "https://store.example.com/x")
    ]
    assert secrets.secret_spans(f"{key} at https://store.example.com/x, user: someone") != []
    for clean in (f"only {key}", "see https://store.example.com/x", "user: someone", "token: short", None, "", "a" * 9 + "g"):
        assert secrets.secret_spans(clean) == [], clean
    # Long words take time in proportion to their length, and an address behind them is still found.
    for word in ("z" * 1_000_000, "9://" * 250_000):
        long = secrets.secret_spans(f"{access} password=abcdef123456 {word} s3://bucket", scope_chars=2_000_000)
        assert (len(long), secrets.KINDS[long[-1][1]]) == (3, "endpoint"), word[:9]
    docs = spark.createDataFrame([(1, text, 9), (1, None, 9), (2, "clean", 5)], "doc_id long, text string, n_chars long")
    masked = {r.text: r.n_chars for r in secrets.redact_secrets(docs).collect()}
    assert masked == {"é [secret]' and [secret] with [secret] at [secret]": 50, None: None, "clean": 5}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_mixture_meets_targets_without_repeating_a_document_too_often(spark):
    rows = [(i, "big" if i % 2 else ("small", None, "tiny")[i // 2 % 3 if i < 30 else 0], 1 + i % 50) for i in range(400)] + [(999, "big", 0)]
    sized = spark.createDataFrame(rows, "key long, source string, size long").withColumn("mark", F.col("key"))
    pieces, sources = mixing.mixture(sized, block_words=16)
    taken = {r.key: r.n for r in pieces.groupBy("key").agg(F.sum("words").alias("n")).collect()}
    assert all(taken.get(key, 0) <= 3 * size for key, _, size in rows)
    table = {r.source: r for r in sources.collect()}
    assert sum(r.target for r in table.values()) == pytest.approx(sum(size for _, _, size in rows))
    for source, row in table.items():
        assert row.target <= 3 * row.source_size
        assert abs(sum(taken.get(k, 0) for k, s, _ in rows if s == source) - row.target) <= 1
    assert pieces.groupBy("slot").agg(F.sum("words").alias("n")).where("n > 16").count() == 0
    assert mixing.mixture(sized.limit(0))[0].count() == 0


def test_mixture_does_not_depend_on_how_files_are_split(spark, work_dir):
    docs = _docs(spark).union(spark.range(2000).selectExpr("id + 100", "repeat(concat(id, ' '), 1 + id % 90)", "concat('s', id % 4)", "'x'"))
    docs.repartition(4).write.option("parquet.block.size", 20_000).parquet(f"{work_dir}/documents.parquet")
    found = []
    for size in (10_000_000, 20_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(str, queries.source_mix(spark, work_dir).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0]) == 2012


def test_source_targets_match_plain_resharing(spark):
    # Sizes by source; weights 1, 2, 3 in turn and at most three times a source's size.
    sizes = {"a": 1000, "b": 10, "c": 40, "d": 3000, "e": 5, None: 100}
    sized = spark.createDataFrame([(k, n) for k, n in sizes.items()], "source string, size long")
    weight = {k: (1, 2, 3)[i % 3] for i, k in enumerate(sizes)}
    target, rest, open_sources = {}, float(sum(sizes.values())), set(sizes)
    while open_sources:
        rate = rest / sum(weight[k] for k in open_sources)
        full = {k for k in open_sources if rate * weight[k] > 3 * sizes[k]}
        if not full:
            target |= {k: rate * weight[k] for k in open_sources}
            break
        target |= {k: 3.0 * sizes[k] for k in full}
        rest -= sum(3 * sizes[k] for k in full)
        open_sources -= full
    assert {r.source: r.target for r in mixing.source_targets(sized).collect()} == pytest.approx(target)


def test_toxicity_learns_words_and_leaves_clean_texts(spark):
    rng = np.random.default_rng(5)
    text = lambda toxic: " ".join([*rng.choice(WORDS, 40), *(["nastyword"] * toxic)])
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("bad").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    kept = {r.doc_id for r in toxicity.keep_clean(docs.where("doc_id >= 400"), model).collect()}
    assert kept == {i for i, _, bad in rows if i >= 400 and not bad}
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in toxicity.score_toxicity(odd, model).collect()}) == 1
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, labels.limit(0))).first().score == 0.5


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, (1 << 64) - 1])
@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_simple8b_round_trip(n, top):
    values = (np.random.default_rng(n).random(n) ** 3 * top).astype(np.uint64)
    if n > 3:
        values[1], values[2], values[3] = (1 << 64) - 1, 1 << 63, 0
    words, starts = simple8b.encode(values)
    assert (simple8b.decode(words, n) == values).all()
    for block, start in enumerate(starts):
        part = values[block * simple8b.BLOCK : (block + 1) * simple8b.BLOCK]
        assert (simple8b.decode(words[start:], n)[: len(part)] == part).all() if len(starts) == 1 else True


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_id_files_hold_what_the_tokenizer_gives(spark, work_dir):
    from tokenizers import Tokenizer

    docs, file = _docs(spark), _file("byte_bpe_50k.json")
    id_files.write_id_files(docs, f"{work_dir}/ids", file, 2)
    got = sorted(id_files.read_id_files(spark, f"{work_dir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    encode = lambda text: [*Tokenizer.from_str(file).encode(text or "", add_special_tokens=False).ids, 2]
    expected = {r.doc_id: encode(r.text) for r in docs.collect()}
    start = 0
    for row in got:
        ids = expected[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_merge_automaton_encodes_and_decodes_like_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = _file("word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_str(file), np.random.default_rng(2)
    texts = ["aaaa aaaaa!!!!! ΑΣ İx é <|endoftext|>b 12½ don't", "", None, "\x1c \t", *("".join(rng.choice(list("aabet .!\né"), 40)) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.decode_documents(bpe.encode_documents(docs, file), file).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_words_are_encoded_in_little_memory():
    from tokenizers import Tokenizer

    file = _file("word_bpe_49k.json")
    encoder, tokenizer = bpe.WordTokenizer(file), Tokenizer.from_str(file)
    letters = "".join(np.random.default_rng(4).choice(list("etaoinshr"), 100_000))
    for word in (letters, "a" * 100_000, "!?" * 50_000):
        tracemalloc.start()
        ids = np.frombuffer(encoder.encode(word), "<u4").tolist()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids
        assert peak < 100_000_000


def test_words_seen_before_are_not_encoded_again():
    cache = id_files._piece_cache(_file("byte_bpe_50k.json"))
    cache.clear()
    cache.all([" again"])
    cache.bytes = 150_000_000  # as after some 600,000 other words
    cache.all([" other"])
    assert " again" in cache.known
    cache.clear()


def test_weighted_samples_estimate_generalised_jaccard(spark):
    left, right = "a " * 6 + "b " * 3 + "c d e f", "a " * 2 + "b " * 6 + "c d x y"
    texts = spark.createDataFrame([(0, left), (1, right), (2, left), (3, None), (4, "")], "row long, text string")
    found = weighted_sets.fingerprints(texts, ["row"], 200)
    prints = {r.row: r.samples for r in found.collect()}
    assert prints[0] == prints[2] and prints[3] == prints[4]
    # Smaller counts add up to 7, larger ones to 18.
    assert np.mean(np.array(prints[0]) == np.array(prints[1])) == pytest.approx(7 / 18, abs=0.12)


def test_fingerprints_of_the_usual_size_tell_likeness_closely(spark):
    # Made-up pairs of texts: 70 words in common and 15 of their own each.
    text = lambda pair, own: " ".join([*(f"w{pair}.{i}" for i in range(70)), *(f"{own}{pair}.{i}" for i in range(15))])
    texts = spark.createDataFrame([(2 * p + k, text(p, "ab"[k])) for p in range(300) for k in (0, 1)], "row long, text string")
    prints = {r.row: np.array(r.samples) for r in weighted_sets.fingerprints(texts, ["row"]).collect()}
    errors = np.array([np.mean(prints[2 * p] == prints[2 * p + 1]) - 0.7 for p in range(300)])
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.05


def test_long_texts_throw_one_dart_for_each_word(spark):
    texts = spark.createDataFrame([(0, " ".join(f"w{i % 4000}" for i in range(5000))), (1, "one")], "row long, text string")
    counts = {r.row: r["count"] for r in weighted_sets.darts(texts, ["row"]).groupBy("row").count().collect()}
    assert counts == {0: 5000, 1: 32 * weighted_sets.SAMPLES}


def test_packed_fingerprints_keep_every_sample_in_twenty_bits(spark):
    samples = F.array(*map(F.lit, [0, 5, 70_000, (1 << 20) - 1]))
    packed = spark.range(1).select(weighted_sets.packed(samples).alias("packed"))
    row = packed.select(F.length("packed").alias("size"), weighted_sets.unpacked("packed").alias("digits")).first()
    assert row.size == 10
    assert [int(digits, 16) for digits in row.digits] == [0, 5, 70_000, (1 << 20) - 1]


def test_edited_texts_take_their_end_from_the_next_document(spark):
    texts = ["abcde", "12", None, "é€😀xyz"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    got = {r.row: r.edited for r in weighted_sets.edited_texts(docs, weighted_sets.neighbours(docs)).collect()}
    assert got == {3: "é€😀", 2: "", 1: "1a", 0: "abcé€"}


def test_language_model_matches_plain_counts(spark):
    docs = _docs(spark).where("doc_id != 7")
    rows = language_model.score_texts(docs, F.col("doc_id") < 6, block_bytes=3000).collect()
    words = lambda text: [*(text or "").lower().split(), None]
    training = [w for r in docs.where("doc_id < 6").collect() for w in words(r.text)]
    known, size = {w: training.count(w) for w in set(training)}, len(training)
    expected = sorted(
        (len(words(r.text)), sum(w in known for w in words(r.text)),
         round(sum(np.log10((known.get(w, 0) + 1) / (size + len(known) + 1)) for w in words(r.text)), 6))
        for r in docs.where("doc_id is not null").collect()
    )
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows if r.doc_id is not None) == expected
    assert {r.train_tokens for r in rows} == {size} and all(r.score < 0 for r in rows)


def _chained_score(text, training, strengths=(1000.0, 20.0), discount=0.6):
    """Log10 probability of ``text``, read word by word: each memory falls back on the next shorter one."""
    words = lambda t: ["<", *(t or "").lower().split(), ">"]
    seen, left = Counter(), Counter()
    for own in map(words, training):
        for i in range(1, len(own)):
            for memory in (own[i:i], own[i - 1 : i], own[i - 2 : i] if i > 1 else None):
                if memory is not None:
                    seen[(*memory, own[i])] += 1
                    left[tuple(memory)] += 1
    known = sum(len(k) == 1 for k in seen)
    own, total = words(text), 0.0
    for i in range(1, len(own)):
        once = seen[(own[i],)]
        weight = ((once - discount) if once else discount * known) / left[()]
        for length, strength in enumerate(strengths, 1):
            if length <= i:
                memory = tuple(own[i - length : i])
                weight = (seen[(*memory, own[i])] + strength * weight) / (left[memory] + strength)
        total += np.log10(weight)
    return total


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_language_model_follows_chains_of_shorter_memories(spark, block_bytes):
    texts = ["the cat sat on the mat", "The cat sat", "a cat sat on a dog", None, "", "the", "on the mat the cat sat", "on the mat", "zzz the cat yyy sat"]
    texts += ["the cat sat on the mat"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 3 != 2, block_bytes=block_bytes).collect()
    training = [t for i, t in enumerate(texts) if i % 3 != 2]
    assert {r.doc_id: round(r.score, 9) for r in got} == {i: round(_chained_score(t, training), 9) for i, t in enumerate(texts)}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_urls_follow_the_longest_rule_then_their_template(spark):
    rules = [url_filter.Rule("org/", True), url_filter.Rule("a.org/x/", False), url_filter.Rule("com/bad/", False)]
    urls = ["http://A.org/x/1?q", "http://b.a.org/x/2#f", "http://ba.org/x/3", "no url", None, "ftp://z.net", "http://n.net/bad/7"]
    urls += [f"http://h{i}.com/bad/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.org", "/x/1", "a.org/x/", "block") and got[1] == ("b.a.org", "/x/2", "a.org/x/", "block")
    assert got[2] == ("ba.org", "/x/3", "org/", "allow") and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][:3] == ("z.net", "", None) and got[6][2:] == (None, "block") and len(got) == len(urls)


def test_urls_are_told_apart_at_any_depth(spark):
    for deep in ("/s/t/u/v", "/a/b/c/d/e/f/g/h/i"):
        rules = [url_filter.Rule(f"com{deep}/bad/", False), url_filter.Rule(f"com{deep}/good/", True)]
        urls = [f"http://h{i}.com{deep}/{part}/{i}" for i in range(30) for part in ("bad", "good")]
        urls += [f"http://n.net{deep}/bad/7", f"http://n.net{deep}/good/7", "http://n.net/s"]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
        assert len(got) == len(urls) and (got[60], got[61]) == ("block", "allow"), deep
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_tiles_of_vectors_are_stored_once_however_many_they_meet(spark):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, rng.normal(size=16).tolist()) for i in range(640)], "vec_id long, embedding array<double>")
    written = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/churnwise/vector-tiles"
    before = set(os.listdir(written)) if os.path.exists(written) else set()
    assert vectors.similar_vectors(table, tile_rows=16).count() == 640
    (folder,) = set(os.listdir(written)) - before
    tiles = spark.read.parquet(f"{written}/{folder}")
    assert tiles.count() >= 40
    assert tiles.agg(F.sum(F.length("units"))).first()[0] == 640 * 16 * 8
