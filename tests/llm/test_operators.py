"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcurve.llm import bpe, mixing, near_duplicates, nearest_vectors, quality, sharding, token_counts, url_filters
from loadcurve.llm.tables import ship_package

DOCS = "doc_id long, text string, source string, size int, copies string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, very long, repeated, with symbols and other scripts."""
    ship_package(spark)
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("alpha bet gämma delta's eps zeta42 eta# theta".split()) for _ in range(n))
    texts = [None, "", " \n\t", "a", "x" * 5000, "line one\nline one\n\nline two\nline one", "日本 語　だ 🙂", say(12000),
             "  two  spaces\n\n\nand breaks  ", "<|endoftext|> it's", *[say(rng.randrange(1, 90)) for _ in range(60)]]
    texts += [texts[7], texts[20]]
    rows = [(i, t, rng.choice(["s1", "s2", "s10", None]) if i else "s1", 7, "x") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCS), spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library_and_decodes_exactly(docs):
    rows, df, empty = docs
    run = bpe.codec(bpe.rank_file())
    got = {r.doc_id: r for r in bpe.token_digests(df).collect()}
    assert all(r.exact for r in got.values()) and len(got) == len(rows)
    for i, t, *_ in rows:
        whole = run._encoding.encode_ordinary(t or "")
        assert got[i].n_tokens == len(whole)
        assert run.encode(t, piece_chars=50).tolist() == whole
    assert bpe.token_digests(empty).count() == 0


def test_stage_tells_whether_tokens_decode_to_the_text(docs, spark):
    rows, df, empty = docs
    stage = lambda: corpus_pipeline.encode_texts(spark, df.withColumn("lang", F.lit("en")), "").collect()
    run = bpe.codec(bpe.rank_file())
    got = stage()
    assert len(got) == len(rows) and all(r.exact for r in got)
    assert all(run.decode(np.array(r.token_ids, dtype=int)) == (rows[r.doc_id][1] or "").encode() for r in got)


def test_section_counts_add_up(docs):
    rows, df, empty = docs
    tokens = {r.doc_id: r.n_tokens for r in bpe.token_digests(df).collect()}
    sections = token_counts.section_token_counts(df).collect()
    total = Counter()
    for r in sections:
        total[r.doc_id] += r.n_tokens
    assert {i: total[i] for i in tokens} == tokens
    assert {r.doc_id for r in sections} == set(tokens)
    assert token_counts.section_token_counts(empty).count() == 0


def test_quality_counts_match_brute_force(docs):
    rows, df, empty = docs
    got = {r.doc_id: r for r in quality.quality_report(df).collect()}
    for i, t, *_ in rows:
        words = WORD.findall(t or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        seen, lines = set(), 0
        for line in (t or "").split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), lines, len(again), failed)
        assert not (r.kept and failed)
    kept = quality.keep_good(df)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in got.values())
    assert quality.quality_report(empty).count() == 0


def prose(rng, size):
    """Made-up sentences of common words in four languages, most of them used rarely."""
    words = ("the of and to in is that for it was on are with as his they at be this from have or by one had not but what "
             "all were when we there can an your which their said if will each about how up out them then she many some so "
             "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
             "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas vous par sur faire plus dire "
             "el la los las por con una para como más pero sus ya este cuando muy sin sobre también hasta hay donde quien "
             "Straße Regierung Wasser maison lumière journée ciudad montaña trabajo window garden evening market").split()
    text = ""
    while len(text) < size:
        picked = [words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randrange(5, 16))]
        text += " ".join(picked).capitalize() + ". "
    return text[:size]


def kept(texts):
    return quality.measure(pa.array(texts)).field("kept").to_pylist()


def test_text_without_structure_is_rejected_at_every_length():
    # All made up: encoded random bytes and random words.
    rng = random.Random(3)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    sizes = (850, 1700, 3100, 5000, 9000, 12700, 30000)
    for size in sizes:
        code = base64.b64encode(rng.randbytes(size)).decode()[:size]
        lines = "\n".join(code[i:i + 40] for i in range(0, size, 40))
        drawn = " ".join("".join(rng.choices(signs, k=rng.randrange(4, 12))) for _ in range(size // 8))
        assert kept([lines, drawn, prose(rng, size)]) == [False, False, True], size


def test_chunks_cover_the_end_of_a_text():
    rng, chunk = random.Random(6), quality.CHUNK_BYTES
    good = lambda size: prose(rng, size).encode()[:size].decode(errors="ignore")
    fill = lambda text, size: text + "=" * (size - len(text.encode()))
    texts = [fill(good(chunk), chunk + 3400),               # the end is a bad chunk of two
             fill(good(chunk), chunk + 300),                # a short line at the end
             fill(good(2 * chunk), 3 * chunk) + "= the end",  # one of three, not counted twice
             good(3 * chunk + 1000)]
    assert kept(texts) == [False, True, True, True]
    assert quality.measure(pa.array(texts)).field("n_bad_chunks").to_pylist() == [1, 0, 1, 0]


def test_mix_meets_capped_targets(docs):
    rows, df, empty = docs
    got = mixing.plan_mix(df).collect()
    sizes = Counter()
    for _, t, source, *_ in rows:
        sizes[source] += len(WORD.findall(t or ""))
    names = [*sorted(s for s in sizes if s), *([None] if None in sizes else [])]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, open_, rest = {}, set(names), sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else weight[s] * level
        rest -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    taken, largest = Counter(), Counter()
    for r in got:
        assert r.size == len(WORD.findall(rows[r.doc_id][1] or "")) and 0 <= r.copies <= 3
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in names)
    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.plan_mix(empty).count() == 0


def test_shards_are_even_and_gapless(docs):
    rows, df, empty = docs
    got = sharding.assign_shards(df.unionByName(df), 5).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(5)}
    counts = [len(v) for v in slots.values()]
    assert sum(counts) == 2 * len(rows) and max(counts) - min(counts) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.assign_shards(empty).count() == 0


def test_bounded_loads_move_few_documents(spark):
    table = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(table, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


def test_near_duplicates_are_grouped_without_losing_links(spark):
    ship_package(spark)
    rng = random.Random(8)
    fresh = lambda: [f"w{rng.randrange(10**6)}" for _ in range(200)]
    base, texts = fresh(), []
    chain = list(base)
    for k in range(30):  # a chain: neighbours are similar, the ends are not
        chain[6 * k] = f"new{k}"
        texts.append(" ".join(chain))
    texts += [" ".join(fresh()) for _ in range(20)]
    texts += [texts[35], texts[35], None, None, "", "", "one two", "one two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(tuple(r) for r in near_duplicates.duplicate_classes(df).collect())
    want = {i: 0 if i < 30 else texts.index(t) if t is not None else i for i, t in enumerate(texts)}
    assert got == want
    assert near_duplicates.keep_one_of_each(df).count() == len(set(want.values()))
    assert near_duplicates.duplicate_classes(df.limit(0)).count() == 0


def test_near_duplicates_with_missing_and_shared_ids(spark):
    ship_package(spark)
    rng = random.Random(9)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b + " end"), (7, c), (7, d), (7, d), (9, d + " end"), (3, e), (None, e + " end"),
            (None, None), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(df).collect()
    left = sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in kept)
    assert left == sorted([(0, a), (0, b), (7, c), (7, d), (3, e), (0, ""), (7, "")])
    classes = Counter(tuple(r) for r in near_duplicates.duplicate_classes(df).collect())
    assert classes == {(None, None): 4, (7, 7): 4, (9, 7): 1, (3, 3): 1, (None, 3): 1}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    a = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    b = a[:2400] + [f"w{rng.randrange(10**6)}" for _ in range(600)]
    units, offsets = near_duplicates.weight_units(pa.array([" ".join(a), " ".join(b)]))
    x, y = (set(units[offsets[i]:offsets[i + 1]].tolist()) for i in (0, 1))
    s = near_duplicates.signatures(units, offsets, 2000)
    assert (s[0] == s[1]).mean() == pytest.approx(len(x & y) / len(x | y), abs=0.04)


def test_top_matches_equal_brute_force(spark):
    ship_package(spark)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [])]
    df = spark.createDataFrame(rows, "vec_id long, x array<double>")
    got = {tuple(r) for r in nearest_vectors.top_matches(df, F.col("vec_id") % 20 == 0, 10).collect()}
    want = set()
    for q in range(0, 700, 20):
        scores = sorted((-int(vectors[q] @ vectors[j]), j) for j in range(700) if j != q)[:10]
        want |= {(q, k + 1, j, -s) for k, (s, j) in enumerate(scores)}
    assert got == want
    assert nearest_vectors.top_matches(df.limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    ship_package(spark)
    rng = np.random.default_rng(7)
    vectors = [rng.integers(-9, 9, (6, 4, 1)[(i % 7 == 0) + (i == 35)]).astype(float) for i in range(120)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, x array<double>")
    got = {tuple(r) for r in nearest_vectors.top_matches(df, F.col("vec_id") % 5 == 0, 3).collect()}
    want = set()
    for q in range(0, 120, 5):
        alike = [j for j, v in enumerate(vectors) if j != q and len(v) == len(vectors[q])]
        scores = sorted((-int(vectors[q] @ vectors[j]), j) for j in alike)[:3]
        want |= {(q, k + 1, j, -s) for k, (s, j) in enumerate(scores)}
    assert got == want


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("Bad.example", True, day(5)), ("bad.example", False, day(10)), ("a.bad.example", True, day(8)),
               ("tie.example", True, day(3)), ("tie.example", False, day(3)), (None, True, day(1)), ("n.example", None, day(1))]
    captures = [("http://x.bad.example/p", day(4), False), ("http://x.BAD.example./p", day(5), True),
                ("https://u:p@bad.example:80/", day(9), True), ("http://bad.example", day(10), False),
                ("http://a.bad.example/", day(20), True), ("http://notbad.example/", day(6), False),
                ("http://tie.example?q", day(4), True), (None, day(6), False), ("no url", day(6), False),
                ("http://bad.example/", None, False), ("http://n.example/", day(2), False)]
    listed = spark.createDataFrame(entries, "domain string, listed boolean, since timestamp")
    df = spark.createDataFrame([(*c, "h") for c in captures], "url string, fetched_at timestamp, want boolean, host string")
    got = url_filters.judge_captures(df, listed).collect()
    assert len(got) == len(captures) and all(r.blocked == r.want for r in got)
    assert url_filters.judge_captures(df, listed.limit(0)).where("blocked").count() == 0


def test_long_runs_of_blanks_are_encoded(spark):
    run = bpe.codec(bpe.rank_file())
    for text in ("a" + " " * 60_000 + "b", "\n" * 70_000, " x" + "\n" * 60_000 + "y z", " " * 60_000 + "\n."):
        assert run.encode(text).tolist() == run._encoding.encode_ordinary(text)
    long = "word" + " \n" * 1_000_000 + "word"
    df = spark.createDataFrame([(1, long)], "doc_id long, text string")
    assert bpe.token_digests(df).first().exact and bpe.encode_documents(df).first().exact
