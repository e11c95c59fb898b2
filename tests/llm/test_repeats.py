"""Shared passages and repeated bytes against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from loadcurve.llm import repeated_bytes, repeats, shared_passages
from loadcurve.llm.tables import ship_package

SCHEMA = "doc_id long, text string, n_chars int"


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice("ab cd ef gh ïj kl mn op qr st".split()) + str(rng.randrange(9)) for _ in range(n))
    common, phrase = say(50), say(12)
    texts = [
        say(80), say(30) + "\n" + common + "  " + say(20), common, common + " " + say(3),
        say(40) + "\t" + common[:180] + " " + say(9), None, "", "  \n", "one", "word " * 200, "word " * 34,
        say(10) + " " + "x y " * 60 + say(5), "é" * 130, "é" * 60 + "z", "日本語テキスト" * 40, "q" * 250,
    ]
    texts += [say(20) + " " + phrase + " " + say(20) for _ in range(6)] + [texts[0], texts[1], texts[0]]
    return [(i * 7 % 101, t, 1) for i, t in enumerate(texts)]


def words_left(rows: list[tuple], size: int) -> dict:
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    seen: dict = {}
    for words in split.values():
        for k in range(len(words) - size + 1):
            key = tuple(words[k:k + size])
            seen[key] = seen.get(key, 0) + 1
    out = {}
    for i, words in split.items():
        gone = {j for k in range(len(words) - size + 1) if seen[tuple(words[k:k + size])] > 1
                for j in range(k, k + size)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def bytes_left(rows: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        data, gone = (t or "").encode(), set()
        for k in range(len(data) - size + 1):
            if data[k:k + size] in seen:
                gone.update(range(k, k + size))
            seen.add(data[k:k + size])
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        out[i] = (len(data), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest())
    return out


def test_shared_passages_match_brute_force(spark):
    ship_package(spark)
    rows = made_up_texts()
    got = shared_passages.passage_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == words_left(rows, 35)


def test_repeated_bytes_match_brute_force(spark):
    ship_package(spark)
    rows = made_up_texts()
    got = repeated_bytes.byte_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == bytes_left(rows, 100)


def test_busy_anchors_are_split_without_loss(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr("loadcurve.llm.repeats.SEGMENTS_PER_ANCHOR", 2)
    rows = made_up_texts()
    got = repeated_bytes.byte_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == bytes_left(rows, 100)
    got = shared_passages.passage_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == words_left(rows, 35)


def test_empty_table_and_other_columns(spark):
    ship_package(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert shared_passages.passage_report(empty).count() == 0
    assert repeated_bytes.byte_report(empty).count() == 0
    rows = [(1, "a b " * 30, 5), (2, "keep  this", 6), (3, None, 7), (4, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    left = shared_passages.remove_passages(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == rows[1:]


def test_rows_without_an_id_of_their_own(spark):
    ship_package(spark)
    common = " ".join(f"w{i}" for i in range(60))
    rows = [(1, common, 1), (1, "short " + common, 1), (None, common + " end", 1), (None, "alone", 1), (2, "a b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r[1:3] for r in shared_passages.passage_report(docs).collect())
    assert got == [(1, 0), (2, 0), (60, 60), (61, 60), (61, 60)]
    left = sorted(r.text for r in shared_passages.remove_passages(docs).collect())
    assert left == ["a b", "alone", "end", "short"]
    # Of the three texts with the common passage, one is the first and keeps it.
    removed = sorted(r.n_removed for r in repeated_bytes.byte_report(docs).collect())
    assert removed == [0, 0, 0, len(common), len(common)]


def test_marks_take_memory_by_the_number_of_anchors(spark):
    anchors = spark.range(1_000).selectExpr("xxhash64(id) AS anchor")
    bits = repeats.mark_anchors(anchors).value
    assert len(bits) <= 1_000 * 2 * repeats.MARKS_PER_ANCHOR // 8
    at = [r.anchor & (8 * len(bits) - 1) for r in anchors.collect()]
    assert all(bits[a >> 3] >> (a & 7) & 1 for a in at) and sum(int(b).bit_count() for b in bits) == len(set(at))
