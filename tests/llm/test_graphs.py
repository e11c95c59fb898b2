"""Vector links, the filter audit and the conversation tree against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcurve.llm import filter_audit, prefix_tree, vector_links
from loadcurve.llm.tables import ship_package
from loadcurve.session import new_workspace


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def lowest_reachable(ids, pairs) -> dict:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.25).tolist(), i % 2) for i in range(90)]
    rows += [(100 + i, rows[3][1], 1) for i in range(5)] + [(110, [2 * x for x in rows[3][1]], 1)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [], [1.0, 2.0]]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)] + [(300, rows[3][1], None)]
    good = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows[:96]]
    pairs = [(a, b) for (a, x, k), (b, y, l) in itertools.combinations(good, 2) if k == l and x @ y >= 0.93]
    links, root = Counter(i for p in pairs for i in p), lowest_reachable([r[0] for r in rows], pairs)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in vector_links.vector_classes(df).collect()}
    assert len(pairs) > 100
    assert got == {i: (links[i], root[i], root[i] == i) for i, *_ in rows}
    assert vector_links.vector_classes(df.limit(0)).count() == 0


def test_filter_audit_takes_back_copies_that_turn_out_first(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.sample(words, 60)), "Short", " ".join(words[:9] * 9), "A# " * 60, "", None]
    texts += [" ".join(rng.sample(words, 70)).upper()]
    docs = [(i, rng.choice(texts), rng.choice(["s", "t", None, ""])) for i in range(80)]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 80, 2)]
    folder = new_workspace(spark, "test-audit")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    # Larger ids come first, so that later files take back what earlier ones entered.
    for part in (docs[50:], docs[20:50], docs[:20]):
        spark.createDataFrame(part, "doc_id long, text string, source string").coalesce(1).write.mode(
            "append").parquet(f"{folder}/documents.parquet")
    marks, seen, masks = {i: (q, t) for i, q, t in labels}, set(), defaultdict(Counter)
    for i, text, source in docs:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        masks[source or ""][(sum(f << k for k, f in enumerate(fails)), *marks.get(i, (0, 0)))] += 1
    want = {}
    for part, counts in masks.items():
        removed = Counter()
        for order in itertools.permutations(range(5)):
            before = 0
            for step, f in enumerate(order):
                here = [(n, q, t) for (m, q, t), n in counts.items() if m >> f & 1 and not m & before]
                redundant = sum(n for (m, *_), n in counts.items() if m >> f & 1 and m & before)
                kept = sum(n for (m, *_), n in counts.items() if not m & (before | 1 << f))
                gone = sum(n for n, *_ in here)
                removed[f] += gone
                want[part, "".join("ABCDE"[k] for k in order), step + 1] = [
                    kept, gone, redundant, sum(n for (m, *_), n in counts.items() if m == 1 << f),
                    sum(n * q for n, q, _ in here), sum(n * t for n, _, t in here), f]
                before |= 1 << f
        for key in [k for k in want if k[0] == part]:
            want[key][-1] = removed[want[key][-1]]
    got = filter_audit.corpus_filter_audit(spark, folder, files_per_batch=1).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_long_texts_are_measured_in_parts(monkeypatch):
    import pyarrow as pa
    text = pa.array(["one two three é " * 400 + "X"])
    whole = filter_audit.failed_filters(text)
    monkeypatch.setattr(filter_audit, "SLICE_BYTES", 50)
    monkeypatch.setattr(filter_audit.parts_of, "__defaults__", (50,))
    assert filter_audit.failed_filters(text).tolist() == whole.tolist()


def test_conversation_tree_matches_brute_force(spark):
    rng = random.Random(8)
    turns = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["hi", "é", None]))
             for c in range(40) for t in range(rng.randrange(1, 7))]
    turns += [(c, t, "user", f"line {t}") for c in (50, 51) for t in range(70)]  # one long chain
    turns += [(None, 1, "user", "nobody's")]
    talks = defaultdict(list)
    for c, t, role, text in turns[:-1]:
        talks[c].append((role or "", text or ""))
    talks[60] = []
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for k in range(len(talks[c]) + 1):
            members[tuple(talks[c][:k])].append(c)
        ends[tuple(talks[c])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += p not in children
            saved[p[:k]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    want = {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
            for p, m in members.items()}
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(60,), (1,)], "conv_id long")
    got = prefix_tree.prefix_tree(df, named).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    assert prefix_tree.prefix_tree(df.limit(0)).count() == 0
