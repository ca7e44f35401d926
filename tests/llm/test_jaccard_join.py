"""Near-duplicate groups equal those of a brute-force comparison."""

from __future__ import annotations

import random
import re

from cowatch.llm import jaccard_join


def _shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    near = {i: {j for j, b in sets if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in sets}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def texts():
    """Made-up texts: bases with copies and edits of one to many words, and odd ones."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeéßXY") for _ in range(rnd.randint(1, 7)))
    out = [None, "", "  ", "one", "One!", "a b c d", "a b c d e", "A, b c d e", "\n"]
    for size in (12, 40, 150, 900):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rnd.randrange(size)] = word()
                out.append(" ".join(copy))
    return list(enumerate(out))


def test_equals_brute_force(spark):
    rows = texts()
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == brute_force(rows)


def test_equals_brute_force_in_small_blocks(spark, monkeypatch):
    for name, size in (("BUCKET_BLOCK", 2), ("TEXT_BLOCK", 2), ("SHINGLE_BLOCK", 200)):
        monkeypatch.setattr(jaccard_join, name, size)
    rows = texts()
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, n_links string"
    assert jaccard_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = jaccard_join.near_duplicates(spark.createDataFrame([(5, "x y z", "p"), (5, "x y z", "p"), (None, None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.component_id or 0, r.kept) for r in rows) == [(0, 0, 0, True), (5, 1, 5, True), (5, 1, 5, True)]


def test_pruning_keeps_pairs_at_the_threshold():
    least = jaccard_join.least_matches(0.8, 0.0001)
    assert len(least) == 6 and all(m < 0.8 * 16 * (i + 1) for i, m in enumerate(least)) and least == sorted(least)
