"""Benchmark hits equal those of a brute-force scan over word lists."""

from __future__ import annotations

import random
import re

from cowatch.llm import decontaminate
from cowatch.llm.queries import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items):
    out = []
    for doc, text in documents:
        held, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(held) - n + 1):
                    if held[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(item)
        out.append((doc, len(held), len(hit), sorted(map(str, found))))
    return out


def tables():
    """Made-up passages and documents that hold whole, partial and repeated passages, and odd rows."""
    rnd = random.Random(7)
    text = lambda n: " ".join("".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 4))) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 9, 10, 11, 25, 40])] + [(6, None), (7, " .. "), (8, "Solo"), (1, text(12))]
    items += [(9, items[4][1]), items[4]]
    documents = [(0, None), (1, ""), (2, "solo, SOLO; Solo!"), (3, text(3000))]
    for i in range(40):
        passage = words(rnd.choice(items)[1])
        a = rnd.randrange(len(passage) + 1)
        documents.append((10 + i, text(20) + ". " + "\n".join(passage[a:] if i % 3 else passage) .upper().replace("É", "é") + "! " + text(5) + " " + " ".join(passage)))
    return documents, items


def test_equals_brute_force(spark):
    documents, items = tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(documents, items)
    for part_bytes in (1 << 20, 100):
        found = decontaminate.find_benchmark_text(docs, bench, part_bytes=part_bytes)
        got = contamination_report(found).join(found.select("doc_id", "hits"), "doc_id").collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, sorted({str(h.item_id) for h in r.hits})) for r in got) == sorted(want)


def test_removal_leaves_no_window(spark):
    documents, items = tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    clean = {d for d, _, hit, _ in brute_force(documents, items) if not hit}
    assert {r.doc_id for r in decontaminate.decontaminated(docs, bench).collect()} == clean
    left = [(r.doc_id, r.text) for r in decontaminate.decontaminated(docs, bench, action="cut").collect()]
    assert len(left) == len(documents)
    by_id = dict(documents)
    assert all(text == by_id[d] for d, text in left if d in clean)
    assert all(len(words(text)) == n - hit for (d, text), (_, n, hit, _) in zip(sorted(left), sorted(brute_force(documents, items)), strict=True))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.decontaminated(docs, nothing).count() == 1
    assert decontaminate.find_benchmark_text(docs.where("false"), nothing).count() == 0
