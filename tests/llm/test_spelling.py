"""Spelling variants equal those of a brute-force comparison of all words."""

from __future__ import annotations

import random

import pytest

from cowatch.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words: list[str | None], times: int = 10) -> dict:
    n = {w: words.count(w) for w in set(words) if w is not None and len(w) >= 7}
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= times * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words() -> list[str | None]:
    """Invented words over few letters, many of them one or two errors from a frequent one."""
    draw = random.Random(4)
    words: list[str | None] = [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "a" * 3000, "a" * 3000, "a" * 3001, "a" * 3001]
    words += ["ÿbÿbÿbÿ"] * 250 + ["ÿbÿbÿbc"] * 25 + ["ÿbÿbccbc"] * 2 + ["ÿbÿbcbc"] * 2
    for _ in range(60):
        word = "".join(draw.choice("abÿ") for _ in range(draw.randint(7, 12)))
        for _ in range(draw.choice([2, 3, 25, 300])):
            at, kind = draw.randrange(len(word)), draw.random()
            words.append(word if kind < 0.7 else word[:at] + draw.choice("abÿ") * (kind > 0.8) + word[at + (kind < 0.9):])
    return words


@pytest.mark.parametrize("block", [100_000, 9])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TASK_WORDS", 3 * block)
    words = made_up_words()
    rows = spelling.group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == brute_force(words)
    assert len(rows) > 200 and any(r.root not in (r.word, r.form) for r in rows)


def test_letter_runs(spark):
    texts = [("Straße ÀÉÎõü×ÿ, ABCDEFGHI1jklmnop", ), (None, ), ("", )]
    found = [r[0] for r in spark.createDataFrame(texts, "text string").select(spelling.letter_runs("text")).collect()]
    assert found == [["ÀÉÎõü×ÿ", "abcdefghi", "jklmnop"], None, []]


def test_empty_table(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).count() == 0
