"""Quoted replies are linked to what they quote and read in reply order."""

from __future__ import annotations

import random
import re

from cowatch.llm.quotations import reply_ordered


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(text: str) -> dict[str, int]:
    """Lines and sentences of a text with their lengths."""
    parts = text.split("\n") + re.split(r"(?<=[.!?]) ", " ".join(text.split()))
    return {plain(p): len(p.strip()) for p in parts if plain(p)}


def expected_parents(bodies: dict[int, str]) -> dict[int, int | None]:
    """Compares every quote with every message of one thread."""
    own, quotes = {}, {}
    for m, body in bodies.items():
        levels: dict[int, list[str]] = {}
        for line in body.split("\n"):
            marks = re.match(r"(?:>[ \t]?)*", line).group()
            levels.setdefault(marks.count(">"), []).append(line[len(marks):])
        own[m], quotes[m] = "\n".join(levels.pop(0, [])), ["\n".join(levels[n]) for n in sorted(levels)]
    out: dict[int, int | None] = {}
    for m, quoted in quotes.items():
        out[m], ranks = None, []
        passages = [plain(q) for q in quoted]
        for other in own.keys() - {m}:
            chain = [plain(own[other]), *map(plain, quotes[other])]
            same = next((i for i, (a, b) in enumerate(zip(passages, chain)) if a != b), min(len(passages), len(chain)))
            if same:
                ranks.append((-same - (passages == chain), other))
        if quoted and not ranks:
            for piece, size in pieces(quoted[0]).items():
                writers = [other for other in own if piece in pieces(own[other])]
                ranks += [(-size / len(writers), other) for other in writers if other != m]
        out[m] = min(ranks)[1] if ranks else None
    return out


def test_equals_comparing_all_messages(spark):
    # Made-up threads: replies quote earlier messages whole, trimmed, wrapped anew or with a strange line; greetings recur.
    draw, threads = random.Random(5), {}
    for thread in range(12):
        texts, bodies = [], {}
        for m in draw.sample(range(1000), 15):
            lines = [" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=draw.randint(3, 7))) + "." for _ in range(3)]
            text = "\n".join(["Hello all,", *lines])
            quote = ""
            if texts:
                said = draw.choice(texts).split("\n")
                kind = draw.randrange(4)
                said = [said, said[2:], [" ".join(said[1:])[:-1], said[-1]], [said[1], "written elsewhere"]][kind]
                quote = "".join(f"> {line}\n" for line in said)
            texts.append(text)
            bodies[m] = quote + text
        threads[thread] = bodies
    rows = [(t, m, body) for t, bodies in threads.items() for m, body in bodies.items()]
    got = {(r.thread_id, r.message_id): r.parent_id for r in reply_ordered(spark.createDataFrame(rows, "thread_id long, message_id long, body string")).collect()}
    want = {(t, m): parent for t, bodies in threads.items() for m, parent in expected_parents(bodies).items()}
    assert got == want and sum(p is not None for p in want.values()) > 150


def test_trimmed_quotes_and_clashing_columns(spark):
    # A made-up thread; message 3 quotes one sentence of 1, and 4 a line of 2 below a line of its own program.
    long = "word " * 200_000
    rows = [(1, "First point. Second point.\nThird line", 0), (2, "> First point. Second point.\n> Third line\nA reply\nin two lines", 0),
            (3, "> second point.\nWhy?", 0), (4, "> On Monday somebody wrote:\n> in two lines\nIndeed", 0), (5, long + "\nend", 0), (6, "> end\nlong", 0)]
    got = reply_ordered(spark.createDataFrame([(1, *r) for r in rows], "thread_id long, message_id long, body string, root int")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id, r.root) for r in got} == {
        1: (None, 1, 0), 2: (1, 1, 0), 3: (1, 1, 0), 4: (2, 1, 0), 5: (None, 5, 0), 6: (5, 5, 0)}


def test_links_and_order(spark):
    # A made-up thread: each reply quotes what it answers, one level deeper each time.
    rows = [(1, 50, "Hello\n  there"), (1, 20, "> hello there\nHi!"), (1, 70, ">> Hello\n>> there\n> Hi!\nHow are you?"),
            (1, 10, "> > > Hello\r\n> > > there\r\n> > Hi!\r\n> How are  you?\r\nFine"), (1, 11, "> How are you?\nToo\n\nlong"), (1, 90, "> gone\nNothing"),
            (2, 20, "> hello there\nOther thread"), (2, 21, None), (2, 22, ""), (None, 5, "> x\ny"), (3, None, "> x\ny"),
            (4, 1, "> b\na"), (4, 2, "> a\nb"), (4, 3, "> b\nc"), (5, 1, "same"), (5, 2, "> same\nsame"), (1, 20, "> hello there\nHi!")]
    got = reply_ordered(spark.createDataFrame(rows, "thread_id long, message_id long, body string")).collect()
    assert len(got) == len(rows)
    found = {(r.thread_id, r.message_id): (r.parent_id, r.conversation_id, r.depth, r.text) for r in got}
    assert found == {
        (1, 50): (None, 50, 0, "Hello\n  there"), (1, 20): (50, 50, 1, "Hi!"), (1, 70): (20, 50, 2, "How are you?"), (1, 10): (70, 50, 3, "Fine"),
        (1, 11): (70, 50, 3, "Too\n\nlong"), (1, 90): (None, 90, 0, "Nothing"), (2, 20): (None, 20, 0, "Other thread"), (2, 21): (None, 21, 0, ""),
        (2, 22): (None, 22, 0, ""), (None, 5): (None, 5, 0, "y"), (3, None): (None, None, 0, "y"), (4, 1): (None, 1, 0, "a"), (4, 2): (1, 1, 1, "b"),
        (4, 3): (2, 1, 2, "c"), (5, 1): (None, 1, 0, "same"), (5, 2): (1, 1, 1, "same")}


def test_repeated_exchange(spark):
    # A made-up thread in which turns 2 and 3 come again as turns 7 and 8; the later copies have lesser ids.
    turns = ["start", "one", "thanks", "welcome", "four", "five", "six", "thanks", "welcome", "nine", "ten"]
    ids = [100 - i for i in range(len(turns))]
    bodies = ["\n".join([*[">" * n + " " + turns[i - n] for n in (3, 2, 1) if n <= i], text]) for i, text in enumerate(turns)]
    got = reply_ordered(spark.createDataFrame([(1, *row) for row in zip(ids, bodies, strict=True)], "thread_id long, message_id long, body string")).collect()
    assert {r.message_id: (r.parent_id, r.depth) for r in got} == {m: (m + 1 if i else None, i) for i, m in enumerate(ids)}


def test_circle_loses_one_link(spark):
    # Made-up messages: 2, 3 and 4 quote each other in a circle, and 5 to 1 follow them.
    rows = [(2, "> d\nb"), (3, "> b\nc"), (4, "> c\nd"), (5, "> d\ne"), (1, "> e\nf")]
    got = reply_ordered(spark.createDataFrame([(1, *row) for row in rows], "thread_id long, message_id long, body string")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in got} == {2: (None, 2, 0), 3: (2, 2, 1), 4: (3, 2, 2), 5: (4, 2, 3), 1: (5, 2, 4)}


def test_empty_table(spark):
    assert reply_ordered(spark.createDataFrame([], "thread_id long, message_id long, body string, text int")).count() == 0
