"""N-best segmentations equal those found by trying all, and decoding gives texts back."""

from __future__ import annotations

import heapq

import numpy as np
import pytest

from cowatch.llm import segmentation
from cowatch.llm.queries import piece_model

# Made-up texts with runs of spaces, controls, rare characters and literal space marks.
TEXTS = [None, "", " ", "a", "the end", "  two  spaces ", "a\n\tb\r\n", "▁mark ▁▁", "naïve 東京 \U0001F600 x", "internationalisation", "e" * 3000, "\x00 nul"]


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.Vocabulary.load(piece_model())


def all_scores(text, vocabulary, n):
    """The ``n`` best scores over all segmentations, by keeping the n best at each position."""
    pieces = {bytes(s): vocabulary.scores[i] for i, s in enumerate(vocabulary.surface) if s and i not in set(vocabulary.byte_ids)}
    chars = " " + text
    best = [[0.0]] + [[] for _ in chars]
    for end in range(1, len(chars) + 1):
        found = []
        for start in range(max(0, end - 16), end):
            part = chars[start:end]
            score = pieces.get(part.encode()) if "▁" not in part else None
            if score is None and end - start == 1:
                score = vocabulary.byte_score
            if score is not None:
                found += [s + score for s in best[start]]
        best[end] = heapq.nlargest(n, found)
    return best[-1]


def test_scores_and_round_trip(spark, vocabulary):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = segmentation.encode_texts(rows, piece_model(), n_best=5)
    got = {r.doc_id: r for r in encoded.collect()}
    assert all(r.round_trip for r in got.values())
    for i, text in enumerate(TEXTS):
        scores = [got[i].score, *[a.score for a in got[i].alternatives]]
        want = all_scores(text, vocabulary, 5) if text else [0.0]
        assert np.allclose(scores, want), text
        seen = {tuple(got[i].piece_ids)}
        for other in got[i].alternatives:
            ids = segmentation.apply_changes(got[i].piece_ids, [c.asDict() for c in other.changes])
            assert segmentation.decode(np.array(ids), np.array([0, len(ids)]), vocabulary) == [text.encode()]
            seen.add(tuple(ids))
        assert len(seen) == len(scores)
    decoded = {r.doc_id: r.text for r in segmentation.decode_texts(encoded, piece_model()).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}
