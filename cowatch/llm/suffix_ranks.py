"""An FM-index over delimited words, and search with one error on it.

Suffixes of all words are ranked; those that start with the same text have
consecutive ranks.  The symbols in front of the ranked suffixes tell which ranks
a text has once it grows by a symbol.  ``near_words`` uses this for all words of
a group at once: from the delimiter, it matches the first part of each word
exactly, and then extends across the rest allowing one error.  Both ends of a
word are delimited, so no search has to turn: the one from the front runs on the
ranks of reversed words, the one from the back on those of the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words searched at once, which bounds the searches under way.
SEARCHED = 32_768
#: More than there are code points.
SYMBOLS = 2**21


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the given stretches, and which stretch it is from."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of], of


class Words:
    """Words as numbers, one after another, each followed by the delimiter 0."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.symbols = np.zeros(int((self.lengths + 1).sum()), np.int64)
        self.symbols[spread(self.starts, self.lengths)[0]] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64) + 1


class SuffixRanks:
    """Ranks of the suffixes of ``words``, read from their ends towards their starts."""

    def __init__(self, words: Words):
        symbols, size = words.symbols, len(words.symbols)
        ends = np.repeat(words.starts + words.lengths, words.lengths + 1)
        ranks, step, longest = np.unique(symbols, return_inverse=True)[1], 1, int(words.lengths.max(initial=0)) + 1
        while step < longest:
            ahead = np.arange(size) + step
            beyond = np.where(ahead <= ends, ranks[np.minimum(ahead, size - 1)] + 1, 0)
            ranks = np.unique(ranks * (size + 2) + beyond, return_inverse=True)[1]
            step *= 2
        order = np.argsort(ranks, kind="stable")
        before = symbols[order - 1]
        by_symbol = np.argsort(before, kind="stable")
        self.size, self.before = size, before
        self.steps = before[by_symbol] * (size + 1) + by_symbol
        whole = by_symbol[:len(words.lengths)]
        self.whole, self.word = whole, np.searchsorted(words.starts, order[whole])
        self.delimiters = len(words.lengths)

    def grow(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the texts with ranks ``low`` to ``high`` once ``symbol`` is put in front; none if both are equal."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which symbols occur in front of each of these rank ranges: the range's number and the symbol."""
        places, of = spread(low, high - low)
        found = np.unique(of * SYMBOLS + self.before[places])
        found = found[found % SYMBOLS > 0]
        return found // SYMBOLS, found % SYMBOLS

    def words_at(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these rank ranges hold a whole word, and that word."""
        first = np.searchsorted(self.whole, low)
        hit = np.flatnonzero(first < np.searchsorted(self.whole, high))
        return hit, self.word[first[hit]]


def _near(ranks: SuffixRanks, asked: Words, rows: np.ndarray, exact: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    found, nothing = [], np.zeros(0, np.int64)
    lengths, starts = asked.lengths[rows], asked.starts[rows]
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), ranks.delimiters)
    #: Texts with one error: whose they are, and their ranks.
    who, lows, highs = nothing, nothing, nothing
    for depth in range(int(lengths.max(initial=-1)) + 1):
        symbol = asked.symbols[starts + np.minimum(depth, lengths)]
        new = []
        open_rows = np.flatnonzero((depth >= exact[rows]) & (depth <= lengths) & (low < high))
        if len(open_rows):
            # Words that share what was matched so far share its ranks and what can follow.
            nodes, of = np.unique(low[open_rows] * (ranks.size + 1) + high[open_rows], return_inverse=True)
            node, child = ranks.children(nodes // (ranks.size + 1), nodes % (ranks.size + 1))
            child_low, child_high = ranks.grow(child, (nodes // (ranks.size + 1))[node], (nodes % (ranks.size + 1))[node])
            first = np.searchsorted(node, np.arange(len(nodes) + 1))
            at, which = spread(first[of], np.diff(first)[of])
            row = open_rows[which]
            other = child[at] != symbol[row]
            at, row = at[other], row[other]
            # One symbol too many; it differs from the next, so that each word is found once.
            who, lows, highs = np.append(who, row), np.append(lows, child_low[at]), np.append(highs, child_high[at])
            replaced = depth < lengths[row]
            new.append((row[replaced], child_low[at[replaced]], child_high[at[replaced]]))
            following = asked.symbols[starts + np.minimum(depth + 1, lengths)]
            dropped = open_rows[(depth < lengths[open_rows]) & (following[open_rows] != symbol[open_rows])]
            new.append((dropped, low[dropped], high[dropped]))
        ended = lengths[who] == depth
        hit, word = ranks.words_at(lows[ended], highs[ended])
        found.append((rows[who[ended][hit]], word))
        who, lows, highs = who[~ended], lows[~ended], highs[~ended]
        lows, highs = ranks.grow(symbol[who], lows, highs)
        alive = lows < highs
        new.append((who[alive], lows[alive], highs[alive]))
        who, lows, highs = (np.concatenate(part) for part in zip(*new, strict=True))
        going = np.flatnonzero((depth < lengths) & (low < high))
        low[going], high[going] = ranks.grow(symbol[going], low[going], high[going])
    return found


def near_words(asked: pa.Array, indexed: pa.Array, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of asked and indexed words that differ by one inserted, deleted or replaced symbol after the first ``exact`` ones.

    Words must be distinct; searches are quickest if ``asked`` is sorted.
    """
    words, ranks = Words(asked), SuffixRanks(Words(pc.utf8_reverse(indexed)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(asked), SEARCHED):
        found += _near(ranks, words, np.arange(at, min(at + SEARCHED, len(asked))), exact)
    asking, other = zip(*found, strict=True)
    return np.concatenate(asking), np.concatenate(other)
