"""SentencePiece encoding with the N best segmentations, and decoding.

The pieces of a vocabulary file form a lattice over each text.  A forward
Viterbi pass gives every position its best score from the start; a backward A*
search from the end uses these scores as exact heuristics, so it leaves the
queue with the best segmentation first, then the second best, and so on.

No piece reaches over the start of a word (its leading space), which makes a
text's lattice a chain of word lattices.  The forward pass runs once for all
distinct words of a block of texts, with array arithmetic.  A text's N best
segmentations differ from its best one only in the N - 1 words whose second
best segmentation costs least, so only these are searched with A*.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cowatch.llm import tokens

SPACE, SPACE_MARK = 0x20, 0x2581
#: Stands for a literal space mark in a text, which is encoded as bytes.
_LITERAL_MARK = 0x110000
_FILTER_BITS = 20
_BYTE_PIECE_GAP = 10.0
REMEMBERED_WORDS = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Pieces by length in characters: sorted hashes and ids; log scores.

    ``begins`` marks, by length, hashes of texts that longer pieces begin with.
    """

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    begins: dict[int, np.ndarray]
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    surface: list[bytes]

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Read a SentencePiece model file.

        Unigram models hold log probabilities.  BPE models hold merge ranks,
        which become log probabilities by Zipf's law.
        """
        from sentencepiece import sentencepiece_model_pb2 as protobuf

        proto = protobuf.ModelProto()
        proto.ParseFromString(model)
        kinds = protobuf.ModelProto.SentencePiece
        pieces = proto.pieces
        normal = [i for i, p in enumerate(pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        if any("▁" in pieces[i].piece.lstrip("▁") for i in normal):
            raise ValueError("pieces that reach over the start of a word are not supported")
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the vocabulary must keep texts as they are (identity normalisation)")
        byte_ids = np.full(256, -1, np.int64)
        for i, p in enumerate(pieces):
            if p.type == kinds.BYTE:
                byte_ids[int(p.piece[3:5], 16)] = i
        if (byte_ids < 0).any():
            raise ValueError("the vocabulary needs a piece for every byte")
        scores = np.array([p.score for p in pieces], np.float64)
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            ranks = np.argsort(np.argsort(-scores[normal], kind="stable"), kind="stable") + 1.0
            scores[normal] = -np.log(ranks) - np.log(np.sum(1 / ranks))
        by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        begins: dict[int, np.ndarray] = {}
        for length in sorted({len(pieces[i].piece) for i in normal}):
            ids = np.array([i for i in normal if len(pieces[i].piece) == length])
            chars = np.array([[ord(c) for c in pieces[i].piece] for i in ids], np.uint64)
            for size in range(1, length):
                marked = begins.setdefault(size, np.zeros(1 << _FILTER_BITS, bool))
                marked[_hash_columns(chars.T[:size]) >> np.uint64(64 - _FILTER_BITS)] = True
            hashes = _hash_columns(chars.T)
            order = np.argsort(hashes)
            by_length[length] = (hashes[order], ids[order])
        surface = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
                   else p.piece.replace("▁", " ").encode() for p in pieces]
        return cls(by_length, begins, scores, byte_ids, float(scores[normal].min()) - _BYTE_PIECE_GAP, surface)


@functools.lru_cache(maxsize=2)
def loaded(model: bytes) -> Vocabulary:
    """The vocabulary of a model file, read once by each worker."""
    return Vocabulary.load(model)


def _hash_columns(columns) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = total * _MULTIPLIER + column
    return tokens.mix(total)


@dataclass
class Lattice:
    """Piece edges of many words, sorted by end: ``start[i]`` to ``end[i]`` with a piece id, or -1 - character for bytes."""

    first: np.ndarray
    into: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    forward: np.ndarray
    best: np.ndarray

    def edges_into(self, node: int) -> range:
        return range(int(self.into[node]), int(self.into[node + 1]))


def _by_step(step: np.ndarray) -> Iterator[np.ndarray]:
    """Positions grouped by equal values of ``step``, ascending."""
    order = np.argsort(step, kind="stable")
    bounds = np.flatnonzero(np.append(True, np.diff(step[order]) != 0))
    for a, b in zip(bounds, [*bounds[1:], len(step)], strict=True):
        yield order[a:b]


def build_lattice(chars: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Lattices of the words that ``chars`` holds one after the other, with forward Viterbi scores.

    Word ``w`` has a node before each character and one after the last, from
    ``first[w]``; among equally good edges into a node the longest piece is best.
    """
    word = np.repeat(np.arange(len(lengths)), lengths)
    first = np.append(0, np.cumsum(lengths + 1))
    node = np.arange(len(chars)) + word
    left = np.cumsum(lengths)[word] - np.arange(len(chars))
    places, starts, ends, pieces = [], [], [], []
    single = np.zeros(len(chars), bool)
    rolling = np.zeros(len(chars), np.uint64)
    at = np.arange(len(chars))
    for length in range(1, max(vocabulary.by_length) + 1):
        fits = left[at] >= length
        at, rolling = at[fits], rolling[fits]
        rolling = rolling * _MULTIPLIER + chars[at + length - 1]
        hashes = tokens.mix(rolling)
        if length in vocabulary.by_length:
            known, ids = vocabulary.by_length[length]
            i = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[i] == hashes
            found = at[hit]
            places.append(found)
            starts.append(node[found])
            ends.append(node[found] + length)
            pieces.append(ids[i[hit]])
            if length == 1:
                single[found] = True
        if length in vocabulary.begins:
            goes_on = vocabulary.begins[length][hashes >> np.uint64(64 - _FILTER_BITS)]
            at, rolling = at[goes_on], rolling[goes_on]
    other = np.flatnonzero(~single)
    start = np.concatenate([*starts, node[other]])
    end = np.concatenate([*ends, node[other] + 1])
    piece = np.concatenate([*pieces, -1 - chars[other].astype(np.int64)])
    owner = word[np.concatenate([*places, other])]
    order = np.argsort(end * 64 - (end - start), kind="stable")
    start, end, piece, owner = start[order], end[order], piece[order], owner[order]
    score = np.where(piece >= 0, vocabulary.scores[np.maximum(piece, 0)], vocabulary.byte_score)
    forward = np.full(first[-1], -np.inf)
    forward[first[:-1]] = 0.0
    for edges in _by_step(end - first[owner]):
        group = np.flatnonzero(np.append(True, np.diff(end[edges]) != 0))
        forward[end[edges[group]]] = np.maximum.reduceat(forward[start[edges]] + score[edges], group)
    tight = np.flatnonzero(forward[start] + score == forward[end])
    best = np.full(first[-1], -1)
    best[end[tight][::-1]] = tight[::-1]
    into = np.searchsorted(end, np.arange(first[-1] + 1))
    return Lattice(first, into, owner, start, end, piece, score, forward, best)


def best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every word's best segmentation, one word after the other, and where each word's start."""
    node, word = lattice.first[1:] - 1, np.arange(len(lattice.first) - 1)
    words, edges = [], []
    while len(word):
        edge = lattice.best[node]
        inside = edge >= 0
        word, edge = word[inside], edge[inside]
        words.append(word)
        edges.append(edge)
        node = lattice.start[edge]
    words, edges = np.concatenate(words), np.concatenate(edges)
    order = np.lexsort((lattice.end[edges], words))
    return edges[order], np.searchsorted(words[order], np.arange(len(lattice.first)))


def second_best_costs(lattice: Lattice, on_best: np.ndarray) -> np.ndarray:
    """How much worse each word's second best segmentation is; infinite if it has only one.

    Any other segmentation uses an edge that is not on the best one.
    """
    backward = np.full(lattice.first[-1], -np.inf)
    backward[lattice.first[1:] - 1] = 0.0
    owner = lattice.word
    by_start = np.argsort(lattice.start, kind="stable")
    to_end = (lattice.first[owner + 1] - lattice.start)[by_start]
    for part in _by_step(to_end):
        edges = by_start[part]
        group = np.flatnonzero(np.append(True, np.diff(lattice.start[edges]) != 0))
        backward[lattice.start[edges[group]]] = np.maximum.reduceat(backward[lattice.end[edges]] + lattice.score[edges], group)
    through = lattice.forward[lattice.start] + lattice.score + backward[lattice.end]
    through[on_best] = -np.inf
    best_other = np.full(len(lattice.first) - 1, -np.inf)
    np.maximum.at(best_other, owner, through)
    return lattice.forward[lattice.first[1:] - 1] - best_other


def search_word(lattice: Lattice, word: int, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """Up to ``n`` best segmentations of a word as (score, edges), by backward A* with the forward scores as heuristic."""
    begin, node = int(lattice.first[word]), int(lattice.first[word + 1]) - 1
    queue: list[tuple[float, tuple[int, ...], int, float]] = [(-float(lattice.forward[node]), (), node, 0.0)]
    out = []
    while queue and len(out) < n:
        _, path, node, behind = heapq.heappop(queue)
        if node == begin:
            out.append((behind, path))
            continue
        for edge in lattice.edges_into(node):
            start, score = int(lattice.start[edge]), behind + float(lattice.score[edge])
            heapq.heappush(queue, (-(score + float(lattice.forward[start])), (edge, *path), start, score))
    return out


def _character_bytes(code: int) -> bytes:
    return chr(SPACE_MARK if code == _LITERAL_MARK else code).encode()


class Encoder:
    """Encodes blocks of texts; one for each task.

    Words met before are remembered, up to ``REMEMBERED_WORDS``, by their
    hash: the ids and score of the best segmentation, the extra cost of the
    second best, and the N best where a text needed them.
    """

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self.vocabulary, self.n_best = vocabulary, n_best
        self.forget()

    def forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.id_first = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.scores, self.costs = np.zeros(0), np.zeros(0)
        self.searched: dict[int, list[tuple[float, list[int] | None]]] = {}

    def remember(self, hashes: np.ndarray, lattice: Lattice) -> None:
        edges, path_first = best_paths(lattice)
        ids, id_counts = self.ids_of(lattice.piece[edges])
        self.slots = np.append(self.slots, np.arange(len(hashes)) + len(self.scores))
        self.hashes = np.append(self.hashes, hashes)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.slots = self.hashes[order], self.slots[order]
        self.id_first = np.append(self.id_first, len(self.ids) + np.append(0, np.cumsum(id_counts))[path_first[1:]])
        self.ids = np.append(self.ids, ids)
        self.scores = np.append(self.scores, lattice.forward[lattice.first[1:] - 1])
        self.costs = np.append(self.costs, second_best_costs(lattice, edges) if self.n_best > 1 else np.full(len(hashes), np.inf))

    def ids_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary ids for pieces, with bytes spelled out, and how many each piece gives."""
        counts = np.ones(len(pieces), np.int64)
        spelled = np.flatnonzero(pieces < 0)
        if not len(spelled):
            return pieces, counts
        codes, at = np.unique(-1 - pieces[spelled], return_inverse=True)
        raw = [self.vocabulary.byte_ids[np.frombuffer(_character_bytes(int(c)), np.uint8)] for c in codes]
        counts[spelled] = np.array([len(r) for r in raw])[at]
        out = np.repeat(pieces, counts)
        first = np.cumsum(counts) - counts
        width = np.array([len(r) for r in raw])[at]
        for i in range(int(width.max())):
            longer = width > i
            out[first[spelled[longer]] + i] = np.array([r[i] if len(r) > i else -1 for r in raw])[at[longer]]
        return out, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """Ids of all texts' best segmentations, where each text's start, their scores, and the alternatives."""
        values = [t or "" for t in texts.to_pylist()]
        chars = np.frombuffer("".join([" " + t if t else "" for t in values]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.array([len(t) + 1 if t else 0 for t in values])
        text_first = np.append(0, np.cumsum(lengths))
        chars[chars == SPACE_MARK] = _LITERAL_MARK
        text_starts = text_first[:-1][lengths > 0]
        chars[chars == SPACE] = SPACE_MARK
        mark = chars == SPACE_MARK
        starts_word = mark.copy()
        starts_word[1:] &= ~mark[:-1]
        starts_word[text_starts] = True
        word_first = np.append(np.flatnonzero(starts_word), len(chars))
        if len(word_first) == 1:
            return np.zeros(0, np.int64), np.zeros(len(values) + 1, np.int64), np.zeros(len(values)), [[] for _ in values]
        word_lengths = np.diff(word_first)
        hashes, distinct, kind = self._distinct_words(chars, word_first, word_lengths)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            self.remember(hashes[new], self._lattice(chars, word_first, distinct[new]))
        slot = self.slots[np.searchsorted(self.hashes, hashes)][kind]
        counts = self.id_first[slot + 1] - self.id_first[slot]
        id_at = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.id_first[slot] - id_at[:-1], counts) + np.arange(id_at[-1])]
        words_of_text = np.searchsorted(word_first[:-1], text_first)
        scores = np.zeros(len(values))
        filled = np.flatnonzero(lengths)
        scores[filled] = np.add.reduceat(self.scores[slot], words_of_text[filled])
        others = self._alternatives(chars, word_first, slot, words_of_text, id_at, scores)
        return ids, id_at[words_of_text], scores, others

    def _lattice(self, chars: np.ndarray, word_first: np.ndarray, words: np.ndarray) -> Lattice:
        lengths = word_first[words + 1] - word_first[words]
        take = np.repeat(word_first[words] - (np.cumsum(lengths) - lengths), lengths)
        return build_lattice(chars[take + np.arange(len(take))], lengths, self.vocabulary)

    @staticmethod
    def _distinct_words(chars: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct words, a place of each, and which of them each word is."""
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(int(lengths.max()), _MULTIPLIER, np.uint64)))
        offset = np.arange(len(chars)) - np.repeat(first[:-1], lengths)
        return np.unique(np.add.reduceat(tokens.mix(chars) * powers[offset], first[:-1]), return_index=True, return_inverse=True)

    def _alternatives(self, chars, word_first, slot, words_of_text, id_at, scores) -> list[list[dict]]:
        """For each text its second to N-th best segmentations, as changes to the ids of the best."""
        more = self.n_best - 1
        if not more:
            return [[] for _ in scores]
        cost = self.costs[slot]
        nearest = []
        for a, b in zip(words_of_text[:-1].tolist(), words_of_text[1:].tolist(), strict=True):
            words = a + np.argpartition(cost[a:b], more - 1)[:more] if b - a > more else np.arange(a, b)
            nearest.append(sorted(words[np.isfinite(cost[words])].tolist()))
        needed = {int(slot[w]): w for words in nearest for w in words if int(slot[w]) not in self.searched}
        if needed:
            lattice = self._lattice(chars, word_first, np.array(list(needed.values())))
            for i, s in enumerate(needed):
                paths = search_word(lattice, i, self.n_best)
                self.searched[s] = [(paths[0][0] - score, self.ids_of(lattice.piece[list(path)])[0].tolist() if n else None) for n, (score, path) in enumerate(paths)]
        out = []
        for text, words in enumerate(nearest):
            begin = int(id_at[words_of_text[text]])
            combined: list[tuple[float, tuple]] = [(0.0, ())]
            for word in words:
                place = (int(id_at[word]) - begin, int(id_at[word + 1] - id_at[word]))
                combined = heapq.nsmallest(self.n_best, [(c + d, changes if ids is None else (*changes, (*place, ids)))
                                                         for c, changes in combined for d, ids in self.searched[int(slot[word])]], key=lambda x: x[0])
            out.append([{"score": float(scores[text]) - c, "changes": [{"at": p, "length": n, "ids": ids} for p, n, ids in changes]}
                        for c, changes in combined[1:]])
        return out


def decode(ids: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """The UTF-8 text of each run of ids, without the space that encoding put before it."""
    surface = vocabulary.surface
    return [b"".join([surface[i] for i in ids[a:b].tolist()])[1:] for a, b in zip(first[:-1], first[1:], strict=True)]


def apply_changes(ids: list[int], changes) -> list[int]:
    """The ids of an alternative segmentation, from those of the best one."""
    for change in sorted(changes, key=lambda c: -c["at"]):
        ids = [*ids[:change["at"]], *change["ids"], *ids[change["at"] + change["length"]:]]
    return ids


_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_texts(documents: DataFrame, model: bytes, n_best: int = 4) -> DataFrame:
    """Replace ``text`` by its segmentation into pieces.

    Adds ``piece_ids`` and ``score`` of the best segmentation, ``alternatives``
    (the next best, up to ``n_best`` in all, as changes to ``piece_ids``; see
    ``apply_changes``) and ``round_trip``, whether decoding gives the text back
    byte for byte.  Null and empty texts have no pieces and score 0.  Equal
    scores may come in any order.  Existing columns of these names are replaced.
    """
    documents = documents.drop("piece_ids", "score", "alternatives", "round_trip")
    kept = [f for f in documents.schema.fields if f.name != "text"]

    def run(batches):
        encoder = None
        for block in tokens.blocks(batches, max_bytes=tokens.BLOCK_BYTES // 2):
            encoder = encoder or Encoder(loaded(model), n_best)
            ids, first, scores, others = encoder.encode(block.column("text"))
            same = [a == (b or "").encode() for a, b in zip(decode(ids, first, encoder.vocabulary), block.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[block.column(f.name) for f in kept], pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32)),
                                              pa.array(scores), pa.array(others, _OTHERS), pa.array(same, pa.bool_())],
                                             names=[*[f.name for f in kept], "piece_ids", "score", "alternatives", "round_trip"])

    return documents.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "piece_ids array<int>", "score double",
                                                "alternatives array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>", "round_trip boolean"]))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``piece_ids`` by the ``text`` they spell; null ids give a null text."""
    encoded = encoded.drop("text")
    kept = [f for f in encoded.schema.fields if f.name != "piece_ids"]

    def run(batches):
        vocabulary = loaded(model)
        for batch in batches:
            texts = [None if ids is None else b"".join([vocabulary.surface[i] for i in ids])[1:].decode("utf-8", "replace") for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(texts, pa.string())], names=[*[f.name for f in kept], "text"])

    return encoded.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "text string"]))
