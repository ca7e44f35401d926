"""Benchmark decontamination by windows of normalised words.

Every run of ten words of a benchmark item is a window.  Tasks hold the windows'
hashes in sorted arrays beside the benchmark's text, scan all word windows of each
document against them, and verify hits by their words.  A benchmark too large for one set is scanned a part at a
time; the hits add up in a column, so nothing is shuffled or left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cowatch.llm import tokens

#: Benchmark text that is prepared and broadcast at once; its windows take about five times as much memory.
PART_BYTES = 8 << 20
_HIT = "struct<item_id:{0},first_word:long,end_word:long,from_byte:long,to_byte:long>"
_FILTER_BITS = 20


@dataclass
class WindowSet:
    """Windows of some items: for each length, sorted hashes and the word at which each window starts."""

    items: list
    item_of_word: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]


def _bytes_of(held: tokens.Words | WindowSet, first: int, size: int) -> bytes:
    return b" ".join([held.data[a:b].tobytes() for a, b in zip(held.start[first:first + size], held.end[first:first + size], strict=True)])


def benchmark_windows(items: list[tuple[object, str]], size: int) -> WindowSet:
    """All windows of ``size`` words; an item of fewer words is one window.  An item holds each window once."""
    found = tokens.words(pa.array([text for _, text in items], pa.string()), tokens.ALPHANUMERIC)
    item, lengths, by_length = found.text_of_word, np.minimum(found.counts, size), {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        hashes = tokens.windows(found.hash, length)
        starts = np.arange(len(hashes))
        starts = starts[(item[starts] == item[starts + length - 1]) & (lengths[item[starts]] == length)]
        starts = starts[np.lexsort((item[starts], hashes[starts]))]
        hashes, owner = hashes[starts], item[starts]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
        by_length[length] = hashes[new], starts[new].astype(np.int32)
    return WindowSet([i for i, _ in items], item.astype(np.int32), found.data, found.start.astype(np.int32), found.end.astype(np.int32), by_length)


def _scan(broadcast, kept: list[str], first_part: bool, hit_type: pa.DataType):
    def run(batches):
        held, likely = broadcast.value, {}
        for length, (hashes, _) in held.by_length.items():
            likely[length] = np.zeros(1 << _FILTER_BITS, bool)
            likely[length][hashes >> np.uint64(64 - _FILTER_BITS)] = True
        for block in tokens.blocks(batches):
            found = tokens.words(block.column("text"), tokens.ALPHANUMERIC)
            text = found.text_of_word
            hits: list[list[dict]] = [[] for _ in range(len(block))] if first_part else [x or [] for x in block.column("hits").to_pylist()]
            for length, (hashes, starts) in held.by_length.items():
                value = tokens.windows(found.hash, length)
                at = np.flatnonzero(likely[length][value >> np.uint64(64 - _FILTER_BITS)])
                at = at[text[at] == text[at + length - 1]]
                low, high = (np.searchsorted(hashes, value[at], side) for side in ("left", "right"))
                open_hits: dict[int, dict] = {}
                for i, a, b in zip(*(x[low < high].tolist() for x in (at, low, high)), strict=True):
                    t, words = int(text[i]), _bytes_of(found, i, length)
                    for window in starts[a:b].tolist():
                        if _bytes_of(held, window, length) != words:
                            continue
                        item, first, begin = int(held.item_of_word[window]), i - int(found.first[t]), int(found.text_start[t])
                        last = open_hits.get(item)
                        if last and last["text"] == t and first <= last["hit"]["end_word"]:
                            hit = last["hit"]
                        else:
                            hit = {"item_id": held.items[item], "first_word": first, "from_byte": int(found.start[i]) - begin}
                            hits[t].append(hit)
                            open_hits[item] = {"text": t, "hit": hit}
                        hit |= {"end_word": first + length, "to_byte": int(found.end[i + length - 1]) - begin}
            yield pa.RecordBatch.from_arrays([*[block.column(c) for c in kept], pa.array(found.counts), pa.array(hits, pa.list_(hit_type))],
                                             names=[*kept, "n_words", "hits"])
    return run


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = False,
                        part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``n_words`` and ``hits`` to every document; ``text`` stays only if asked.

    A hit is a span of the document (in words and in UTF-8 bytes) covered by
    windows of one benchmark item.  Words are runs of letters and digits,
    lower-cased (A-Z).  An item of fewer words than ``window`` is one window;
    items and documents that are null or hold no words match nothing.
    Repeated items count once.  Existing columns of the added names are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    documents = documents.drop("n_words", "hits")
    names = [f.name for f in documents.schema.fields]
    id_type = benchmark.schema["item_id"].dataType
    hit_type = pa.struct([("item_id", to_arrow_type(id_type)), *[(c, pa.int64()) for c in ("first_word", "end_word", "from_byte", "to_byte")]])
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(benchmark_windows([(r.item_id, r.text) for r in rows], window))
        kept = [c for c in names if c != "text" or keep_text or part + 1 < parts]
        schema = [f"`{c}` {documents.schema[c].dataType.simpleString()}" if c in documents.schema.names else c for c in kept]
        documents = documents.mapInArrow(_scan(windows, kept, part == 0, hit_type), ", ".join(
            [*schema, "n_words long", f"hits array<{_HIT.format(id_type.simpleString())}>"]))
    return documents


def words_hit(hits: str = "hits"):
    """How many words the hits cover together."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h.first_word.alias("a"), h.end_word.alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen.n + F.greatest(F.lit(0).cast("long"), s.b - F.greatest(s.a, seen.reach))).alias("n"),
        F.greatest(seen.reach, s.b).alias("reach")), lambda seen: seen.n)


def remove_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without their hit spans; a line break stands where a span was."""
    out = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
        if spans:
            raw, at, kept = text.encode(), 0, []
            for a, b in sorted((s["from_byte"], s["to_byte"]) for s in spans):
                if a > at or not kept:
                    kept.append(raw[at:a])
                at = max(at, b)
            text = b"\n".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, action: str = "drop") -> DataFrame:
    """Documents without benchmark text: ``drop`` leaves hit documents out, ``cut`` takes the hit spans out of them."""
    if action not in ("drop", "cut"):
        raise ValueError(f"unknown action {action!r}")
    found = find_benchmark_text(documents, benchmark, window, keep_text=True)
    names = documents.columns
    if action == "drop":
        return found.where(F.size("hits") == 0).select(*names)

    def cut(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([remove_hits(batch.column("text"), batch.column("hits")) if c == "text" else batch.column(c)
                                              for c in names], names=names)
    return found.mapInArrow(cut, documents.schema)
