"""URL filters by a cascade of Bloom filters: exact membership without joins.

The complete universe of keys that can be asked about is known: it comes from
the corpus.  Level 0 holds the listed keys; level 1 holds the unlisted keys that
level 0 takes for listed; level 2 the listed keys that level 1 takes for
unlisted; and so on until no false positive is left.  A key's first level that
misses it then tells whether it is listed, without error.

Keys are dealt to shards of bounded size, whose levels tasks build side by side
and store as shared files; tasks that ask map only the shards they need.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.shared_arrays import map_array, write_array
from cowatch.session import run_folder

SHARD_KEYS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Cascade:
    folder: str
    shards: int


def _places(first: np.ndarray, second: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """Bit positions of each key at a level, one column for each hash."""
    step = (second | np.uint64(1)) * np.uint64(2 * level + 1)
    return (first[:, None] + step[:, None] * np.arange(1, hashes + 1, dtype=np.uint64)) % np.uint64(bits)


def _held(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(1)


def _build(folder: str):
    def run(key, table):
        shard = key[0].as_py()
        first, second = (table[c].to_numpy().view(np.uint64) for c in ("first", "second"))
        listed = table["listed"].to_numpy()
        inside, outside, levels, bitmaps = np.flatnonzero(listed), np.flatnonzero(~listed), [], []
        while len(inside):
            # The first level lets through about as many unlisted keys as there are listed ones; later levels halve.
            hashes = max(1, int(np.ceil(np.log2(max(len(outside), 1) / len(inside))))) if not levels else 1
            bits = int(np.ceil(len(inside) * hashes / np.log(2) / 8)) * 8 + 64
            places = _places(first[inside], second[inside], len(levels), hashes, bits)
            bitmap = np.zeros(bits // 8, np.uint8)
            np.bitwise_or.at(bitmap, places.ravel() >> np.uint64(3), np.uint8(1) << (places.ravel() & np.uint64(7)).astype(np.uint8))
            wrong = outside[_held(bitmap, _places(first[outside], second[outside], len(levels), hashes, bits))] if len(outside) else outside
            levels.append((hashes, bits))
            bitmaps.append(bitmap)
            inside, outside = wrong, inside
        write_array(folder, f"bits-{shard}", np.concatenate([*bitmaps, np.zeros(0, np.uint8)]))
        write_array(folder, f"levels-{shard}", np.array(levels, np.int64).reshape(-1, 2).ravel())
        return pa.table({"shard": pa.array([shard], pa.int32()), "levels": pa.array([len(levels)], pa.int32())})
    return run


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


def build_cascade(universe: DataFrame) -> Cascade:
    """Build from every key that will ever be asked (``key``) and whether it is ``listed``.

    Repeated keys count once and are listed if any of them is; null keys are left out.
    """
    folder = run_folder(universe.sparkSession, "url-cascade")
    keys = universe.where("key is not null").groupBy("key").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    shards = keys.count() // SHARD_KEYS + 1
    first, second = _hashes(F.col("key"))
    (keys.select(first.alias("first"), second.alias("second"), "listed").withColumn("shard", F.pmod(F.shiftright("first", 20), F.lit(shards)).cast("int"))
         .groupBy("shard").applyInArrow(_build(folder), "shard int, levels int").collect())
    return Cascade(folder, shards)


def in_cascade(cascade: Cascade, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key, given by its two hashes, is listed."""
    shard = (first.view(np.int64) >> 20) % cascade.shards
    out = np.zeros(len(first), bool)
    for s in np.unique(shard):
        left = np.flatnonzero(shard == s)
        bits, at = map_array(cascade.folder, f"bits-{s}", "u1"), 0
        levels = map_array(cascade.folder, f"levels-{s}", "<i8").reshape(-1, 2)
        for level, (hashes, size) in enumerate(levels.tolist()):
            held = _held(bits[at:at + size // 8], _places(first[left], second[left], level, hashes, size))
            out[left[~held]] = level % 2 == 1
            left, at = left[held], at + size // 8
        out[left] = len(levels) % 2 == 1
    return out


def with_membership(rows: DataFrame, keys: str, cascade: Cascade, name: str) -> DataFrame:
    """Add ``name``: for each string of the array column ``keys``, whether it is listed."""
    asked = rows.withColumn("_first", F.transform(keys, lambda k: _hashes(k)[0])).withColumn("_second", F.transform(keys, lambda k: _hashes(k)[1]))
    kept = rows.columns

    def run(batches):
        for batch in batches:
            first, second = (batch.column(c) for c in ("_first", "_second"))
            found = in_cascade(cascade, *(x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (first, second)))
            offsets = first.offsets.to_numpy() - first.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.ListArray.from_arrays(offsets.astype(np.int32), found)], names=[*kept, name])

    return asked.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields], f"`{name}` array<boolean>"]))


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], blocklist: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host
    and all subdomains if the url's path starts with the rule's; the longest
    wins.  Where none fits, a url is blocked if its host or a domain above it
    is a ``host`` of ``blocklist``, a table of any size; nulls, repeats and upper
    case in it do no harm.  Rules and hosts are looked up in one cascade, built
    over all keys that the urls of ``pages`` can ask for.  A null url or one
    without ``://`` is allowed.
    """
    unknown = set(rules.values()) - {"allow", "block"}
    if unknown:
        raise ValueError(f"unknown verdicts {sorted(unknown)}")
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    host, path = host_and_path()
    urls = pages.withColumn("host", host).withColumn("path", path)
    parts = F.split("host", r"\.")
    suffixes = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"), lambda s: s.isNotNull())
    fitting = F.flatten(F.transform(starts, lambda start: F.transform(suffixes, lambda suffix: F.concat(suffix, start))))
    rule_keys = F.flatten(F.transform(fitting, lambda k: F.array(F.concat(F.lit("allow "), k), F.concat(F.lit("block "), k))))
    tagged = F.concat(rule_keys, F.transform(suffixes, lambda suffix: F.concat(F.lit("host "), suffix)))
    urls = urls.withColumn("_keys", tagged)
    blocked = blocklist.select(F.concat(F.lit("host "), F.translate("host", _UPPER, _LOWER)).alias("key"), F.lit(True).alias("blocked")).distinct()
    asked = urls.select(F.explode("_keys").alias("key")).distinct().join(blocked, "key", "left")
    cascade = build_cascade(asked.select("key", (F.col("key").isin([f"{v} {r}" for r, v in rules.items()]) | F.coalesce("blocked", F.lit(False))).alias("listed")))
    found = with_membership(urls, "_keys", cascade, "_listed")
    hits = F.filter(F.arrays_zip("_keys", "_listed"), lambda x: x["_listed"])
    fits = F.transform(F.filter(hits, lambda x: ~x["_keys"].startswith("host ")), lambda x: F.struct(
        (F.length(x["_keys"])).alias("size"), F.substring(x["_keys"], 7, 1 << 20).alias("rule"), F.substring(x["_keys"], 1, 5).alias("verdict")))
    best = F.array_max(fits)
    return (found.withColumn("rule", best["rule"])
                 .withColumn("verdict", F.coalesce(best["verdict"], F.when(F.exists(hits, lambda x: x["_keys"].startswith("host ")), "block").otherwise("allow")))
                 .drop("_keys", "_listed"))
