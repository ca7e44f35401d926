"""WARC archives as seekable Zstandard bundles, written and read by Spark tasks.

A bundle is a file of independent Zstandard frames, each holding whole WARC
records, followed by a seek table in a skippable frame, so any Zstandard reader
can read it from the start and ours can open a single frame.  An index maps each
record to its bundle, its frame's place and its offset within the frame.

Bundles get new names in every task attempt and only those that the stored index
names count, so a repeated or lost task leaves no wrong records behind.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.groups import stored
from cowatch.session import run_folder

FRAME_BYTES = 1 << 20
#: Payloads below this size are stored again instead of referring to an equal one.
LEAST_SHARED_BYTES = 100
#: Numbers of the seekable format: skippable frame, seek table footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame_at", pa.int64()), ("frame_bytes", pa.int64()), ("record_at", pa.int64()), ("record_bytes", pa.int64())])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit has no payload of its own but states the full one's length."""
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"), b"WARC-Record-ID: <urn:page:%s>" % str(page_id).encode(),
            b"WARC-Payload-Digest: sha256:" + digest.encode(), b"X-Payload-Length: %d" % len(payload)]
    if url:
        head.append(b"WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A").encode())
    if refers_to is not None:
        head += [b"WARC-Refers-To: <urn:page:%d>" % refers_to, b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    return b"\r\n".join([*head, b"Content-Length: %d" % len(payload), b"", b""]) + payload + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists compressed and plain sizes of all frames."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(end: bytes) -> list[tuple[int, int]]:
    """The frames' sizes, from the last bytes of a bundle."""
    count, _, magic = struct.unpack("<IBI", end[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    return list(struct.iter_unpack("<II", end[-9 - 8 * count:-9]))


def _write(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, compressor = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=level)
        out, at, frames = None, 0, []
        held: list[tuple[int | None, bytes]] = []

        def frame():
            nonlocal at
            plain = b"".join(r for _, r in held)
            packed = compressor.compress(plain)
            out.write(packed)
            ends = np.cumsum([len(r) for _, r in held])
            rows = {"page_id": [i for i, _ in held], "bundle": [name] * len(held), "frame_at": [at] * len(held), "frame_bytes": [len(packed)] * len(held),
                    "record_at": [int(e) - len(r) for e, (_, r) in zip(ends, held, strict=True)], "record_bytes": [len(r) for _, r in held]}
            frames.append((len(packed), len(plain)))
            at += len(packed)
            held.clear()
            return pa.RecordBatch.from_pydict(rows, schema=_INDEX)

        size = 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")], strict=True):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                held.append((page_id, record(page_id, url, (html or "").encode(), digest, refers_to)))
                size += len(held[-1][1])
                if size >= FRAME_BYTES:
                    size = 0
                    yield frame()
        if held:
            yield frame()
        if out:
            out.write(seek_table(frames))
            out.close()
    return run


def write_archive(pages: DataFrame, level: int = 3) -> tuple[str, DataFrame]:
    """Write a record for every row of ``pages``; returns the bundles' folder and the stored index.

    The payload is ``html`` in UTF-8, empty if null.  Of records with equal
    payloads of ``LEAST_SHARED_BYTES`` or more, that with the least ``page_id``
    is a response and the others are revisits that refer to it.  Repeated rows
    of the least id are all responses.
    """
    folder = f"{run_folder(pages.sparkSession, 'warc')}/bundles"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    large = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", digest.alias("digest"))
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    revisits = large.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = (pages.select("page_id", "url", "html", digest.alias("digest")).join(revisits, ["page_id", "digest"], "left"))
    index = stored(rows.mapInArrow(_write(folder, level), "page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"), "warc-index")
    return folder, index


def _read(folder: str):
    def run(batches):
        store, path = fs.FileSystem.from_uri(folder)
        opened, current, plain, source = None, None, b"", None
        for batch in batches:
            rows = []
            for bundle, frame_at, frame_bytes, record_at, record_bytes in zip(*[batch.column(c).to_pylist() for c in _INDEX.names[1:]], strict=True):
                if bundle != opened:
                    source, opened = store.open_input_file(f"{path}/{bundle}"), bundle
                if (bundle, frame_at) != current:
                    plain, current = zstandard.decompress(source.read_at(frame_bytes, frame_at)), (bundle, frame_at)
                rows.append(parse_record(plain[record_at:record_at + record_bytes]))
            number = lambda name, headers: int(headers[name][len("<urn:page:"):-1]) if name in headers else None
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "record_type": [h["WARC-Type"] for h, _ in rows],
                "refers_to": pa.array([number("WARC-Refers-To", h) for h, _ in rows], pa.int64()),
                "payload_bytes": pa.array([len(p) if h["WARC-Type"] == "response" else int(h["X-Payload-Length"]) for h, p in rows], pa.int64()),
                "payload_digest": [hashlib.sha256(p).hexdigest() if h["WARC-Type"] == "response" else h["WARC-Payload-Digest"][len("sha256:"):] for h, p in rows],
                "payload": pa.array([p if h["WARC-Type"] == "response" else None for h, p in rows], pa.binary())})
    return run


def read_archive(folder: str, index: DataFrame) -> DataFrame:
    """Open the records that ``index`` names, frame by frame.

    A response's length and digest are those of the payload read; a revisit's
    are those that its headers state, and its ``payload`` is null.  Each frame
    is read by one task.
    """
    return (index.repartition("bundle", "frame_at").sortWithinPartitions("bundle", "frame_at", "record_at")
                 .mapInArrow(_read(folder), "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"))
