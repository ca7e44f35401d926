"""Archives give pages back, and url verdicts equal rule-by-rule matching."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import zstandard
from pyarrow import fs

from cowatch.llm import url_filter, warc
from cowatch.llm.queries import BLOCKED_HOST_WORDS, URL_RULES, hosts_named


def test_archive_round_trip(spark):
    long = "é<p>" * 50
    rows = [(1, "http://a/\n", long), (2, None, long), (3, "http://b", "short"), (4, "http://c", "short"), (5, "", None), (6, "x", ""), (7, "y", long + "!"),
            (8, "z", "\r\n\r\n" * 40), (9, "z", "\r\n\r\n" * 40), (1, "http://a/\n", long), *[(100 + i, "u", str(i) * 40_000) for i in range(60)]]
    folder, index = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = warc.read_archive(folder, index).collect()
    first: dict[str, int] = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    want = []
    for page, _, html in rows:
        raw = (html or "").encode()
        other = first[html or ""] if len(raw) >= 100 and first[html or ""] != page else None
        want.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "response" if other is None else "revisit", other))
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=key) == sorted(want, key=key)
    assert {r.payload.decode() for r in got if r.record_type == "response"} == {h or "" for _, _, h in rows}
    store, path = fs.FileSystem.from_uri(folder)
    for info in store.get_file_info(fs.FileSelector(path)):
        raw = store.open_input_file(info.path).read()
        frames = warc.read_seek_table(raw)
        plain = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
        assert len(plain) == sum(n for _, n in frames) and plain.startswith(b"WARC/1.1\r\n")


def test_url_verdicts(spark):
    urls = [None, "", "nothing", "http://Example.com/en/a", "https://www.example.com/en/?q#x", "http://www.example.com/de", "http://a.b.net/es/", "http://net/fr/x",
            "http://x.org", "http://spam-farm.org/", "http://com", "http://com/", "http://notexample.com/en/", "x://y.net/es", "http://a.com?u=http://b.net/es/",
            "http://A.CASINO.org/É", "http://x.net/fr/\n1", "://", "http:///en/", "http://www.example.com/en/1", "http://www.example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, URL_RULES, hosts_named(pages, BLOCKED_HOST_WORDS)).collect()
    assert len(got) == len(urls)
    for r in got:
        url = r.url or ""
        rest = url.partition("://")[2] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [rule for rule in URL_RULES if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])] if host else []
        rule = max(fits, key=len, default=None)
        unwanted = set(re.split("[.-]", host)) & set(BLOCKED_HOST_WORDS)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, URL_RULES.get(rule, "block" if unwanted else "allow")), url


def test_any_blocklist(spark):
    rnd = random.Random(3)
    names = [".".join(rnd.choices(["a", "b", "c-d", "e"], k=rnd.randint(1, 4))) for _ in range(300)]
    listed = [*rnd.sample(names, 20), None, "B.A", "B.A", "unseen.org"]
    pages = spark.createDataFrame([(f"http://{n}/x",) for n in names], "url string")
    blocklist = spark.createDataFrame([(n, 1) for n in listed], "host string, blocked int")
    suffixes = {n.lower() for n in listed if n}
    for r in url_filter.judge_urls(pages, {"a.e/": "allow"}, blocklist).collect():
        above = {r.host.split(".", i)[-1] for i in range(r.host.count(".") + 1)}
        assert r.verdict == ("allow" if "a.e" in above or not above & suffixes else "block"), r
    assert url_filter.judge_urls(pages.where("false"), {"a.e/": "allow"}, blocklist).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, {}, blocklist.where("false")).collect()} == {"allow"}


def test_cascade_is_exact(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_KEYS", 3_000)
    keys = spark.range(20_000).selectExpr("cast(id as string) key", "id % 37 = 0 or id < 50 listed")
    cascade = url_filter.build_cascade(keys.union(keys.limit(10)))
    asked = url_filter.with_membership(keys.selectExpr("array(key, key) keys", "listed"), "keys", cascade, "found")
    assert asked.where("found[0] <> listed or found[1] <> listed or size(found) <> 2").count() == 0
    nothing = url_filter.build_cascade(keys.where("false"))
    assert not url_filter.in_cascade(nothing, np.arange(5, dtype=np.uint64), np.arange(5, dtype=np.uint64)).any()
