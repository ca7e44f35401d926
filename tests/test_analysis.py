"""Itemsets, components, estimates and exports against brute-force versions."""

from __future__ import annotations

import itertools
import math

import pytest

from frame_rows import duck_connection, duck_rows, rows_of
from cowatch.operators import graph, mining
from cowatch.plans import movielog
from cowatch.plans import movielog_sql as sql
from cowatch.sources import sinks


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _baskets(spark, sf):
    return {r.user_id: set(r.items) for r in movielog.baskets(spark, sf).collect()}


def _brute_itemsets(baskets, min_support):
    level = {}
    for items in baskets.values():
        for i in items:
            level[(i,)] = level.get((i,), 0) + 1
    level = {k: v for k, v in level.items() if v >= min_support}
    found = dict(level)
    size = 1
    while level:
        size += 1
        frequent_items = sorted({i for k in level for i in k})
        counts = {}
        for items in baskets.values():
            held = [i for i in frequent_items if i in items]
            for combo in itertools.combinations(held, size):
                if all(sub in level for sub in itertools.combinations(combo, size - 1)):
                    counts[combo] = counts.get(combo, 0) + 1
        level = {k: v for k, v in counts.items() if v >= min_support}
        found.update(level)
    return found


def test_frequent_itemsets_and_rules_match_brute_force(spark, sf):
    want = _brute_itemsets(_baskets(spark, sf), 200)
    got = {tuple(r.items): r.support for r in movielog.frequent_itemsets(spark, sf).collect()}
    assert got == want
    want_rules = set()
    for s, supp in want.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(i for i in s if i != c)
            conf = supp / want[ante]
            if conf >= 0.8:
                want_rules.add((ante, c, conf, supp))
    got_rules = {(tuple(r.antecedent), r.consequent, r.confidence, r.support)
                 for r in movielog.multi_antecedent_rules(spark, sf).collect()}
    assert got_rules == want_rules
    pair_rules = {(a[0], c) for a, c, _, _ in got_rules if len(a) == 1}
    textbook = {(r.antecedent, r.consequent) for r in
                movielog.mine_rules(spark, sf, min_support=200, min_pair_support=200,
                                    min_confidence=0.8).collect()}
    assert pair_rules == textbook


def test_components_match_union_find(spark, sf):
    rules = movielog.association_rules(spark, sf).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rules:
        a, b = find(r.antecedent), find(r.consequent)
        parent[max(a, b)] = min(a, b)
    nodes = {n for r in rules for n in (r.antecedent, r.consequent)}
    comp = {n: find(n) for n in nodes}
    sizes = {c: sum(1 for n in nodes if comp[n] == c) for c in set(comp.values())}
    want = sorted(((n, comp[n], sizes[comp[n]]) for n in nodes), key=repr)
    assert rows_of(movielog.rule_graph_components(spark, sf)) == want


def test_components_of_a_small_graph(spark):
    edges = spark.createDataFrame([(5, 6), (6, 7), (1, 2), (9, 9), (3, 1)], "src bigint, dst bigint")
    got = rows_of(graph.connected_components(edges))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 3), (6, 5, 3), (7, 5, 3)]


def test_approx_item_supports_within_bounds(spark, sf):
    con = duck_connection(sf, ["movies", "ratings"])
    exact = dict(con.sql("SELECT movie_id, count(DISTINCT user_id) FROM ratings "
                         "WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY 1").fetchall())
    got = {r.movie_id: r.est_users for r in movielog.approx_item_supports(spark, sf).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.05 * n, 50 if n < 1000 else 0)


def test_approx_pair_supports_within_bounds(spark, sf):
    con = duck_connection(sf, ["movies", "ratings"])
    exact = {(a, b): s for a, b, s in duck_rows(con, sql.PAIR_COUNTS.replace("support >= 100", "support >= 0"))}
    n = con.sql(sql.WATCH_EDGES.replace("SELECT user_id, item_id AS movie_id FROM edges",
                                        "SELECT count(DISTINCT user_id) FROM edges")).fetchall()[0][0]
    got = {(r.item_a, r.item_b): r.est_support for r in movielog.approx_pair_supports(spark, sf).collect()}
    for pair, s in exact.items():
        if s >= n / 100:
            assert pair in got
        if s < n / 200:
            assert pair not in got
        if pair in got:
            assert abs(got[pair] - s) <= 0.05 * s


def test_approx_top_pairs_within_bounds(spark, sf):
    con = duck_connection(sf, ["movies", "ratings"])
    exact = con.sql("""
        WITH e AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies))
        SELECT a.movie_id, b.movie_id, count(*) FROM e a JOIN e b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY 1, 2 ORDER BY 3 DESC""").fetchall()
    s20 = exact[19][2]
    got = {(r.item_a, r.item_b): r.est_support for r in movielog.approx_top_pairs(spark, sf).collect()}
    assert len(got) <= 20
    truth = {(a, b): s for a, b, s in exact}
    for pair, s in truth.items():
        if s > 1.05 * s20:
            assert pair in got
    for pair, est in got.items():
        assert truth[pair] >= 0.95 * s20
        assert abs(est - truth[pair]) <= 0.05 * truth[pair]


def test_sampled_rules_full_sample_is_exact_and_half_sample_recalls(spark, sf):
    exact = {(r.antecedent, r.consequent): (r.confidence, r.support)
             for r in movielog.association_rules(spark, sf).collect()}
    full = {(r.antecedent, r.consequent): (r.confidence, r.support)
            for r in movielog.sampled_user_rules(spark, sf, fraction=1.0).collect()}
    assert full == exact
    half = {(r.antecedent, r.consequent) for r in movielog.sampled_user_rules(spark, sf, fraction=0.5).collect()}
    strong = {k for k, (c, s) in exact.items() if c >= 0.8 and s >= 150}
    assert len(strong & half) >= 0.8 * len(strong)


def test_exports_round_trip(spark, sf, scratch_dir):
    rules = rows_of(movielog.mine_rules(spark, sf))
    assert rows_of(movielog.export_rules(spark, sf, f"{scratch_dir}/rules")) == rules
    pairs = rows_of(movielog.named_pairs(spark, sf))
    assert rows_of(movielog.export_pairs(spark, sf, f"{scratch_dir}/pairs")) == pairs


def test_export_keeps_awkward_titles(spark, scratch_dir):
    # Made-up titles for the test: quotes, commas, padding, line breaks, empty and null.
    titles = ['Say "Hi", Bob', "  padded  ", "two  spaces", "line\nbreak", "", None, "Ünïcödé 東京", '""']
    df = spark.createDataFrame([(i, i + 1, t, titles[-1 - i], i / 7, i) for i, t in enumerate(titles)],
                               movielog.RULES_SCHEMA)
    sinks.export_csv(df, f"{scratch_dir}/csv")
    assert rows_of(sinks.read_exported_csv(spark, f"{scratch_dir}/csv", movielog.RULES_SCHEMA)) == rows_of(df)
    pairs = df.selectExpr("antecedent as item_a", "consequent as item_b", "antecedent_title as title_a",
                          "consequent_title as title_b", "support")
    sinks.export_json(pairs, f"{scratch_dir}/json")
    assert rows_of(sinks.read_exported_json(spark, f"{scratch_dir}/json", movielog.PAIRS_SCHEMA)) == rows_of(pairs)


def test_pair_methods_agree(spark, sf, monkeypatch):
    edges = movielog.watch_edges(spark, sf).withColumnRenamed("movie_id", "item_id")
    a = rows_of(mining.pair_counts(edges, 50, method="explode"))
    b = rows_of(mining.pair_counts(edges, 50, method="join"))
    monkeypatch.setattr(mining, "BLOCK_ITEMS", 7)
    c = rows_of(mining.pair_counts(edges, 50, method="explode"))
    assert a == b == c
    assert math.isclose(sum(r[2] for r in a), movielog.basket_pairs(spark, sf, min_support=50).count())
