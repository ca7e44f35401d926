"""A hand-worked example read from CSV, with every intermediate checked.

The two files below are made up for the test.  Item 10 is listed twice (the
later title wins, the earlier position counts), item 5 has the smallest id
but is cut by file order, user 9 watched no selected item, and user 7
watched item 10 twice.
"""

from __future__ import annotations

import pytest

from frame_rows import rows_of
from cowatch.operators import cohort, encoding, mining, reporting
from cowatch.plans import mine
from cowatch.sources.tables import read_catalog, read_interactions

MOVIES = '''movieId,title,genre
30,"Harbor, The (1995)",Drama
10,Alpine Draft (1994),Adventure
20,"Say ""Hi"", Bob (2001)",Comedy
10,Alpine (1994),Adventure
50,Echo (1999),Drama
40,Alpine (1994),Drama
5,Zenith (2003),Action
'''

RATINGS = '''userId,movieId,rating
9,5,4.0
9,99,3.0
7,10,5.0
7,20,0.5
2,10,3.0
2,20,4.0
7,10,2.0
3,40,1.0
3,20,3.5
3,10,4.0
4,10,2.5
4,30,4.0
5,10,3.0
6,20,4.5
6,30,2.0
1,40,5.0
7,30,3.0
'''


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    (folder / "movies.csv").write_text(MOVIES)
    (folder / "ratings.csv").write_text(RATINGS)
    catalog = read_catalog(spark, str(folder / "movies.csv"), fmt="csv", id_col="movieId", seq_col=None)
    log = read_interactions(spark, str(folder / "ratings.csv"), fmt="csv", user_col="userId",
                            item_col="movieId", seq_col=None)
    return catalog, log


def test_selection_and_encodings(tables):
    catalog, log = tables
    items = cohort.first_items(catalog, 5)
    assert [r.item_id for r in items.orderBy("position").collect()] == [30, 10, 20, 50, 40]
    cut = cohort.restrict_items(log, items)
    users = cohort.first_users(cut, None)
    assert [r.user_id for r in users.orderBy("position").collect()] == [7, 2, 3, 4, 5, 6, 1]
    edges = cohort.watch_edges(cut)
    assert edges.count() == 14
    idx = encoding.item_index(items)
    assert rows_of(idx) == [(10, 0), (20, 1), (30, 2), (40, 3), (50, 4)]
    titles = {r.item_id: r.title for r in encoding.title_dictionary(catalog, idx).collect()}
    assert titles[10] == "Alpine (1994)" and titles[40] == "Alpine (1994)"
    assert titles[20] == 'Say "Hi", Bob (2001)' and titles[30] == "Harbor, The (1995)"
    matrix = {r.user_id: r.watched for r in encoding.watch_matrix(edges, idx).collect()}
    assert matrix[7] == [1, 1, 1, 0, 0] and matrix[3] == [1, 1, 0, 1, 0]
    back = {r.user_id: r.positions for r in encoding.baskets_from_matrix(encoding.watch_matrix(edges, idx)).collect()}
    assert back[7] == [0, 1, 2] and back[1] == [3]


def test_supports_pairs_and_rules(tables):
    catalog, log = tables
    run = mine.mining_run(catalog, log, num_items=5, min_support=3, min_confidence=0.0)
    assert rows_of(run.supports) == [(10, 5), (20, 4), (30, 3), (40, 2)]
    assert rows_of(run.frequent) == [(10, 5), (20, 4), (30, 3)]
    assert rows_of(run.pairs) == [(10, 20, 3), (10, 30, 2), (20, 30, 2)]
    kept = {0.7: {(20, 10)}, 0.6: {(20, 10), (30, 10), (30, 20), (10, 20)},
            0.5: {(20, 10), (30, 10), (30, 20), (10, 20), (20, 30)}}
    for conf, want in kept.items():
        got = mine.mining_run(catalog, log, num_items=5, min_support=3, min_confidence=conf).rules
        assert {(r.antecedent, r.consequent) for r in got.collect()} == want
    named = reporting.named_rules(run.rules, run.titles)
    top = reporting.top_rules(named, 20).collect()
    assert [(r.antecedent, r.consequent) for r in top] == [(20, 10), (30, 10), (30, 20), (10, 20), (20, 30), (10, 30)]
    assert top[0].label == 'Say "Hi", Bob (2001) → Alpine (1994)'
    sentence = reporting.describe_rules(named).where("antecedent = 20 and consequent = 10").first().sentence
    assert sentence == ("If a user watches 'Say \"Hi\", Bob (2001)', they also watch 'Alpine (1994)' "
                        "with confidence 0.75 (support=3)")
    pairs = reporting.describe_pairs(reporting.named_pairs(run.pairs, run.titles)).collect()
    assert {r.sentence for r in pairs if r.item_a == 10 and r.item_b == 20} == \
        {'Alpine (1994) & Say "Hi", Bob (2001) — watched together by 3 users'}


def test_variations(spark, tables):
    catalog, log = tables
    capped = mine.mining_run(catalog, log, num_items=5, num_users=3, min_support=3, min_confidence=0.7)
    assert capped.edges.count() == 8
    assert rows_of(capped.rules) == [(10, 20, 1.0, 3), (20, 10, 1.0, 3)]
    strict = mine.mining_run(catalog, log, num_items=5, min_support=3, min_pair_support=3, min_confidence=0.5)
    assert {(r.antecedent, r.consequent) for r in strict.rules.collect()} == {(20, 10), (10, 20)}
    for params in [dict(min_support=6), dict(num_items=0)]:
        empty = mine.mine_rules(catalog, log, **{"num_items": 5, "min_support": 3, **params})
        assert empty.count() == 0
        assert empty.columns == ["antecedent", "consequent", "antecedent_title", "consequent_title",
                                 "confidence", "support"]
    no_log = mine.mine_rules(catalog, log.limit(0), num_items=5, min_support=3)
    assert no_log.count() == 0


def test_one_direction_and_rounding(spark):
    pairs = spark.createDataFrame([(1, 2, 7), (3, 4, 29)], "item_a bigint, item_b bigint, support bigint")
    supports = spark.createDataFrame([(1, 10), (3, 40), (4, 0)], "item_id bigint, support bigint")
    rules = mining.association_rules(pairs, supports, 0.7)
    assert rows_of(rules) == [(1, 2, 0.7, 7), (3, 4, 0.725, 29)]
    named = rules.selectExpr("*", "'A' as antecedent_title", "'B' as consequent_title")
    text = {r.antecedent: r.sentence for r in reporting.describe_rules(named).collect()}
    assert text[3].endswith("with confidence 0.72 (support=29)")
    assert text[1].endswith("with confidence 0.70 (support=7)")


@pytest.mark.parametrize("params", [dict(num_items=-1), dict(num_users=-5), dict(min_support=-1),
                                    dict(min_confidence=1.5), dict(min_confidence=-0.1)])
def test_bad_parameters_fail_before_reading(spark, params):
    with pytest.raises(ValueError):
        mine.mine_rules(None, None, **params)
