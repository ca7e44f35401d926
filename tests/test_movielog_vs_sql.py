"""Every movie-log job against its reference SQL, on two data folders.

``sf0.01`` is a clean sample; ``odd`` repeats rows and keys and holds nulls.
The SQL counts pairs by a self-join and names rules with window functions,
so agreement checks the Spark plans against an independent statement.
"""

from __future__ import annotations

import pytest

from frame_rows import duck_connection, duck_rows, rows_of
from cowatch.plans import movielog, orders
from cowatch.plans import movielog_sql as sql

CASES = {
    "read_catalog": sql.READ_CATALOG,
    "read_interactions": sql.READ_INTERACTIONS,
    "first_items": sql.FIRST_ITEMS,
    "restrict_items": sql.RESTRICT_ITEMS,
    "first_users": sql.FIRST_USERS,
    "restrict_users": sql.RESTRICT_USERS,
    "watch_edges": sql.WATCH_EDGES,
    "item_dense_index": sql.ITEM_DENSE_INDEX,
    "user_dense_index": sql.USER_DENSE_INDEX,
    "watch_matrix": sql.WATCH_MATRIX,
    "baskets_from_matrix": sql.BASKETS_FROM_MATRIX,
    "title_dictionary": sql.TITLE_DICTIONARY,
    "baskets": sql.BASKETS,
    "item_supports": sql.ITEM_SUPPORTS,
    "frequent_items": sql.FREQUENT_ITEMS,
    "prune_baskets": sql.PRUNE_BASKETS,
    "basket_pairs": sql.BASKET_PAIRS,
    "pair_counts": sql.PAIR_COUNTS,
    "association_rules": sql.ASSOCIATION_RULES,
    "named_pairs": sql.NAMED_PAIRS_SQL,
    "named_rules": sql.NAMED_RULES_SQL,
    "mine_rules": sql.MINE_RULES,
    "preview_pairs": sql.PREVIEW_PAIRS,
    "preview_rules": sql.PREVIEW_RULES,
    "describe_pairs": sql.DESCRIBE_PAIRS,
    "describe_rules": sql.DESCRIBE_RULES,
    "named_pair_report": sql.NAMED_PAIR_REPORT,
    "top_rules": sql.TOP_RULES,
    "textbook_apriori_rules": sql.TEXTBOOK_APRIORI_RULES,
    "rule_lift": sql.RULE_LIFT,
    "similar_movies_topk": sql.SIMILAR_MOVIES_TOPK,
    "recommend_from_rules": sql.RECOMMEND_FROM_RULES,
    "yearly_rules": sql.YEARLY_RULES,
    "rule_drift": sql.RULE_DRIFT,
    "yearly_rule_lift": sql.YEARLY_RULE_LIFT,
    "rule_holdout_hit_rate": sql.RULE_HOLDOUT_HIT_RATE,
    "cohort_sweep": sql.COHORT_SWEEP,
    "cohort_sweep_named": sql.COHORT_SWEEP_NAMED,
    "genre_rules": sql.GENRE_RULES,
    "validate_ratings": sql.VALIDATE_RATINGS,
    "validate_catalog": sql.VALIDATE_CATALOG,
    "current_ratings": sql.CURRENT_RATINGS,
    "movie_popularity": sql.MOVIE_POPULARITY,
    "basket_size_profile": sql.BASKET_SIZE_PROFILE,
    "validate_requests": sql.VALIDATE_REQUESTS,
    "request_batch_rules": sql.REQUEST_BATCH_RULES,
    "frequent_itemsets": sql.FREQUENT_ITEMSETS,
    "multi_antecedent_rules": sql.MULTI_ANTECEDENT_RULES,
    "rule_graph_components": sql.RULE_GRAPH_COMPONENTS,
    "parse_rating_uploads": sql.PARSE_RATING_UPLOADS,
    "parse_catalog_uploads": sql.PARSE_CATALOG_UPLOADS,
    "upload_quarantine": sql.UPLOAD_QUARANTINE,
    "upload_file_report": sql.UPLOAD_FILE_REPORT,
    "viewing_order_rules": sql.VIEWING_ORDER_RULES,
    "rule_satisfaction": sql.RULE_SATISFACTION,
    "recommender_backtest": sql.RECOMMENDER_BACKTEST,
}

OTHER_JOBS = {
    "brand_co_purchase_rules": (orders.brand_co_purchase_rules, sql.BRAND_CO_PURCHASE_RULES),
}

TABLES = ["movies", "ratings", "mining_requests", "part", "orders", "lineitem", "upload_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_connection(path, TABLES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    got = rows_of(getattr(movielog, name)(spark, path))
    want = duck_rows(con, CASES[name])
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(OTHER_JOBS))
def test_other_job_matches_sql(spark, folder, name):
    path, con = folder
    job, query = OTHER_JOBS[name]
    assert rows_of(job(spark, path)) == duck_rows(con, query)


STATEFUL_JOBS = {
    "refresh_catalog_rules": sql.REFRESH_CATALOG_RULES,
    "forget_users": sql.FORGET_USERS,
    "export_rules": sql.MINE_RULES,
    "export_pairs": sql.NAMED_PAIRS_SQL,
    "incremental_pair_counts": sql.ALL_PAIR_SUPPORTS,
    "incremental_rules_refresh": sql.ASSOCIATION_RULES,
    "merge_uploaded_ratings": sql.MERGE_UPLOADED_RATINGS,
    "upsert_catalog": sql.UPSERT_CATALOG,
}


@pytest.mark.parametrize("name", sorted(STATEFUL_JOBS))
def test_stateful_job_matches_sql(spark, data_root, name):
    path = f"{data_root}/sf0.01"
    con = duck_connection(path, ["movies", "ratings", "upload_lines"])
    assert rows_of(getattr(movielog, name)(spark, path)) == duck_rows(con, STATEFUL_JOBS[name])


def test_whole_catalog_mining_matches_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duck_connection(path, ["movies", "ratings"])
    want = duck_rows(con, sql._with(sql._cohort(num_items=10**9), sql._mining()) +
                     "SELECT antecedent, consequent, confidence, support FROM rules")
    got = rows_of(movielog.association_rules(spark, path, num_items=None))
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_rule_history_matches_monthly_mining(spark, data_root, folder_name):
    path = f"{data_root}/{folder_name}"
    con = duck_connection(path, ["movies", "ratings"])
    got = rows_of(movielog.rule_history(spark, path, min_support=20))
    assert got == duck_rows(con, sql.rule_history_sql(min_support=20))
    assert got and any(last for _, _, _, last, _, _ in got)


def test_unusual_accounts_match_sql(spark, folder):
    path, con = folder
    got, want = ({r[0]: r[1:] for r in rows} for rows in (rows_of(movielog.unusual_accounts(spark, path)), duck_rows(con, sql.UNUSUAL_ACCOUNTS)))
    assert got.keys() == want.keys() and 9999999 in got
    assert all(got[u][0] == want[u][0] and got[u][1] == pytest.approx(want[u][1], abs=1e-9) for u in want)
