"""Reference SQL (DuckDB dialect) for the jobs in :mod:`cowatch.plans.movielog`.

Each constant states, as a plain SQL query over the tables ``movies`` and
``ratings`` registered as views, what the job of the same name returns at
its default parameters.  Pairs are counted by a self-join rather than by
exploding baskets, so the SQL is an independent statement of the result.
Tests run both and compare them row for row.
"""

from __future__ import annotations


def _cohort(num_items: int = 100, num_users: int | None = None, log_where: str = "TRUE") -> str:
    users = "cut"
    text = f"""
items AS (
  SELECT item_id, position FROM (
    SELECT item_id, CAST(row_number() OVER (ORDER BY first_line, item_id) AS INTEGER) AS position
    FROM (SELECT movie_id AS item_id, min(line_no) AS first_line FROM movies GROUP BY movie_id))
  WHERE position <= {num_items}),
log AS (
  SELECT user_id, movie_id AS item_id, file_seq AS seq, rated_at FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ({log_where})),
cut AS (SELECT * FROM log WHERE item_id IN (SELECT item_id FROM items)),"""
    if num_users is not None:
        text += f"""
ranked_users AS (
  SELECT user_id, row_number() OVER (ORDER BY first_seq, user_id) AS position
  FROM (SELECT user_id, min(seq) AS first_seq FROM cut GROUP BY user_id)),
picked_users AS (SELECT user_id, position FROM ranked_users WHERE position <= {num_users}),
cut_users AS (SELECT * FROM cut WHERE user_id IN (SELECT user_id FROM picked_users)),"""
        users = "cut_users"
    text += f"""
edges AS (SELECT DISTINCT user_id, item_id FROM {users}),"""
    return text


def _mining(min_support: int = 100, min_pair_support: int = 1, min_confidence: float = 0.7) -> str:
    return f"""
supp AS (SELECT item_id, count(*) AS support FROM edges GROUP BY item_id),
freq AS (SELECT * FROM supp WHERE support >= {min_support}),
pruned AS (SELECT e.user_id, e.item_id FROM edges e JOIN freq f ON e.item_id = f.item_id),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
  FROM pruned a JOIN pruned b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id HAVING count(*) >= {min_pair_support}),
directions AS (
  SELECT item_a AS antecedent, item_b AS consequent, support FROM pairs
  UNION ALL SELECT item_b AS antecedent, item_a AS consequent, support FROM pairs),
rules AS (
  SELECT d.antecedent, d.consequent,
         CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence, d.support
  FROM directions d JOIN supp s ON s.item_id = d.antecedent
  WHERE s.support > 0
    AND CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) >= CAST({min_confidence} AS DOUBLE)),
titles AS (
  SELECT movie_id AS item_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1),"""


def _with(*parts: str) -> str:
    body = "".join(parts).rstrip().rstrip(",")
    return "WITH " + body.lstrip() + "\n"


_BASE = _with(_cohort(), _mining())

NAMED_RULES = """
named_rules AS (
  SELECT r.antecedent, r.consequent, ta.title AS antecedent_title, tc.title AS consequent_title,
         r.confidence, r.support
  FROM rules r LEFT JOIN titles ta ON ta.item_id = r.antecedent
               LEFT JOIN titles tc ON tc.item_id = r.consequent),"""

NAMED_PAIRS = """
named_pairs AS (
  SELECT p.item_a, p.item_b, ta.title AS title_a, tb.title AS title_b, p.support
  FROM pairs p LEFT JOIN titles ta ON ta.item_id = p.item_a
               LEFT JOIN titles tb ON tb.item_id = p.item_b),"""

_NAMED = _with(_cohort(), _mining(), NAMED_RULES, NAMED_PAIRS)

PAIR_SENTENCE = ("coalesce(title_a, CAST(item_a AS VARCHAR)) || ' & ' || coalesce(title_b, CAST(item_b AS VARCHAR))"
                 " || ' — watched together by ' || CAST(support AS VARCHAR) || ' users'")

RULE_SENTENCE = ("'If a user watches ''' || coalesce(antecedent_title, CAST(antecedent AS VARCHAR))"
                 " || ''', they also watch ''' || coalesce(consequent_title, CAST(consequent AS VARCHAR))"
                 " || ''' with confidence ' || printf('%.2f', confidence) || ' (support=' || CAST(support AS VARCHAR) || ')'")

READ_CATALOG = "SELECT movie_id AS item_id, title, line_no AS seq FROM movies"

READ_INTERACTIONS = ("SELECT user_id, movie_id AS item_id, file_seq AS seq FROM ratings "
                     "WHERE user_id IS NOT NULL AND movie_id IS NOT NULL")

FIRST_ITEMS = _with(_cohort()) + "SELECT item_id, position FROM items"

RESTRICT_ITEMS = _with(_cohort()) + "SELECT user_id, item_id AS movie_id, seq AS file_seq FROM cut"

FIRST_USERS = _with(_cohort(num_users=1000)) + "SELECT user_id, position FROM picked_users"

RESTRICT_USERS = _with(_cohort(num_users=1000)) + \
    "SELECT user_id, item_id AS movie_id, seq AS file_seq FROM cut_users"

WATCH_EDGES = _with(_cohort()) + "SELECT user_id, item_id AS movie_id FROM edges"

ITEM_DENSE_INDEX = _with(_cohort()) + \
    "SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx FROM items"

USER_DENSE_INDEX = _with(_cohort()) + \
    "SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM cut)"

_MATRIX = _with(_cohort(), """
idx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx FROM items),
held AS (SELECT e.user_id, list(i.item_idx) AS held FROM edges e JOIN idx i USING (item_id) GROUP BY e.user_id),
width AS (SELECT count(*) AS n FROM idx),""")

WATCH_MATRIX = _MATRIX + """SELECT user_id,
  list_transform(range(0, (SELECT n FROM width)), lambda j: CAST(list_contains(held, CAST(j AS INTEGER)) AS INTEGER)) AS watched
FROM held"""

BASKETS_FROM_MATRIX = _MATRIX + "SELECT user_id, list_sort(held) AS positions FROM held"

TITLE_DICTIONARY = _with(_cohort(), _mining(), """
idx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx FROM items),""") + \
    "SELECT i.item_idx, i.item_id, t.title FROM idx i LEFT JOIN titles t USING (item_id)"

BASKETS = _with(_cohort()) + "SELECT user_id, list(item_id ORDER BY item_id) AS items FROM edges GROUP BY user_id"

ITEM_SUPPORTS = _BASE + "SELECT item_id, support FROM supp"

FREQUENT_ITEMS = _BASE + "SELECT item_id, support FROM freq"

PRUNE_BASKETS = _BASE + "SELECT user_id, list(item_id ORDER BY item_id) AS items FROM pruned GROUP BY user_id"

BASKET_PAIRS = _BASE + """SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b
FROM pruned a JOIN pruned b ON a.user_id = b.user_id AND a.item_id < b.item_id"""

PAIR_COUNTS = _BASE + "SELECT item_a, item_b, support FROM pairs"

ASSOCIATION_RULES = _BASE + "SELECT antecedent, consequent, confidence, support FROM rules"

NAMED_PAIRS_SQL = _NAMED + "SELECT * FROM named_pairs"

NAMED_RULES_SQL = _NAMED + "SELECT * FROM named_rules"

MINE_RULES = NAMED_RULES_SQL

PREVIEW_PAIRS = _NAMED + "SELECT * FROM named_pairs ORDER BY item_a, item_b LIMIT 10"

PREVIEW_RULES = _NAMED + "SELECT * FROM named_rules ORDER BY antecedent, consequent LIMIT 10"

DESCRIBE_PAIRS = _NAMED + f"SELECT item_a, item_b, {PAIR_SENTENCE} AS sentence FROM named_pairs"

NAMED_PAIR_REPORT = _NAMED + f"SELECT *, {PAIR_SENTENCE} AS sentence FROM named_pairs"

DESCRIBE_RULES = _NAMED + f"SELECT antecedent, consequent, {RULE_SENTENCE} AS sentence FROM named_rules"

TOP_RULES = _NAMED + """SELECT CAST(row_number() OVER (ORDER BY confidence DESC, support DESC, antecedent, consequent) AS INTEGER) AS rank,
  antecedent, consequent,
  coalesce(antecedent_title, CAST(antecedent AS VARCHAR)) || ' → ' || coalesce(consequent_title, CAST(consequent AS VARCHAR)) AS label,
  confidence, support
FROM named_rules ORDER BY confidence DESC, support DESC, antecedent, consequent LIMIT 20"""

TEXTBOOK_APRIORI_RULES = _with(_cohort(), _mining(min_pair_support=100)) + \
    "SELECT antecedent, consequent, confidence, support FROM rules"

RULE_LIFT = _BASE + """SELECT r.antecedent, r.consequent, r.confidence, r.support,
  r.confidence / (CAST(s.support AS DOUBLE) / CAST((SELECT count(DISTINCT user_id) FROM edges) AS DOUBLE)) AS lift
FROM rules r JOIN supp s ON s.item_id = r.consequent"""

SIMILAR_MOVIES_TOPK = _BASE + """, both_ways AS (
  SELECT item_a AS movie_id, item_b AS other_id, support FROM pairs
  UNION ALL SELECT item_b, item_a, support FROM pairs)
SELECT b.movie_id, CAST(b.rank AS INTEGER) AS rank, b.other_id, b.support,
       CAST(b.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY support DESC, other_id) AS rank FROM both_ways) b
JOIN supp s ON s.item_id = b.movie_id
WHERE b.rank <= 10""".replace(_BASE + ", both_ways", _BASE.rstrip() + ",\nboth_ways")

RECOMMEND_FROM_RULES = _with(_cohort(), _mining(), """
cand AS (
  SELECT e.user_id, r.consequent AS movie_id, r.confidence, r.support
  FROM edges e JOIN rules r ON r.antecedent = e.item_id
  WHERE NOT EXISTS (SELECT 1 FROM edges x WHERE x.user_id = e.user_id AND x.item_id = r.consequent)),
best AS (
  SELECT user_id, movie_id, max(confidence) AS score,
         max(support) FILTER (WHERE confidence = best_conf) AS support
  FROM (SELECT *, max(confidence) OVER (PARTITION BY user_id, movie_id) AS best_conf FROM cand)
  GROUP BY user_id, movie_id),""") + """SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score, support FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, support DESC, movie_id) AS rank FROM best)
WHERE rank <= 5"""


def _yearly(min_support: int = 20, min_confidence: float = 0.7) -> str:
    return _with(_cohort(), f"""
yedges AS (SELECT DISTINCT CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, user_id, item_id FROM cut),
ysupp AS (SELECT year, item_id, count(*) AS support FROM yedges GROUP BY year, item_id),
ypruned AS (SELECT e.* FROM yedges e JOIN ysupp s USING (year, item_id) WHERE s.support >= {min_support}),
ypairs AS (
  SELECT a.year, a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
  FROM ypruned a JOIN ypruned b ON a.year = b.year AND a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2, 3),
ydirs AS (
  SELECT year, item_a AS antecedent, item_b AS consequent, support FROM ypairs
  UNION ALL SELECT year, item_b, item_a, support FROM ypairs),
yrules AS (
  SELECT d.year, d.antecedent, d.consequent,
         CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence, d.support
  FROM ydirs d JOIN ysupp s ON s.year = d.year AND s.item_id = d.antecedent
  WHERE CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) >= CAST({min_confidence} AS DOUBLE)),""")


YEARLY_RULES = _yearly() + "SELECT year, antecedent, consequent, confidence, support FROM yrules"

YEARLY_RULE_LIFT = _yearly() + """SELECT r.year, r.antecedent, r.consequent, r.confidence, r.support,
  r.confidence / (CAST(s.support AS DOUBLE)
                  / CAST((SELECT count(DISTINCT user_id) FROM yedges y WHERE y.year = r.year) AS DOUBLE)) AS lift
FROM yrules r JOIN ysupp s ON s.year = r.year AND s.item_id = r.consequent"""

RULE_DRIFT = _yearly() + """SELECT coalesce(b.antecedent, a.antecedent) AS antecedent,
  coalesce(b.consequent, a.consequent) AS consequent,
  b.confidence AS confidence_before, a.confidence AS confidence_after,
  CASE WHEN b.confidence IS NOT NULL AND a.confidence IS NOT NULL THEN 'kept'
       WHEN a.confidence IS NOT NULL THEN 'new' ELSE 'gone' END AS status
FROM (SELECT * FROM yrules WHERE year = 2023) b
FULL OUTER JOIN (SELECT * FROM yrules WHERE year = 2024) a
  ON a.antecedent = b.antecedent AND a.consequent = b.consequent"""

RULE_HOLDOUT_HIT_RATE = _with(
    _cohort(log_where="rated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"), _mining(), """
test AS (
  SELECT DISTINCT user_id, movie_id AS item_id FROM ratings
  WHERE movie_id IS NOT NULL AND rated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND rated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
scored AS (
  SELECT r.antecedent, r.consequent, r.confidence AS train_confidence,
         s.support - r.support AS eligible,
         (SELECT count(*) FROM edges ea JOIN test t ON t.user_id = ea.user_id AND t.item_id = r.consequent
          WHERE ea.item_id = r.antecedent
            AND NOT EXISTS (SELECT 1 FROM edges eb WHERE eb.user_id = ea.user_id AND eb.item_id = r.consequent)) AS hits
  FROM rules r JOIN supp s ON s.item_id = r.antecedent),""") + \
    """SELECT antecedent, consequent, train_confidence, eligible, hits,
  CASE WHEN eligible > 0 THEN CAST(hits AS DOUBLE) / CAST(eligible AS DOUBLE) END AS hit_rate FROM scored"""

COHORT_SWEEP = _with(_cohort(num_items=20), """
ranked AS (
  SELECT user_id, row_number() OVER (ORDER BY first_seq, user_id) AS position
  FROM (SELECT user_id, min(seq) AS first_seq FROM cut GROUP BY user_id)),
sizes AS (SELECT * FROM (VALUES (250), (500), (1000), (2000)) v(num_users)),
sedges AS (
  SELECT DISTINCT CAST(s.num_users AS BIGINT) AS num_users, c.user_id, c.item_id
  FROM cut c JOIN ranked r USING (user_id) JOIN sizes s ON r.position <= s.num_users),
ssupp AS (SELECT num_users, item_id, count(*) AS support FROM sedges GROUP BY 1, 2),
spruned AS (SELECT e.* FROM sedges e JOIN ssupp s USING (num_users, item_id) WHERE s.support >= 10),
spairs AS (
  SELECT a.num_users, a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
  FROM spruned a JOIN spruned b ON a.num_users = b.num_users AND a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2, 3),
sdirs AS (
  SELECT num_users, item_a AS antecedent, item_b AS consequent, support FROM spairs
  UNION ALL SELECT num_users, item_b, item_a, support FROM spairs),""") + """SELECT d.num_users, d.antecedent, d.consequent,
  CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence, d.support
FROM sdirs d JOIN ssupp s ON s.num_users = d.num_users AND s.item_id = d.antecedent
WHERE CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) >= CAST(0.7 AS DOUBLE)"""

GENRE_RULES = """WITH latest AS (
  SELECT movie_id, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1),
film_genres AS (
  SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM latest)
  WHERE g <> '(no genres listed)' AND g <> ''),
edges AS (
  SELECT DISTINCT r.user_id, fg.genre AS item_id
  FROM ratings r JOIN film_genres fg ON fg.movie_id = r.movie_id
  WHERE r.user_id IS NOT NULL AND r.movie_id IS NOT NULL),""" + _mining(min_support=100, min_confidence=0.8).rsplit("titles AS", 1)[0].rstrip().rstrip(",") + """
SELECT antecedent, consequent, confidence, support FROM rules"""

VALIDATE_RATINGS = """SELECT DISTINCT file_seq, user_id,
  movie_id IS NULL AS null_movie,
  movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) AS unknown_movie,
  rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) OR isnan(rating) AS bad_rating,
  rated_at < TIMESTAMPTZ '1990-01-01 00:00:00+00' AS bad_time
FROM ratings
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies)
   OR rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) OR isnan(rating)
   OR rated_at < TIMESTAMPTZ '1990-01-01 00:00:00+00'"""

VALIDATE_CATALOG = """SELECT movie_id, count(*) AS listings, count(DISTINCT title) AS distinct_titles,
  min(line_no) AS first_line, max(line_no) AS last_line,
  bool_or(line_no = last_line AND title IS NULL) AS last_title_null
FROM (SELECT *, max(line_no) OVER (PARTITION BY movie_id) AS last_line FROM movies)
GROUP BY movie_id
HAVING count(*) > 1 OR bool_or(line_no = last_line AND title IS NULL)"""

CURRENT_RATINGS = """SELECT user_id, movie_id, rating, rated_at, file_seq FROM ratings
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, file_seq DESC) = 1"""

MOVIE_POPULARITY = """WITH usage AS (
  SELECT movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS users, min(file_seq) AS first_seq
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
listing AS (
  SELECT movie_id, min(line_no) OVER (PARTITION BY movie_id) AS catalog_line, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT u.movie_id, u.rating_rows, u.users, u.first_seq, l.catalog_line, l.title
FROM usage u JOIN listing l USING (movie_id)"""

BASKET_SIZE_PROFILE = """WITH edges AS (
  SELECT DISTINCT user_id, movie_id FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
sizes AS (SELECT user_id, count(*) AS basket_size FROM edges GROUP BY user_id)
SELECT basket_size, count(*) AS users, count(*) * (basket_size * (basket_size - 1) // 2) AS pair_rows
FROM sizes GROUP BY basket_size"""

VALIDATE_REQUESTS = """SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id, nullif(concat_ws('; ',
    CASE WHEN num_users IS NOT NULL AND num_users < 0 THEN 'num_users is negative' END,
    CASE WHEN num_items IS NULL THEN 'num_items is missing' END,
    CASE WHEN num_items < 0 THEN 'num_items is negative' END,
    CASE WHEN min_support IS NULL THEN 'min_support is missing' END,
    CASE WHEN min_support < 0 THEN 'min_support is negative' END,
    CASE WHEN min_pair_support IS NOT NULL AND min_pair_support < 0 THEN 'min_pair_support is negative' END,
    CASE WHEN min_confidence IS NULL THEN 'min_confidence is missing' END,
    CASE WHEN min_confidence IS NOT NULL AND (isnan(min_confidence) OR min_confidence < 0 OR min_confidence > 1)
         THEN 'min_confidence is outside 0..1' END), '') AS reason
  FROM mining_requests)"""

REQUEST_BATCH_RULES = """WITH req AS (
  SELECT request_id, num_users, num_items, min_support, coalesce(min_pair_support, 1) AS min_pair_support,
         CAST(min_confidence AS DOUBLE) AS min_confidence
  FROM mining_requests
  WHERE (num_users IS NULL OR num_users >= 0) AND num_items >= 0 AND min_support >= 0
    AND (min_pair_support IS NULL OR min_pair_support >= 0) AND min_confidence BETWEEN 0 AND 1),
positions AS (
  SELECT item_id, row_number() OVER (ORDER BY first_line, item_id) AS position
  FROM (SELECT movie_id AS item_id, min(line_no) AS first_line FROM movies GROUP BY movie_id)),
ritems AS (SELECT r.request_id, p.item_id FROM req r JOIN positions p ON p.position <= r.num_items),
log AS (SELECT user_id, movie_id AS item_id, file_seq AS seq FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
rcut AS (SELECT ri.request_id, l.user_id, l.item_id, l.seq FROM ritems ri JOIN log l USING (item_id)),
ranked AS (
  SELECT request_id, user_id, row_number() OVER (PARTITION BY request_id ORDER BY min(seq), user_id) AS position
  FROM rcut GROUP BY request_id, user_id),
redges AS (
  SELECT DISTINCT c.request_id, c.user_id, c.item_id
  FROM rcut c JOIN ranked k USING (request_id, user_id) JOIN req r USING (request_id)
  WHERE r.num_users IS NULL OR k.position <= r.num_users),
rsupp AS (SELECT request_id, item_id, count(*) AS support FROM redges GROUP BY 1, 2),
rpruned AS (
  SELECT e.* FROM redges e JOIN rsupp s USING (request_id, item_id) JOIN req r USING (request_id)
  WHERE s.support >= r.min_support),
rpairs AS (
  SELECT a.request_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
  FROM rpruned a JOIN rpruned b ON a.request_id = b.request_id AND a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2, 3),
rdirs AS (
  SELECT request_id, item_a AS antecedent, item_b AS consequent, support FROM rpairs
  UNION ALL SELECT request_id, item_b, item_a, support FROM rpairs)
SELECT d.request_id, d.antecedent, d.consequent,
  CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) AS confidence, d.support
FROM rdirs d JOIN rsupp s ON s.request_id = d.request_id AND s.item_id = d.antecedent
JOIN req r ON r.request_id = d.request_id
WHERE d.support >= r.min_pair_support AND s.support > 0
  AND CAST(d.support AS DOUBLE) / CAST(s.support AS DOUBLE) >= r.min_confidence"""

BRAND_CO_PURCHASE_RULES = """WITH brand_part AS (
  SELECT p_partkey, CAST(regexp_extract(p_brand, '#([0-9]+)', 1) AS BIGINT) AS item_id, p_brand FROM part),
items AS (
  SELECT item_id FROM (SELECT item_id, min(p_partkey) AS first_key FROM brand_part GROUP BY item_id)
  ORDER BY first_key, item_id LIMIT 100),
edges AS (
  SELECT DISTINCT o.o_custkey AS user_id, bp.item_id
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN brand_part bp ON bp.p_partkey = l.l_partkey
  WHERE bp.item_id IN (SELECT item_id FROM items) AND o.o_custkey IS NOT NULL),""" + \
    _mining().rsplit("titles AS", 1)[0] + """
titles AS (SELECT item_id, p_brand AS title FROM brand_part QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY p_partkey DESC) = 1)
SELECT r.antecedent, r.consequent, ta.title AS antecedent_title, tc.title AS consequent_title, r.confidence, r.support
FROM rules r LEFT JOIN titles ta ON ta.item_id = r.antecedent LEFT JOIN titles tc ON tc.item_id = r.consequent"""

# Supports kept current batch by batch are never pruned: every pair of selected films.
ALL_PAIR_SUPPORTS = _with(_cohort()) + """SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2"""

DISTINCT_LOG_LINES = "SELECT DISTINCT user_id, movie_id, rating, rated_at, file_seq FROM ratings"

# Itemsets grown one film at a time; a set is kept while at least 200 users hold all of it.
_ITEMSETS = _with(_cohort(), """
baskets AS (SELECT user_id, list(item_id) AS items FROM edges GROUP BY user_id),
single AS (SELECT item_id, count(*) AS support FROM edges GROUP BY item_id HAVING count(*) >= 200),""").rstrip() + """
, sets AS (
  WITH RECURSIVE grow(items) AS (
    SELECT [item_id] FROM single
    UNION ALL
    SELECT list_append(g.items, s.item_id) FROM grow g JOIN single s ON s.item_id > g.items[-1]
    WHERE (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(g.items, s.item_id))) >= 200)
  SELECT items FROM grow),
itemsets AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size,
         (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, s.items)) AS support
  FROM sets s)
"""

FREQUENT_ITEMSETS = _ITEMSETS + "SELECT items, size, support FROM itemsets"

MULTI_ANTECEDENT_RULES = _ITEMSETS + """, split AS (
  SELECT list_filter(s.items, lambda x: x <> c.c) AS antecedent, c.c AS consequent, s.support
  FROM itemsets s, unnest(s.items) AS c(c) WHERE s.size >= 2)
SELECT p.antecedent, p.consequent,
       CAST(p.support AS DOUBLE) / CAST(a.support AS DOUBLE) AS confidence, p.support
FROM split p JOIN itemsets a ON a.items = p.antecedent
WHERE CAST(p.support AS DOUBLE) / CAST(a.support AS DOUBLE) >= CAST(0.8 AS DOUBLE)"""

RULE_GRAPH_COMPONENTS = _BASE + """, links AS (
  SELECT antecedent AS a, consequent AS b FROM rules UNION SELECT consequent, antecedent FROM rules),
reach AS (
  WITH RECURSIVE walk(node, label) AS (
    SELECT a, a FROM links
    UNION
    SELECT l.b, w.label FROM walk w JOIN links l ON l.a = w.node)
  SELECT node, min(label) AS component FROM walk GROUP BY node)
SELECT node AS movie_id, component, count(*) OVER (PARTITION BY component) AS size FROM reach"""


def _unquote(expr: str) -> str:
    """SQL for a CSV field's value: outer quotes removed, doubled quotes made single."""
    return (f"CASE WHEN starts_with({expr}, '\"') THEN replace({expr}[2:length({expr}) - 1], '\"\"', '\"') "
            f"ELSE {expr} END")


# CSV fields: a quoted field with doubled inner quotes, or a bare field without quotes.
_Q = '"(?:[^"]|"")*"'
_B = '[^,"]*'

# Upload lines to judged records: a line starts a record when the lines before
# it in its file hold an even number of quotes; records bind fields by header name.
_UPLOADS = r"""WITH clean AS (
  SELECT upload_id, file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM upload_lines),
counted AS (SELECT *, length(text) - length(replace(text, '"', '')) AS nq FROM clean),
parity AS (
  SELECT *, coalesce(sum(nq) OVER (PARTITION BY upload_id ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM counted),
started AS (
  SELECT *, max(CASE WHEN before % 2 = 0 THEN line_no END)
              OVER (PARTITION BY upload_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec_line FROM parity),
recs AS (
  SELECT upload_id, any_value(file_name) AS file_name, CAST(rec_line AS INTEGER) AS line_no,
         string_agg(text, chr(10) ORDER BY line_no) AS record
  FROM started GROUP BY upload_id, rec_line),
body AS (
  SELECT r.*, regexp_extract_all(',' || r.record, '(?s),(""" + _Q + r"""|[^,]*)', 1) AS fields,
         regexp_full_match(r.record, '(?s)(?:""" + _Q + "|" + _B + "|" + r""")(?:,(?:""" + _Q + "|" + _B + r"""))*') AS well_formed
  FROM recs r WHERE r.record <> '' AND r.line_no > 1),
heads AS (
  SELECT upload_id, list_transform(regexp_extract_all(',' || record, '(?s),(""" + _Q + r"""|[^,]*)', 1), lambda f: trim(f)) AS names
  FROM recs WHERE line_no = 1),
known AS (
  SELECT *, CASE WHEN list_has_all(names, ['userId', 'movieId', 'rating', 'timestamp']) THEN 'ratings' ELSE 'catalog' END AS kind
  FROM heads WHERE list_has_all(names, ['userId', 'movieId', 'rating', 'timestamp']) OR list_has_all(names, ['movieId', 'title', 'genres'])),
typed AS (SELECT b.*, h.names, h.kind, len(b.fields) = len(h.names) AS arity_ok FROM body b JOIN known h USING (upload_id)),
bound AS (
  SELECT *,
    trim(""" + _unquote("fields[list_position(names, 'userId')]") + r""") AS u,
    trim(""" + _unquote("fields[list_position(names, 'movieId')]") + r""") AS m,
    trim(""" + _unquote("fields[list_position(names, 'rating')]") + r""") AS r,
    trim(""" + _unquote("fields[list_position(names, 'timestamp')]") + r""") AS t,
    fields[list_position(names, 'title')] AS raw_title,
    fields[list_position(names, 'genres')] AS raw_genres
  FROM typed),
judged AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed quoting'
         WHEN NOT arity_ok THEN 'wrong number of fields'
         WHEN kind = 'ratings' AND (NOT regexp_full_match(u, '[0-9]+') OR TRY_CAST(u AS BIGINT) IS NULL) THEN 'bad userId'
         WHEN NOT regexp_full_match(m, '[0-9]+') OR TRY_CAST(m AS BIGINT) IS NULL THEN 'bad movieId'
         WHEN kind = 'ratings' AND (NOT regexp_full_match(r, '[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(r AS DOUBLE) NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) THEN 'bad rating'
         WHEN kind = 'ratings' AND (NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL
              OR TRY_CAST(t AS BIGINT) > 9223372036854) THEN 'bad timestamp' END AS reason
  FROM bound)
"""

PARSE_RATING_UPLOADS = _UPLOADS + """SELECT upload_id, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
  CAST(r AS DOUBLE) AS rating, to_timestamp(CAST(t AS BIGINT)) AS rated_at
FROM judged WHERE kind = 'ratings' AND reason IS NULL"""

PARSE_CATALOG_UPLOADS = _UPLOADS + f"""SELECT upload_id, line_no, CAST(m AS BIGINT) AS movie_id,
  CASE WHEN raw_title <> '' THEN {_unquote('raw_title')} END AS title,
  CASE WHEN raw_genres <> '' THEN {_unquote('raw_genres')} END AS genres
FROM judged WHERE kind = 'catalog' AND reason IS NULL"""

# Files of no known kind are set aside line by line.
_OTHER_LINES = """SELECT upload_id, line_no, file_name, text AS raw, 'header matches no known file kind' AS reason
FROM clean WHERE text <> '' AND upload_id NOT IN (SELECT upload_id FROM known)"""

UPLOAD_QUARANTINE = _UPLOADS + """SELECT upload_id, line_no, file_name, record AS raw, reason
FROM judged WHERE reason IS NOT NULL UNION ALL """ + _OTHER_LINES

# Received files compared by name and full content; the earliest copy of each is kept.
_FILES = _UPLOADS.rstrip() + """,
files AS (
  SELECT upload_id, any_value(file_name) AS file_name, any_value(received_at) AS received_at, count(*) AS lines,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM upload_lines GROUP BY upload_id),
copies AS (
  SELECT upload_id, first_value(upload_id) OVER (PARTITION BY file_name, content ORDER BY received_at, upload_id) AS first_id
  FROM files),
upload_ratings AS (
  SELECT upload_id, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id, CAST(r AS DOUBLE) AS rating,
         to_timestamp(CAST(t AS BIGINT)) AS rated_at
  FROM judged WHERE kind = 'ratings' AND reason IS NULL)
"""

STREAM_UPLOAD_INGEST = _FILES + """SELECT * FROM upload_ratings
WHERE upload_id IN (SELECT upload_id FROM copies WHERE first_id = upload_id)"""

MERGE_UPLOADED_RATINGS = _FILES + """SELECT user_id, movie_id, rating, rated_at, 'log' AS source
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at, file_seq FROM ratings)
UNION ALL
SELECT user_id, movie_id, rating, rated_at, 'upload' AS source FROM upload_ratings
WHERE upload_id IN (SELECT upload_id FROM copies WHERE first_id = upload_id)"""

UPSERT_CATALOG = _FILES + f"""SELECT movie_id, title, genres FROM (
  SELECT movie_id, title, genres, 0 AS stage, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS BIGINT) AS upload_id,
         line_no FROM movies
  UNION ALL
  SELECT CAST(j.m AS BIGINT), CASE WHEN j.raw_title <> '' THEN {_unquote('j.raw_title')} END,
         CASE WHEN j.raw_genres <> '' THEN {_unquote('j.raw_genres')} END, 1, f.received_at, j.upload_id, j.line_no
  FROM judged j JOIN files f USING (upload_id) WHERE j.kind = 'catalog' AND j.reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY stage DESC, received_at DESC, upload_id DESC, line_no DESC) = 1"""

UPLOAD_FILE_REPORT = _FILES.rstrip() + """,
outcomes AS (SELECT upload_id, reason FROM judged UNION ALL SELECT upload_id, reason FROM (""" + _OTHER_LINES + """))
SELECT f.upload_id, f.file_name, f.received_at, k.kind, f.lines,
  (SELECT count(*) FROM outcomes j WHERE j.upload_id = f.upload_id) AS records,
  (SELECT count(*) FROM outcomes j WHERE j.upload_id = f.upload_id AND j.reason IS NULL) AS valid_records,
  (SELECT count(*) FROM outcomes j WHERE j.upload_id = f.upload_id AND j.reason IS NOT NULL) AS quarantined,
  CASE WHEN c.first_id <> f.upload_id THEN c.first_id END AS resent_of
FROM files f JOIN copies c USING (upload_id) LEFT JOIN known k USING (upload_id)"""

COHORT_SWEEP_NAMED = """WITH sweep AS (""" + COHORT_SWEEP + """),
titles AS (
  SELECT movie_id AS item_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT w.num_users, w.antecedent, w.consequent, ta.title AS antecedent_title, tc.title AS consequent_title,
       w.confidence, w.support, count(*) OVER (PARTITION BY w.num_users) AS rules_in_cohort
FROM sweep w LEFT JOIN titles ta ON ta.item_id = w.antecedent LEFT JOIN titles tc ON tc.item_id = w.consequent"""

VIEWING_ORDER_RULES = """
WITH uses AS (
  SELECT user_id, movie_id, min(rated_at) AS at FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies) AND rated_at >= TIMESTAMPTZ '1990-01-01 00:00:00Z'
  GROUP BY user_id, movie_id),
often AS (SELECT movie_id FROM uses GROUP BY movie_id HAVING count(*) >= 100),
kept AS (SELECT * FROM uses WHERE movie_id IN (SELECT movie_id FROM often)),
directed AS (
  SELECT a.movie_id AS first_film, b.movie_id AS next_film, count(*) AS support
  FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.at < b.at GROUP BY ALL),
rated AS (
  SELECT d.*, CAST(d.support AS DOUBLE) / CAST(d.support + coalesce(r.support, 0) AS DOUBLE) AS confidence
  FROM directed d LEFT JOIN directed r ON r.first_film = d.next_film AND r.next_film = d.first_film),
titles AS (SELECT movie_id, title FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT first_film, next_film, a.title AS first_title, b.title AS next_title, support, confidence
FROM rated JOIN titles a ON a.movie_id = first_film JOIN titles b ON b.movie_id = next_film
WHERE support >= 100 AND confidence >= CAST(0.7 AS DOUBLE)
"""

RECOMMENDER_BACKTEST = """
WITH log AS (SELECT user_id, movie_id AS item_id, rated_at FROM ratings WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
edges AS (SELECT DISTINCT user_id, item_id FROM log WHERE rated_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'),""" + _mining() + """
later AS (
  SELECT DISTINCT user_id, item_id FROM log
  WHERE rated_at >= TIMESTAMPTZ '2024-01-01 00:00:00Z' AND rated_at < TIMESTAMPTZ '2025-01-01 00:00:00Z'),
targets AS (
  SELECT * FROM later l WHERE user_id IN (SELECT user_id FROM edges)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = l.user_id AND e.item_id = l.item_id)),
evaluated AS (SELECT DISTINCT user_id FROM targets),
candidates AS (
  SELECT 'rules' AS recommender, e.user_id, r.consequent AS item_id, max(r.confidence) AS s1, max_by(r.support, (r.confidence, r.support)) AS s2
  FROM edges e JOIN rules r ON r.antecedent = e.item_id WHERE e.user_id IN (SELECT user_id FROM evaluated) GROUP BY ALL
  UNION ALL
  SELECT 'popular', u.user_id, m.item_id, m.users, 0
  FROM evaluated u, (SELECT i.movie_id AS item_id, count(DISTINCT e.user_id) AS users
                     FROM movies i LEFT JOIN edges e ON e.item_id = i.movie_id GROUP BY ALL) m),
ranked AS (
  SELECT recommender, user_id, item_id, row_number() OVER (PARTITION BY recommender, user_id ORDER BY s1 DESC, s2 DESC, item_id) AS place
  FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = c.user_id AND e.item_id = c.item_id)),
given AS (
  SELECT r.recommender, place, t.user_id IS NOT NULL AS hit
  FROM ranked r LEFT JOIN targets t ON t.user_id = r.user_id AND t.item_id = r.item_id WHERE place <= 5)
SELECT w.recommender, CAST(k AS INTEGER) AS k, (SELECT count(*) FROM evaluated) AS users, count(g.place) AS recommended,
       count(*) FILTER (WHERE hit) AS hits,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / nullif(count(g.place), 0) AS precision,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / nullif((SELECT count(*) FROM targets), 0) AS recall
FROM (VALUES ('rules'), ('popular')) w(recommender) CROSS JOIN range(1, 6) r(k)
LEFT JOIN given g ON g.recommender = w.recommender AND g.place <= k GROUP BY w.recommender, k
"""

FORGET_USERS = _with(_cohort(num_items=10**9, log_where="user_id <> 9999999"), _mining()) + """
SELECT antecedent, consequent, confidence, support FROM rules
"""

REFRESH_CATALOG_RULES = f"""
WITH merged AS ({MERGE_UPLOADED_RATINGS}),
refreshed AS ({UPSERT_CATALOG}),
edges AS (SELECT DISTINCT user_id, movie_id AS item_id FROM merged WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM refreshed)),
{_mining().rstrip().removesuffix(",")}
SELECT antecedent, consequent, a.title AS antecedent_title, c.title AS consequent_title, confidence, support
FROM rules JOIN refreshed a ON a.movie_id = antecedent JOIN refreshed c ON c.movie_id = consequent
"""

def upload_rule_impact_sql(min_support: int = 100, min_confidence: float = 0.7) -> str:
    """Mines the log anew with each file in turn; upload -1 stands for the log alone."""
    return f"""
WITH uploaded AS ({PARSE_RATING_UPLOADS}), refreshed AS ({UPSERT_CATALOG}),
log_edges AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM refreshed)),
runs AS (SELECT DISTINCT upload_id FROM uploaded UNION ALL SELECT -1),
edges AS (SELECT upload_id, user_id, movie_id FROM runs, log_edges
          UNION SELECT upload_id, user_id, movie_id FROM uploaded WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM refreshed)),
supp AS (SELECT upload_id, movie_id, count(*) AS n FROM edges GROUP BY ALL),
kept AS (SELECT * FROM edges WHERE movie_id IN (SELECT movie_id FROM supp WHERE n >= {min_support})),
pairs AS (SELECT a.upload_id, a.movie_id AS a, b.movie_id AS b, count(*) AS n
          FROM kept a JOIN kept b ON a.upload_id = b.upload_id AND a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
rules AS (SELECT p.upload_id, a, b FROM pairs p JOIN supp sa ON sa.upload_id = p.upload_id AND sa.movie_id = a JOIN supp sb ON sb.upload_id = p.upload_id AND sb.movie_id = b
          WHERE sa.n >= {min_support} AND sb.n >= {min_support} AND CAST(p.n AS DOUBLE) / sa.n >= CAST({min_confidence} AS DOUBLE)),
changes AS (
  SELECT upload_id, a, b, 'added' AS change FROM rules WHERE upload_id <> -1 AND (a, b) NOT IN (SELECT (a, b) FROM rules WHERE upload_id = -1)
  UNION ALL (SELECT r.upload_id, a, b, 'removed' FROM runs r, rules o WHERE r.upload_id <> -1 AND o.upload_id = -1
             EXCEPT SELECT upload_id, a, b, 'removed' FROM rules))
SELECT c.upload_id, c.a AS antecedent, c.b AS consequent, change, coalesce(p0.n, 0) AS support_before, coalesce(p1.n, 0) AS support_after,
       CAST(coalesce(p0.n, 0) AS DOUBLE) / s0.n AS confidence_before, CAST(coalesce(p1.n, 0) AS DOUBLE) / s1.n AS confidence_after
FROM changes c
LEFT JOIN pairs p0 ON p0.upload_id = -1 AND p0.a = c.a AND p0.b = c.b LEFT JOIN pairs p1 ON p1.upload_id = c.upload_id AND p1.a = c.a AND p1.b = c.b
LEFT JOIN supp s0 ON s0.upload_id = -1 AND s0.movie_id = c.a LEFT JOIN supp s1 ON s1.upload_id = c.upload_id AND s1.movie_id = c.a
"""


UPLOAD_RULE_IMPACT = upload_rule_impact_sql()

UNUSUAL_ACCOUNTS = """
WITH edges AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
rare AS (SELECT movie_id, log2((SELECT count(DISTINCT user_id) FROM edges) / count(*)) AS rarity FROM edges GROUP BY movie_id),
accounts AS (SELECT user_id, count(*) AS films, avg(rarity) AS rarity FROM edges JOIN rare USING (movie_id) GROUP BY user_id HAVING count(*) >= 20),
quartiles AS (SELECT quantile_cont(rarity, 0.25) AS q1, quantile_cont(rarity, 0.75) AS q3 FROM accounts)
SELECT user_id, films, rarity FROM accounts, quartiles WHERE rarity > q3 + 1.5 * (q3 - q1)
"""

RULE_SATISFACTION = _with(_cohort(num_items=10**9), _mining()) + """,
latest AS (
  SELECT user_id, movie_id, rating FROM ratings WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, file_seq DESC) = 1),
valid AS (SELECT * FROM latest WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT r.antecedent, r.consequent, r.confidence, r.support,
       count(v.rating) FILTER (WHERE e.user_id IS NOT NULL) AS raters, avg(v.rating) FILTER (WHERE e.user_id IS NOT NULL) AS mean_rating,
       count(v.rating) FILTER (WHERE e.user_id IS NULL) AS other_raters, avg(v.rating) FILTER (WHERE e.user_id IS NULL) AS other_mean_rating
FROM rules r LEFT JOIN valid v ON v.movie_id = r.consequent
LEFT JOIN edges e ON e.user_id = v.user_id AND e.item_id = r.antecedent GROUP BY ALL
"""


def rule_history_sql(min_support: int = 100, min_confidence: float = 0.7) -> str:
    """Mines the rows up to the end of every calendar month anew."""
    return f"""
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(rated_at AT TIME ZONE 'UTC')), date_trunc('month', max(rated_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS month FROM ratings),
firsts AS (
  SELECT user_id, movie_id AS item_id, min(date_trunc('month', rated_at AT TIME ZONE 'UTC')) AS since FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
supp AS (SELECT month, item_id, count(*) AS support FROM months JOIN firsts ON since <= month GROUP BY ALL HAVING count(*) >= {min_support}),
pairs AS (
  SELECT a.item_id AS a, b.item_id AS b, greatest(a.since, b.since) AS since, count(*) AS n
  FROM firsts a JOIN firsts b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  WHERE a.item_id IN (SELECT item_id FROM supp) AND b.item_id IN (SELECT item_id FROM supp) GROUP BY ALL),
grown AS (SELECT month, a, b, sum(n) AS support FROM months JOIN pairs ON since <= month GROUP BY ALL),
kept AS (
  SELECT g.month, a, b, CAST(g.support AS BIGINT) AS support, CAST(g.support AS DOUBLE) / sa.support AS confidence
  FROM grown g JOIN supp sa ON sa.item_id = a AND sa.month = g.month JOIN supp sb ON sb.item_id = b AND sb.month = g.month
  WHERE CAST(g.support AS DOUBLE) / sa.support >= CAST({min_confidence} AS DOUBLE)),
numbered AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY a, b ORDER BY month) AS INTEGER)) AS run FROM kept)
SELECT a AS antecedent, b AS consequent, CAST(min(month) AS DATE) AS first_month,
       CASE WHEN max(month) < (SELECT max(month) FROM months) THEN CAST(max(month) AS DATE) END AS last_month,
       max_by(confidence, month) AS confidence, max_by(support, month) AS support
FROM numbered GROUP BY a, b, run
"""
