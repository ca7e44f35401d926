"""Run the rule-mining job from the command line.

Example (``python -m cowatch``, or ``spark-submit cowatch/__main__.py`` on a cluster)::

    python -m cowatch --catalog movies.csv --log ratings.csv --format csv \\
        --num-users 330975 --num-items 100 --min-support 100 --min-confidence 0.7 \\
        --out rules_out --out-format csv
"""

from __future__ import annotations

import argparse

from cowatch.operators.reporting import describe_rules, top_rules
from cowatch.plans.mine import mine_rules
from cowatch.session import build_session
from cowatch.sources.sinks import export_results
from cowatch.sources.tables import read_catalog, read_interactions


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cowatch", description="Mine co-watch rules a -> b from a catalog and a log.")
    p.add_argument("--catalog", required=True, help="catalog file or folder")
    p.add_argument("--log", required=True, help="interaction log file or folder")
    p.add_argument("--format", default="csv", choices=["csv", "parquet"], help="input format")
    p.add_argument("--id-col", default="movieId", help="catalog item id column")
    p.add_argument("--title-col", default="title", help="catalog title column")
    p.add_argument("--user-col", default="userId", help="log user column")
    p.add_argument("--item-col", default="movieId", help="log item column")
    p.add_argument("--catalog-seq-col", default=None, help="catalog position column (default: file order)")
    p.add_argument("--log-seq-col", default=None, help="log position column (default: file order)")
    p.add_argument("--num-users", type=int, default=None, help="cap on users; default no cap")
    p.add_argument("--num-items", type=int, default=100, help="first catalog items to consider")
    p.add_argument("--min-support", type=int, default=100, help="minimum users per item")
    p.add_argument("--min-pair-support", type=int, default=1, help="minimum users per pair")
    p.add_argument("--min-confidence", type=float, default=0.7, help="minimum rule confidence")
    p.add_argument("--out", default=None, help="folder to write the named rules to")
    p.add_argument("--out-format", default="csv", choices=["csv", "json"])
    p.add_argument("--show", type=int, default=10, help="print this many top rules")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name="cowatch")
    catalog = read_catalog(spark, args.catalog, fmt=args.format, id_col=args.id_col, title_col=args.title_col,
                           seq_col=args.catalog_seq_col, multiline=args.format == "csv")
    log = read_interactions(spark, args.log, fmt=args.format, user_col=args.user_col, item_col=args.item_col,
                            seq_col=args.log_seq_col)
    rules = mine_rules(catalog, log, num_items=args.num_items, num_users=args.num_users,
                       min_support=args.min_support, min_pair_support=args.min_pair_support,
                       min_confidence=args.min_confidence)
    if args.out:
        export_results(rules, args.out, args.out_format)
    if args.show:
        best = top_rules(rules, args.show).select("rank", "antecedent", "consequent")
        ranked = describe_rules(rules).join(best, ["antecedent", "consequent"]).orderBy("rank")
        for row in ranked.collect():
            print(row.sentence)


if __name__ == "__main__":
    main()
