"""Command line: run a job or write a report over a folder of raw tables.

    spark-submit -m shelfwise refresh --tables /data/store --out /published/recommender
    python -m shelfwise report user_feed --tables /data/store --out /reports/user_feed
    python -m shelfwise ingest-reviews --source /landing/reviews --out /clean/reviews

The session comes from ``spark-submit`` or the environment; nothing here
changes its settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from shelfwise.sources.tables import write_table

# Report name -> module under shelfwise.plans holding ``<name>_from_tables``.
REPORTS = {
    "app": [
        "login_checks",
        "signup_checks",
        "requested_product_records",
    ],
    "catalog": [
        "product_cards",
        "product_details",
        "numeric_prices",
        "products_with_min_ratings",
        "top_product_cards",
        "category_top_products",
        "stringify_metadata",
    ],
    "diagnostics": [
        "dangling_references",
        "cold_start_users",
        "products_without_neighbours",
        "variant_join_loss",
    ],
    "dictionaries": ["max_user_num"],
    "enrichment": ["enriched_recommendations"],
    "feeds": [
        "user_feed",
        "user_feed_lists",
        "similar_product_feed",
        "resolve_product_requests",
        "product_page_views",
        "home_page_views",
    ],
    "interactions": [
        "review_interactions",
        "variant_interactions",
        "ratings_split",
        "baseline_rmse",
    ],
    "model": [
        "user_top10_from_factors",
        "approx_user_top10",
        "approx_similar_products",
        "score_interactions",
        "prediction_rmse",
        "recommended_already_rated",
    ],
    "reviews": [
        "product_review_summary",
        "approx_reviewers_per_product",
        "stored_vs_review_ratings",
        "repeat_reviews",
    ],
}


def report_function(name: str):
    for module, names in REPORTS.items():
        if name in names:
            return getattr(importlib.import_module(f"shelfwise.plans.{module}"), f"{name}_from_tables")
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="retrain and republish every derived table")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    t = sub.add_parser("train", help="tune, evaluate, refit and publish recommendations")
    t.add_argument("--tables", required=True)
    t.add_argument("--out", required=True)
    e = sub.add_parser("evaluate-ranking", help="compare recommended lists with popular products")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    for job in (r, t, e):
        job.add_argument("--parallelism", type=int, default=4, help="models fitted at a time")
    for job in (r, t):
        job.add_argument("--blocks", type=int, help="parts that users and items are split into for a fit")
    rep = sub.add_parser("report", help="write one report table")
    rep.add_argument("name", choices=sorted(n for names in REPORTS.values() for n in names))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--format", default="parquet")
    for cmd in ("ingest-reviews", "ingest-meta"):
        i = sub.add_parser(cmd)
        i.add_argument("--source", required=True)
        i.add_argument("--out", required=True)
        i.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfwise-{args.command}").getOrCreate()
    if args.command == "refresh":
        from shelfwise.plans.refresh import refresh

        print(refresh(spark, args.tables, args.out, args.parallelism, args.blocks))
    elif args.command == "train":
        from shelfwise.plans.training import train_and_publish

        run = train_and_publish(spark, args.tables, args.out, args.parallelism, args.blocks)
        e = run.evaluation
        print(f"rank={e.config.rank} reg_param={e.config.reg_param} holdout_rmse={e.holdout_rmse} in_sample_rmse={e.in_sample_rmse}")
    elif args.command == "evaluate-ranking":
        from shelfwise.plans.ranking import evaluate_ranking, mean_recalls

        print(mean_recalls(evaluate_ranking(spark, args.tables, args.out, args.parallelism)).first())
    elif args.command == "report":
        write_table(report_function(args.name)(spark, args.tables), args.out, fmt=args.format)
    elif args.command == "ingest-reviews":
        from shelfwise.plans.ingest import ingest_reviews

        ingest_reviews(spark, args.source, args.out, fmt=args.format)
    elif args.command == "ingest-meta":
        from shelfwise.plans.ingest import ingest_product_meta

        ingest_product_meta(spark, args.source, args.out, fmt=args.format)


if __name__ == "__main__":
    main()
