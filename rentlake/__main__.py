"""Command line for the listing jobs: ``python -m rentlake <command> ...``.

Commands:

* ``nightly``  – one run date end to end: pages to bronze, silver, gold, serving table;
* ``backfill`` – re-extract a range of run dates from saved pages into bronze;
* ``late``     – add pages fetched days late to bronze and silver;
* ``silver``   – rebuild silver from the bronze store;
* ``gold``     – rebuild gold from silver and the gazetteer;
* ``publish``  – load gold into the serving table;
* ``report``   – write one report over the stored layers and tables as Parquet.

The session comes from ``spark-submit`` (or a local default); it must name a
shared ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from rentlake.session import with_recommended_conf

# Each report's module in rentlake.plans and the inputs it takes, in order.
REPORTS = {
    "neighborhood_profile": ("reports", ["gold"]),
    "neighborhood_detail": ("reports", ["gold"]),
    "neighborhood_price_per_m2": ("reports", ["gold"]),
    "neighborhood_rank": ("reports", ["gold"]),
    "room_mix": ("reports", ["gold"]),
    "neighborhood_rent_quantiles": ("reports", ["gold"]),
    "rent_floor_regression": ("reports", ["gold"]),
    "underpriced_listings": ("models", ["gold"]),
    "comparable_listings": ("places", ["gold"]),
    "neighborhood_repair": ("places", ["gold"]),
    "rent_map_tiles": ("places", ["gold"]),
    "rent_trend_by_day": ("reports", ["bronze"]),
    "neighborhood_rent_trend": ("reports", ["bronze"]),
    "listing_history": ("reports", ["bronze"]),
    "listing_churn": ("reports", ["bronze"]),
    "rent_change_events": ("reports", ["bronze"]),
    "daily_distinct_addresses_approx": ("reports", ["bronze"]),
    "bronze_quality_report": ("reports", ["bronze"]),
    "address_variants": ("reports", ["bronze"]),
    "field_formats": ("quality", ["bronze"]),
    "number_repair": ("quality", ["bronze"]),
    "time_on_market": ("market", ["bronze"]),
    "neighborhood_rent_index": ("market", ["bronze"]),
    "current_market": ("market", ["bronze", "gazetteer"]),
    "dashboard_history": ("market", ["bronze", "gazetteer"]),
    "listing_funnel": ("quality", ["bronze", "gazetteer"]),
    "identity_audit": ("numbers", ["bronze", "links"]),
    "listing_versions": ("numbers", ["bronze", "links"]),
    "same_flat_listings": ("numbers", ["bronze", "links"]),
    "gazetteer_quality": ("quality", ["gazetteer"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    nightly = sub.add_parser("nightly", help="one run date end to end")
    nightly.add_argument("--pages", required=True, help="saved result pages (Parquet)")
    nightly.add_argument("--gazetteer", required=True, help="cached geocoder answers (Parquet)")
    nightly.add_argument("--run-date", required=True)
    for name in ("bronze", "silver", "gold"):
        nightly.add_argument(f"--{name}", required=True, help=f"{name} store path")
    nightly.add_argument("--database", default="rent_serving")
    nightly.add_argument("--table", default="listings")

    backfill = sub.add_parser("backfill", help="re-extract run dates into bronze")
    backfill.add_argument("--pages", required=True)
    backfill.add_argument("--bronze", required=True)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)

    late = sub.add_parser("late", help="add pages fetched days late to bronze and silver")
    late.add_argument("--pages", required=True, help="late result pages (Parquet)")
    late.add_argument("--bronze", required=True)
    late.add_argument("--silver", required=True)

    silver = sub.add_parser("silver", help="rebuild silver from the bronze store")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--silver", required=True)

    gold = sub.add_parser("gold", help="rebuild gold from silver")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gazetteer", required=True)
    gold.add_argument("--gold", required=True)

    publish = sub.add_parser("publish", help="load gold into the serving table")
    publish.add_argument("--gold", required=True)
    publish.add_argument("--database", default="rent_serving")
    publish.add_argument("--table", default="listings")

    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name", choices=list(REPORTS))
    report.add_argument("--gold", help="gold layer")
    report.add_argument("--bronze", help="bronze store")
    report.add_argument("--gazetteer", help="cached geocoder answers (Parquet)")
    report.add_argument("--links", help="listing numbers of the bronze cards (Parquet)")
    report.add_argument("--out", required=True)
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> str:
    """Run one command; returns a one-line summary."""
    from rentlake.plans import extraction, imports, medallion
    from rentlake.sources import bronze_store, layers
    from rentlake.sources.tables import read_gazetteer, read_listing_links, read_result_pages

    if args.command == "nightly":
        served = imports.nightly_refresh(
            read_result_pages(spark, args.pages), read_gazetteer(spark, args.gazetteer), args.run_date,
            args.bronze, args.silver, args.gold, args.database, args.table)
        return f"serving table {args.database}.{args.table}: {served.count()} rows"
    if args.command == "backfill":
        empty = extraction.bronze_backfill(read_result_pages(spark, args.pages), args.first, args.last,
                                           args.bronze)
        return "run dates without cards: " + (", ".join(d.isoformat() for d in empty) or "none")
    if args.command == "late":
        added = imports.late_pages_refresh(read_result_pages(spark, args.pages), args.bronze, args.silver)
        return f"silver rows added: {added.count()}"
    if args.command == "silver":
        rows = medallion.bronze_to_silver(bronze_store.bronze_scan(spark, args.bronze), args.silver)
        return f"silver rows written: {rows}"
    if args.command == "gold":
        rows = medallion.silver_to_gold(spark, args.silver, read_gazetteer(spark, args.gazetteer), args.gold)
        return f"gold rows written: {rows}"
    if args.command == "publish":
        served = medallion.gold_to_serving(spark, args.gold, args.database, args.table)
        return f"serving table {args.database}.{args.table}: {served.count()} rows"
    module, inputs = REPORTS[args.name]
    missing = [f"--{name}" for name in inputs if not getattr(args, name)]
    if missing:
        raise SystemExit(f"{args.name} needs {' and '.join(missing)}")
    readers = {"gold": layers.gold_scan, "bronze": bronze_store.bronze_scan, "gazetteer": read_gazetteer, "links": read_listing_links}
    report = getattr(importlib.import_module(f"rentlake.plans.{module}"), args.name)
    result = report(*[readers[name](spark, getattr(args, name)) for name in inputs])
    rows = layers.layer_overwrite(result, args.out)
    return f"{args.name}: {rows} rows written to {args.out}"


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = with_recommended_conf(SparkSession.builder.appName(f"rentlake-{args.command}")).getOrCreate()
    print(run(args, spark))
    return 0


if __name__ == "__main__":
    sys.exit(main())
