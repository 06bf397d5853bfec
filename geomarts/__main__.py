"""Command line: ``spark-submit -m geomarts <command> ...`` or ``python -m geomarts <command> ...``.

Commands:
  refresh EVENTS CITIES OUT [--as-of DATE]   rebuild the users, zones and friends marts under OUT
  users EVENTS CITIES OUT                     write the users mart to OUT
  zones EVENTS CITIES OUT                     write the zones mart to OUT
  friends EVENTS CITIES OUT [--as-of DATE]    write the friends mart to OUT
  ingest STAGING STORE --end-date DATE [--depth N] [--overwrite]
                                              copy the trailing days into the store
CITIES may be the ``;``-separated CSV (``.csv``) or a Parquet copy.  Set
``spark.checkpoint.dir`` to a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geomarts.operators import mobility, social, zones
from geomarts.plans import marts
from geomarts.plans.lake import Lake
from geomarts.runtime import materialize
from geomarts.sources.store import ingest_events


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="geomarts", description="Geotagged event marts on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "users", "zones", "friends"):
        s = sub.add_parser(name)
        s.add_argument("events")
        s.add_argument("cities")
        s.add_argument("out")
        if name in ("refresh", "friends"):
            s.add_argument("--as-of", default=None, help="run date (default: today)")
    s = sub.add_parser("ingest")
    s.add_argument("staging")
    s.add_argument("store")
    s.add_argument("--end-date", required=True)
    s.add_argument("--depth", type=int, default=27)
    s.add_argument("--overwrite", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"geomarts-{args.command}").getOrCreate()
    if args.command == "ingest":
        outcome = ingest_events(spark, args.staging, args.store, args.end_date, args.depth, args.overwrite)
        for name in ("copied", "skipped", "missing"):
            print(name, *outcome[name], sep="\t")
        return 0
    lake = Lake(spark, events_path=args.events, zones_path=args.cities)
    if args.command == "refresh":
        for row in marts.refresh_marts(spark, args.events, args.cities, args.out, as_of=args.as_of).collect():
            print(f"{row.mart}\t{row.rows}")
        return 0
    if args.command == "users":
        locations = materialize(mobility.user_locations(lake.flat(), lake.zones))
        mart = mobility.user_mart(mobility.city_stays(locations))
    elif args.command == "zones":
        mart = zones.zone_mart(materialize(lake.located()))
    else:
        mart = social.friend_recommendations(lake.flat(), lake.zones, as_of=args.as_of)
    marts.write_mart(mart, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
