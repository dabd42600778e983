"""Command line: run the refresh jobs against a lakehouse and a landing zone.

    python -m pitwall full-refresh   --lake ROOT --landing FULL_FEEDS --deliveries DATED
    python -m pitwall delivery       --lake ROOT --deliveries DATED --date 2024-03-04
    python -m pitwall catch-up       --lake ROOT --deliveries DATED

``ROOT`` is the lakehouse root, ``FULL_FEEDS`` holds one undated folder per
feed, ``DATED`` holds ``<feed>/file_date=<D>/`` delivery folders. Each command
prints the row counts (or the load log) it leaves behind. If any delivery stored so far
was refused, it is listed and the exit code is 1.
"""

from __future__ import annotations

import argparse
import sys

from pitwall.layout import Lakehouse
from pitwall.plans import full_load, refresh
from pitwall.plans.context import DEFAULT_SOURCE, Run
from pitwall.session import build_session
from pitwall.sources.deliveries import LandedFeeds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=("full-refresh", "delivery", "catch-up"))
    parser.add_argument("--lake", required=True, help="lakehouse root folder")
    parser.add_argument("--deliveries", required=True,
                        help="folder of dated deliveries (<feed>/file_date=<D>/)")
    parser.add_argument("--landing", help="folder of undated full feeds (full-refresh)")
    parser.add_argument("--date", help="delivery date yyyy-MM-dd (delivery)")
    parser.add_argument("--prefix", default="", help="prefix of the layer database names")
    parser.add_argument("--source", default=DEFAULT_SOURCE, help="data_source label")
    args = parser.parse_args(argv)

    spark = build_session()
    run = Run.start(spark, Lakehouse(args.lake, args.prefix), data_source=args.source)
    source = LandedFeeds(spark, args.deliveries)
    if args.command == "full-refresh":
        if not args.landing:
            parser.error("full-refresh needs --landing")
        result = full_load.full_refresh(run, lambda name: f"{args.landing}/{name}", source,
                                        source.dates()[-1])
    elif args.command == "delivery":
        if not args.date:
            parser.error("delivery needs --date")
        result = refresh.incremental_refresh(run, source, args.date)
    else:
        result = refresh.catch_up(run, source)
    result.show(200, truncate=False)
    refused = refresh.refusals(run)
    if args.command != "full-refresh" and not refused.isEmpty():
        print("Refused deliveries (one key with differing rows; details in refused_deliveries):")
        refused.show(200, truncate=False)
        sys.exit(1)


if __name__ == "__main__":
    main()
