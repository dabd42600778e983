"""Batch analytics for motor-racing feeds on Apache Spark.

The package takes eight racing feeds (circuits, races, constructors, drivers,
results, pit stops, lap times, qualifying) from delivered files to typed
tables, keeps them current through full loads, partition overwrites and keyed
upserts, and builds the results mart, season standings and long-run dominance
reports with the DataFrame API.

Layout:

* ``sources``   feed descriptions, readers for CSV/JSON/Parquet deliveries,
                raw external tables
* ``functions`` column expressions shared by the jobs (names, timestamps,
                scores, digests)
* ``operators`` table-level building blocks: shaping, deduplication, keyed
                upserts, row-level changes, version history, ranking, sinks
* ``plans``     the jobs themselves: ingest, marts, reports, refresh runs
* ``streaming`` Structured Streaming variants of the incremental jobs
"""

__all__ = ["session", "layout"]
