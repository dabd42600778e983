"""Daily driver-record deliveries merged into a versioned driver table.

Each day's records are reduced to one per driver id, merged into the table
(matched rows take the day's values and an update time, new rows a creation
time), and every merge is a new version of the table, readable later by
number or by time, restorable, and purgeable after a retention period.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import date_text, digest
from pitwall.operators.changes import merge_counts, merge_with_audit
from pitwall.operators.dedupe import keep_one_per_key
from pitwall.operators.history import VersionedTable
from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed
from pitwall.sources.feeds import delivered_table

# The merged driver table, declared before the first merge.
DRIVER_TABLE_SCHEMA = ("driverId bigint, dob timestamp, forename string, surname string, "
                       "createdDate timestamp, updatedDate timestamp")
UPDATED_COLUMNS = ("dob", "forename", "surname")


def day_records(updates: DataFrame, file_date: str) -> DataFrame:
    """One day's records: per driver id the smallest surname (nulls last); rows
    without an id are kept as they are. ``dob`` text becomes a timestamp at
    midnight UTC, null when empty or invalid."""
    day = updates.filter(F.col("file_date") == F.lit(file_date))
    reduced = keep_one_per_key(day, ["driverId"],
                               [F.col("surname").asc_nulls_last(),
                                F.col("forename").asc_nulls_last(),
                                F.col("dob").asc_nulls_last()])
    return reduced.select(
        "driverId",
        F.try_to_timestamp(F.col("dob"), F.lit("yyyy-MM-dd")).alias("dob"),
        "forename", "surname")


def merge_day(table: VersionedTable, records: DataFrame, run_time: datetime) -> int:
    """Merge one day into the table as a new version; returns the version."""
    current = table.current()
    counts = merge_counts(current, records, "driverId").first()
    merged = merge_with_audit(current, records, "driverId", UPDATED_COLUMNS, run_time)
    return table.commit(merged, "MERGE", run_time, inserted=counts.rows_inserted,
                        updated=counts.rows_updated, deleted=0)


def merge_deliveries(spark: SparkSession, updates: DataFrame, root: str) -> VersionedTable:
    """Create the typed table (version 0) and merge each delivery day in date order."""
    table = VersionedTable(spark, root, DRIVER_TABLE_SCHEMA)
    table.create(datetime.now(timezone.utc))
    days = sorted(r[0] for r in updates.select("file_date").distinct().collect()
                  if r[0] is not None)
    for day in days:
        merge_day(table, day_records(updates, day), datetime.now(timezone.utc))
    return table


def merged_driver_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The driver table after merging every delivered day, in a fresh location."""
    run = Run.start(spark)
    updates = delivered_table(spark, tables_dir, "driver_updates")
    return merge_deliveries(spark, updates, f"{run.lake.root}/versioned/drivers")


def merge_driver_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged driver table after the last day."""
    return merged_driver_table(spark, tables_dir).current()


def driver_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row state of the merged table with the versions it was current in."""
    return merged_driver_table(spark, tables_dir).history()


def driver_merge_as_of_version(spark: SparkSession, tables_dir: str,
                               version: int | None = None) -> DataFrame:
    """The table as it was at ``version`` (default: the one before the latest)."""
    table = merged_driver_table(spark, tables_dir)
    if version is None:
        version = max(table.latest_version() - 1, 0)
    return table.as_of_version(version)


def driver_merge_as_of_timestamp(spark: SparkSession, tables_dir: str,
                                 moment: datetime | None = None) -> DataFrame:
    """The table as of a moment (default: the commit time of the version before the latest)."""
    table = merged_driver_table(spark, tables_dir)
    if moment is None:
        log = table.summary().collect()
        moment = log[max(len(log) - 2, 0)].changed_at
    return table.as_of_timestamp(moment)


def driver_merge_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions with commit time, operation and row counts."""
    return merged_driver_table(spark, tables_dir).summary()


def driver_merge_restore(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Restore ``version`` as a new version and return the current table."""
    table = merged_driver_table(spark, tables_dir)
    table.restore(version, datetime.now(timezone.utc))
    return table.current()


def driver_merge_purge(spark: SparkSession, tables_dir: str, retention_hours: float = 168,
                       allow_short_retention: bool = False) -> DataFrame:
    """Purge superseded data older than the retention; which versions stay readable."""
    table = merged_driver_table(spark, tables_dir)
    return table.purge(retention_hours, allow_short_retention=allow_short_retention)


def mask_identity(drivers: DataFrame, fields=("driver_name", "dob"),
                  algorithm: str = "md5") -> DataFrame:
    """Replace personal fields of processed drivers by hex digests of their text.

    Naming a field that does not exist changes nothing; null stays null.
    """
    shared = drivers.select("driver_id", "driver_ref", F.col("name").alias("driver_name"),
                            date_text("dob").alias("dob"), "nationality")
    masked = {f: digest(f, algorithm) for f in fields if f in shared.columns}
    return shared.withColumns(masked) if masked else shared


MASK_DRIVER_IDENTITY_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref,
       md5(name.forename || ' ' || name.surname) AS driver_name,
       md5(strftime(dob, '%Y-%m-%d')) AS dob, nationality
FROM drivers
"""


def mask_driver_identity(spark: SparkSession, tables_dir: str, fields=("driver_name", "dob"),
                         algorithm: str = "md5") -> DataFrame:
    """The drivers table with names and birth dates replaced by digests."""
    run = Run.start(spark)
    drivers = full_processed(spark, tables_dir, "drivers", run.data_source, run.load_time)
    return mask_identity(drivers, fields, algorithm)

