"""Row-level changes on Parquet tables: keyed upsert, insert-missing, update, delete.

Parquet tables cannot be changed in place, so each operator computes the new
contents of only the partitions it touches, stages them, and replaces those
partitions. A table partitioned by a column that is part of the key (results
by race, standings by season) therefore rewrites a handful of folders per
delivery, not the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import holds
from pitwall.operators.dedupe import keep_one_per_key
from pitwall.operators.tables import (
    Staging,
    append_table,
    cast_to,
    drop_partitions,
    overwrite_table,
    replace_partitions,
)


def touched_partitions(df: DataFrame, partition_by: str) -> list:
    """The partition values a set of rows falls in. Only these values come to
    the driver: at most one per partition of the table."""
    return [r[0] for r in df.select(partition_by).distinct().collect()]


def in_partitions(target: DataFrame, partition_by: str, values: list) -> DataFrame:
    """Rows of the given partitions only."""
    # A literal list on the partition column is pruned when the files are listed.
    keep = F.col(partition_by).isin(values) if values else F.lit(False)
    if None in values:
        keep = keep | F.col(partition_by).isNull()
    return target.filter(keep)


def _touched_scope(target: DataFrame, source: DataFrame, partition_by: str | None) -> DataFrame:
    """Target rows in the partitions the source touches (all rows if unpartitioned)."""
    if not partition_by:
        return target
    return in_partitions(target, partition_by, touched_partitions(source, partition_by))


def upsert(spark: SparkSession, table: str, source: DataFrame, keys: Sequence[str],
           staging_root: str, partition_by: str | None = None,
           sequence: str | None = None, tiebreak: Sequence[Column] = (),
           gone: DataFrame | None = None, clustered: bool = False) -> None:
    """Keyed upsert: create the table if absent; else matched rows take the
    source values, unmatched source rows are inserted, other rows stay.

    ``source`` must hold at most one row per key (deduplicate it first), and
    the partition column must be decided by the key (part of it, or derived
    from it), so that every match lies in a partition the source touches. With
    ``sequence`` (a delivery date), a target row newer than the source row is
    kept, so replaying an old delivery never undoes a later one. Rows of one
    delivery are decided by ``tiebreak``, then for the source, so a delivery
    gives the same table whether it is applied whole or in parts. ``gone`` holds
    keys (with their ``sequence``) whose rows are to be removed. Null keys never
    match, so such rows are always inserted. ``clustered`` works as for ``overwrite_table``.
    """
    keys = list(keys)
    if not spark.catalog.tableExists(table):
        overwrite_table(source, table, partition_by, clustered=clustered)
        return
    target = spark.table(table)
    order = [*([F.col(sequence).desc()] if sequence else []), *tiebreak,
             F.col("_from_source").desc()]
    source = source.withColumn("_gone", F.lit(False))
    if gone is not None:
        source = source.unionByName(gone.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
    with Staging(spark, staging_root) as staging:
        # The source is read once: finding its partitions and merging both use
        # the staged copy instead of parsing the delivery twice.
        src = cast_to(source, target.withColumn("_gone", F.lit(False)))
        if partition_by:
            src = staging.stage(src, "source")
        scope = _touched_scope(target, src, partition_by)
        combined = (scope.withColumn("_gone", F.lit(False)).withColumn("_from_source", F.lit(0))
                    .unionByName(src.withColumn("_from_source", F.lit(1))))
        merged = keep_one_per_key(combined, keys, order).filter(~F.col("_gone"))
        staged = staging.stage(merged.drop("_from_source", "_gone"), "upsert")
        if partition_by:
            replace_partitions(staged, table, partition_by)
            if gone is not None:
                left = set(touched_partitions(staged, partition_by))
                emptied = [v for v in touched_partitions(gone, partition_by) if v not in left]
                drop_partitions(spark, table, partition_by, emptied)
        else:
            staged.write.insertInto(table, overwrite=True)


def insert_missing(spark: SparkSession, table: str, source: DataFrame,
                   keys: Sequence[str], partition_by: str | None = None) -> None:
    """Insert only source rows whose key the table lacks; never update.

    Only the new rows are appended, so existing files are left alone and a
    second run adds nothing. With a partition column decided by the key, the
    lookup reads only the partitions the source touches.
    """
    target = spark.table(table)
    src = cast_to(source, target)
    existing = _touched_scope(target, src, partition_by).select(*keys)
    append_table(src.join(existing, list(keys), "left_anti"), table, partition_by)


def earlier_rows(table: str) -> str:
    """The table that keeps partitions of ``table`` as they were before a change."""
    return f"{table}_earlier"


def latest_version(spark: SparkSession, table: str) -> int:
    """How many changes of a table have kept the rows that they replaced."""
    if not spark.catalog.tableExists(earlier_rows(table)):
        return 0
    return spark.table(earlier_rows(table)).agg(F.max("version")).first()[0] + 1


def _keep_partitions(spark: SparkSession, table: str, partition_by: str, values: list) -> None:
    if values:
        version = F.lit(latest_version(spark, table)).cast("int")
        rows = in_partitions(spark.table(table), partition_by, values).withColumn("version", version)
        append_table(rows, earlier_rows(table), ["version", partition_by])


def read_version(spark: SparkSession, table: str, version: int, partition_by: str) -> DataFrame:
    """A table as it was after ``version`` changes that kept what they replaced.

    Only the partitions that later changes touched are read from what they kept, all others
    from the table itself. Changes made without keeping anything can't be told apart.
    """
    target = spark.table(table)
    if not 0 <= version <= latest_version(spark, table):
        raise ValueError(f"{table} has no version {version}")
    if version == latest_version(spark, table):
        return target
    kept = spark.table(earlier_rows(table)).filter(F.col("version") >= version)
    # One row per partition comes to the driver.
    first = {r[0]: r[1] for r in kept.groupBy(partition_by).agg(F.min("version")).collect()}
    rows = in_partitions(target, partition_by, [v for v in touched_partitions(target, partition_by) if v not in first])
    for number in sorted(set(first.values())):
        own = in_partitions(kept.filter(F.col("version") == number), partition_by, [v for v, n in first.items() if n == number])
        rows = rows.unionByName(own.select(*target.columns))
    return rows


def update_where(spark: SparkSession, table: str, predicate: Column,
                 assignments: Mapping[str, Column], staging_root: str,
                 partition_by: str | None = None, keep_earlier: bool = False) -> None:
    """Assign expressions where the predicate holds (null counts as false).

    All assignments read the old row. Only partitions holding a matching row
    are rewritten. With ``keep_earlier``, which needs a partition column, these are kept as
    they were, so that ``read_version`` can read the state before the change.
    """
    target = spark.table(table)
    types = {f.name: f.dataType for f in target.schema.fields}
    hit = holds(predicate)
    if partition_by:
        touched = touched_partitions(target.filter(hit), partition_by)
        scope = in_partitions(target, partition_by, touched)
    else:
        scope = target
    updated = scope.select(*[
        (F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)) if c in assignments
         else F.col(c)).alias(c)
        for c in target.columns])
    with Staging(spark, staging_root) as staging:
        staged = staging.stage(updated, "update")
        if keep_earlier:
            _keep_partitions(spark, table, partition_by, touched)
        if partition_by:
            replace_partitions(staged, table, partition_by)
        else:
            staged.write.insertInto(table, overwrite=True)


def delete_where(spark: SparkSession, table: str, predicate: Column, staging_root: str,
                 partition_by: str | None = None, keep_earlier: bool = False) -> None:
    """Remove rows where the predicate holds; a null outcome keeps the row.

    Only partitions holding a matching row are rewritten, and partitions the
    delete empties are dropped. ``keep_earlier`` works as for ``update_where``.
    """
    target = spark.table(table)
    hit = holds(predicate)
    with Staging(spark, staging_root) as staging:
        if partition_by:
            touched = touched_partitions(target.filter(hit), partition_by)
            kept = staging.stage(in_partitions(target, partition_by, touched).filter(~hit),
                                 "delete")
            if keep_earlier:
                _keep_partitions(spark, table, partition_by, touched)
            replace_partitions(kept, table, partition_by)
            remaining = set(touched_partitions(kept, partition_by))
            drop_partitions(spark, table, partition_by,
                            [v for v in touched if v not in remaining])
        else:
            kept = staging.stage(target.filter(~hit), "delete")
            kept.write.insertInto(table, overwrite=True)


def merge_with_audit(target: DataFrame, source: DataFrame, key: str,
                     update_columns: Sequence[str], run_time,
                     created_col: str = "createdDate",
                     updated_col: str = "updatedDate") -> DataFrame:
    """Merge with explicit assignments, returning the new table contents.

    Matched rows take ``update_columns`` from the source and stamp
    ``updated_col``; ``created_col`` stays. Unmatched source rows are inserted
    with ``created_col`` stamped and ``updated_col`` null. Null keys never
    match. ``source`` must hold at most one row per non-null key.
    """
    stamp = F.lit(run_time).cast("timestamp")
    # Rows without a key go round the join, where they would all meet in one task.
    unkeyed = F.col(key).isNull()
    added = source.filter(unkeyed).select(*[
        (stamp if name == created_col else F.lit(None) if name == updated_col or name not in source.columns
         else F.col(name)).cast(target.schema[name].dataType).alias(name) for name in target.columns])
    apart = target.filter(unkeyed).unionByName(added)
    target, source = target.filter(~unkeyed), source.filter(~unkeyed)
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    joined = target.withColumn("_in_target", F.lit(True)).alias("t").join(
        s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_source"), F.lit(False))
    out = []
    for name in target.columns:
        dtype = target.schema[name].dataType
        if name == key:
            expr = F.when(in_t, F.col(f"t.{name}")).otherwise(F.col(f"s.{name}").cast(dtype))
        elif name in update_columns:
            expr = F.when(in_s, F.col(f"s.{name}").cast(dtype)).otherwise(F.col(f"t.{name}"))
        elif name == created_col:
            expr = F.when(in_t, F.col(f"t.{name}")).otherwise(stamp)
        elif name == updated_col:
            expr = (F.when(in_t & in_s, stamp).when(in_t, F.col(f"t.{name}"))
                    .otherwise(F.lit(None)))
        else:
            expr = F.when(in_t, F.col(f"t.{name}")).otherwise(
                F.col(f"s.{name}").cast(dtype) if name in source.columns else F.lit(None))
        out.append(expr.cast(dtype).alias(name))
    return joined.select(*out).unionByName(apart)


def merge_counts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """How many source rows a merge would update (matched) and insert (unmatched)."""
    matched = F.col("_t").isNotNull()
    return (source.join(target.select(F.col(key), F.lit(True).alias("_t")), key, "left")
            .agg(F.count_if(matched).alias("rows_updated"),
                 F.count_if(~matched).alias("rows_inserted")))
