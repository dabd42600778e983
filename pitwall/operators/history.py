"""A Parquet table that keeps its history: versions, time travel, restore, purge.

Every write is a version. Each row state carries the versions during which it
was current (``valid_from`` inclusive, ``valid_to`` exclusive, null while
current). Current rows live in one folder per version; rows a version
replaces are appended to a history folder and never change again, so a write
rewrites only the current state, not the whole history. A small changes log
(one row per version) records commit time, operation and row counts; reading
it brings one row per version to the driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGES_SCHEMA = ("version bigint, changed_at timestamp, operation string, "
                  "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
                  "rows_after bigint, current_path string")
PURGES_SCHEMA = "purged_at timestamp, oldest_readable bigint, history_path string"
DEFAULT_RETENTION_HOURS = 168


class VersionNotReadable(ValueError):
    """The requested version does not exist or its data has been purged."""


class VersionedTable:
    """A table with row history under ``root`` and a fixed schema (DDL)."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
        self._made: list[str] = []

    # -- metadata -----------------------------------------------------------

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.root}/changes")

    def _log(self) -> list:
        return sorted(self._changes().collect(), key=lambda r: r.version)

    def _purge_state(self):
        path = f"{self.root}/purges"
        if not self._exists(path):
            return None
        rows = self.spark.read.schema(PURGES_SCHEMA).parquet(path).collect()
        return max(rows, key=lambda r: (r.purged_at, r.oldest_readable)) if rows else None

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def exists(self) -> bool:
        return self._exists(f"{self.root}/changes")

    def latest_version(self) -> int:
        return self._log()[-1].version

    def oldest_readable(self) -> int:
        state = self._purge_state()
        return state.oldest_readable if state else 0

    def _history_path(self) -> str:
        state = self._purge_state()
        return state.history_path if state else f"{self.root}/history"

    # -- reading ------------------------------------------------------------

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _with_validity(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, F.col("valid_from").cast("long"),
                         F.col("valid_to").cast("long"))

    def _current_rows(self, entry) -> DataFrame:
        return self._with_validity(self.spark.read.parquet(entry.current_path))

    def _closed_rows(self) -> DataFrame:
        """Superseded row states of committed versions only."""
        path = self._history_path()
        if not self._exists(path):
            return self._with_validity(self._empty().withColumn("valid_from", F.lit(None))
                                       .withColumn("valid_to", F.lit(None)))
        rows = self.spark.read.option("recursiveFileLookup", "true").parquet(path)
        return self._with_validity(rows).filter(F.col("valid_to") <= F.lit(self.latest_version()))

    def history(self) -> DataFrame:
        """Every retained row state with ``valid_from`` and ``valid_to``."""
        latest = self._log()[-1]
        return self._closed_rows().unionByName(self._current_rows(latest))

    def current(self) -> DataFrame:
        return self._current_rows(self._log()[-1]).select(*self.columns)

    def as_of_version(self, version: int) -> DataFrame:
        """The rows of ``version`` exactly; raises if it is unknown or purged."""
        log = self._log()
        if version < 0 or version > log[-1].version:
            raise VersionNotReadable(f"version {version} does not exist")
        if version < self.oldest_readable():
            raise VersionNotReadable(f"version {version} has been purged")
        if version == log[-1].version:
            return self.current()
        v = F.lit(version)
        rows = self.history()
        return (rows.filter((F.col("valid_from") <= v)
                            & (F.col("valid_to").isNull() | (F.col("valid_to") > v)))
                .select(*self.columns))

    def version_at(self, moment: datetime) -> int:
        """The last version committed at or before ``moment``."""
        moment = _utc(moment)
        eligible = [r.version for r in self._log() if _utc(r.changed_at) <= moment]
        if not eligible:
            raise VersionNotReadable(f"no version committed at or before {moment}")
        return max(eligible)

    def as_of_timestamp(self, moment: datetime) -> DataFrame:
        return self.as_of_version(self.version_at(moment))

    def summary(self) -> DataFrame:
        return (self._changes().drop("current_path").orderBy("version"))

    def readable(self) -> DataFrame:
        """One row per version: whether reading it still returns its rows."""
        oldest = self.oldest_readable()
        return (self._changes().select("version")
                .withColumn("readable", F.col("version") >= F.lit(oldest))
                .orderBy("version"))

    # -- writing ------------------------------------------------------------

    def create(self, changed_at: datetime) -> int:
        """Version 0: the empty typed table."""
        if self.exists():
            raise ValueError(f"versioned table already exists at {self.root}")
        current = self._write_current(self._empty().withColumn("valid_from", F.lit(0).cast("long"))
                                      .withColumn("valid_to", F.lit(None).cast("long")), 0)
        self._append_change(0, changed_at, "CREATE", 0, 0, 0, 0, current)
        return 0

    def commit(self, new_state: DataFrame, operation: str, changed_at: datetime,
               inserted: int | None = None, updated: int | None = None,
               deleted: int | None = None) -> int:
        """Make ``new_state`` the current rows as a new version.

        Rows are compared on every column with nulls equal and in their
        multiplicity: unchanged row states keep their ``valid_from``, states
        that disappear are closed at the new version, new states open at it.
        """
        log = self._log()
        version = log[-1].version + 1
        old = self._current_rows(log[-1])
        new = new_state.select(*self.columns)
        keys = [*self.columns, "_copy"]
        w_old = Window.partitionBy(*self.columns).orderBy("valid_from")
        w_new = Window.partitionBy(*self.columns).orderBy(F.lit(1))
        old_n = old.withColumn("_copy", F.row_number().over(w_old)).withColumn("_old", F.lit(True))
        new_n = new.withColumn("_copy", F.row_number().over(w_new)).withColumn("_new", F.lit(True))
        cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
        joined = old_n.alias("o").join(new_n.alias("n"), cond, "full_outer")
        in_old = F.col("o._old").isNotNull()
        in_new = F.col("n._new").isNotNull()
        pick = [F.when(in_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c)
                for c in self.columns]
        v = F.lit(version).cast("long")
        diff = joined.select(*pick, in_old.alias("_in_old"), in_new.alias("_in_new"),
                             F.col("o.valid_from").alias("_old_from"))
        staged = f"{self.root}/_diff-{version}-{uuid.uuid4().hex[:8]}"
        diff.write.parquet(staged)
        self._made.append(staged)
        diff = self.spark.read.parquet(staged)
        closed = (diff.filter(F.col("_in_old") & ~F.col("_in_new"))
                  .select(*self.columns, F.col("_old_from").alias("valid_from"),
                          v.alias("valid_to")))
        current = (diff.filter(F.col("_in_new"))
                   .select(*self.columns,
                           F.when(F.col("_in_old"), F.col("_old_from")).otherwise(v)
                           .alias("valid_from"),
                           F.lit(None).cast("long").alias("valid_to")))
        # Rows this version supersedes go to a folder of their own, replaced
        # whole if a failed attempt at this version left one behind.
        history = self._history_path()
        if not self._exists(history):
            self._made.append(history)
        closed.write.mode("overwrite").parquet(f"{history}/v{version:09d}")
        path = self._write_current(current, version)
        counts = diff.agg(F.count_if(F.col("_in_new")).alias("after"),
                          F.count_if(F.col("_in_new") & ~F.col("_in_old")).alias("opened"),
                          F.count_if(F.col("_in_old") & ~F.col("_in_new")).alias("closed")).first()
        if operation == "UPDATE" and updated is None:
            updated = counts.opened
        # The changes log entry is the commit: until it is written, readers
        # see the previous version and ignore this version's folders.
        self._append_change(version, changed_at, operation,
                            counts.opened if inserted is None else inserted,
                            0 if updated is None else updated,
                            counts.closed if deleted is None else deleted,
                            counts.after, path)
        # Earlier versions are read from the history folder plus the latest
        # current rows, so the previous current folder is no longer needed.
        self._remove(log[-1].current_path)
        self._remove(staged)
        return version

    def update(self, predicate, assignments: dict, changed_at: datetime) -> int:
        """Assign expressions where the predicate holds (null counts as false), as a
        new UPDATE version; every assignment reads the old row."""
        hit = F.coalesce(predicate, F.lit(False))
        current = self.current()
        types = {f.name: f.dataType for f in current.schema.fields}
        changed = current.select(*[
            (F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c))
             if c in assignments else F.col(c)).alias(c) for c in self.columns])
        return self.commit(changed, "UPDATE", changed_at, inserted=0, deleted=0)

    def delete(self, predicate, changed_at: datetime) -> int:
        """Remove rows where the predicate holds (null keeps the row), as a new
        DELETE version."""
        kept = self.current().filter(~F.coalesce(predicate, F.lit(False)))
        return self.commit(kept, "DELETE", changed_at, inserted=0, updated=0)

    def restore(self, version: int, changed_at: datetime) -> int:
        """Make ``version`` current again, recorded as a new RESTORE version."""
        rows = self.as_of_version(version)
        return self.commit(rows, "RESTORE", changed_at, updated=0)

    def restore_at(self, moment: datetime, changed_at: datetime) -> int:
        """Restore the last version committed at or before ``moment``."""
        return self.restore(self.version_at(moment), changed_at)

    def purge(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
              now: datetime | None = None, allow_short_retention: bool = False) -> DataFrame:
        """Erase row states only versions older than the retention still need.

        A version stays readable if it is the latest or was superseded less
        than ``retention_hours`` ago. Current rows are never erased.
        """
        if retention_hours < DEFAULT_RETENTION_HOURS and not allow_short_retention:
            raise ValueError(f"retention below {DEFAULT_RETENTION_HOURS} hours needs "
                             "allow_short_retention=True")
        now = _utc(now or datetime.now(timezone.utc))
        horizon = now - timedelta(hours=retention_hours)
        log = self._log()
        oldest = log[-1].version
        for entry, successor in zip(log, log[1:]):
            if _utc(successor.changed_at) > horizon:
                oldest = entry.version
                break
        oldest = max(oldest, self.oldest_readable())
        kept = self._closed_rows().filter(F.col("valid_to") > F.lit(oldest))
        path = f"{self.root}/history-p{uuid.uuid4().hex[:8]}"
        kept.write.parquet(path)
        previous = self._history_path()
        self.spark.createDataFrame([(now, oldest, path)], PURGES_SCHEMA) \
            .write.mode("append").parquet(f"{self.root}/purges")
        self._made.append(path)
        self._remove(previous)
        return self.readable()

    # -- storage helpers ----------------------------------------------------

    def _write_current(self, rows: DataFrame, version: int) -> str:
        path = f"{self.root}/current-v{version}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.columns, "valid_from", "valid_to").write.parquet(path)
        self._made.append(path)
        return path

    def _append_change(self, version, changed_at, operation, inserted, updated, deleted,
                       after, current_path) -> None:
        row = (version, _utc(changed_at), operation, inserted, updated, deleted, after,
               current_path)
        self.spark.createDataFrame([row], CHANGES_SCHEMA) \
            .write.mode("append").parquet(f"{self.root}/changes")

    def _remove(self, path: str) -> None:
        """Erase a folder of this table that no version needs: delete it if this object
        wrote it, else leave it without rows."""
        if path not in self._made:
            if path.startswith(f"{self.root}/") and self._exists(path):
                self._empty().write.mode("overwrite").parquet(path)
            return
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self._made.remove(path)


def _utc(moment: datetime) -> datetime:
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)
