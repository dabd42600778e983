"""Writing tables: whole replacement, partition replacement, appends, staging.

Overwriting a table while reading it fails in Spark, so every rewrite that
reads its own target is first staged as Parquet in the lakehouse's staging
folder (which also cuts the lineage) and then published from there.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for one block and restore the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def writing(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Remove a write's shuffle files once it is done. They would otherwise stay until Spark
    collects garbage, so that a run of many loads holds those of all its steps on disk."""
    return session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def _clustered(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    # Clustering on the partition columns gives each partition value its own
    # writer task: one file per folder instead of one per task and folder.
    # "rebalance" rather than a plain repartition lets adaptive execution
    # split a partition value that holds a large share of the rows into
    # several tasks and files, so a hot race block or season is not written
    # by a single task.
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


@contextlib.contextmanager
def _parallel_writers(spark: SparkSession, partition_by) -> Iterator[None]:
    # Without this, adaptive execution may merge the clustered shuffle into a
    # single task that then writes every folder one after another.
    with writing(spark):
        if not partition_by:
            yield
            return
        with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield


def overwrite_table(df: DataFrame, table: str, partition_by: Sequence[str] | str | None = None,
                    path: str | None = None, clustered: bool = False) -> None:
    """Create or replace a Parquet table whole (managed, or external with ``path``).
    ``clustered`` rows of one partition are in one task already, and are not shuffled again."""
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    path = path or _kept_location(df.sparkSession, table)
    writer = (df if clustered else _clustered(df, partition_by)).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    with _parallel_writers(df.sparkSession, partition_by):
        writer.saveAsTable(table)


def _kept_location(spark: SparkSession, table: str) -> str | None:
    """Where a table's files lie if they don't come and go with the table: those of an
    external one, or what an earlier application left at a new table's place."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            return None
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        return about["Location"]
    database, _, name = table.rpartition(".")
    location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    left = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return location if left else None


def create_table_as(df: DataFrame, table: str, staging_root: str) -> None:
    """Materialise a query as a Parquet table. A new table is made with CREATE TABLE AS
    SELECT. An earlier one of that name stays until its new contents are computed."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) or _kept_location(spark, table):
        with Staging(spark, staging_root) as staging:
            overwrite_table(staging.stage(df, "rebuilt"), table)
        return
    view = f"_ctas_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        with writing(spark):
            spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_table(df: DataFrame, table: str,
                 partition_by: Sequence[str] | str | None = None, clustered: bool = False) -> None:
    """Append rows; create the table on first use. A rerun appends again. ``clustered``
    works as for ``overwrite_table``."""
    spark = df.sparkSession
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    if not spark.catalog.tableExists(table):
        overwrite_table(df, table, partition_by, clustered=clustered)
        return
    rows = df.select(*spark.table(table).columns)
    with _parallel_writers(spark, partition_by):
        (rows if clustered else _clustered(rows, partition_by)).write.insertInto(table)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str] | str) -> None:
    """Create the table if absent, else replace only the partitions present in ``df``.

    Other partitions keep their files. Columns are put in the table's order,
    since inserts bind by position.
    """
    spark = df.sparkSession
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    if not spark.catalog.tableExists(table):
        overwrite_table(df, table, partition_by)
        return
    target_cols = spark.table(table).columns
    aligned = _clustered(df.select(*target_cols), partition_by)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), \
            _parallel_writers(spark, partition_by):
        aligned.write.insertInto(table, overwrite=True)


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Drop whole partitions (used when a delete empties them)."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({column} = {_sql_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


class Staging:
    """Parquet staging folders made, and removed again, by this process."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def stage(self, df: DataFrame, name: str = "stage") -> DataFrame:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        with writing(self.spark):
            df.write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return self.spark.read.parquet(path)

    def cleanup(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._made:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(conf).delete(path, True)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc) -> None:
        self.cleanup()


def cast_to(df: DataFrame, schema_of: DataFrame) -> DataFrame:
    """Select ``schema_of``'s columns from ``df``, cast explicitly to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema_of.schema.fields])
