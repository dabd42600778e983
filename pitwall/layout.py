"""The three storage layers (raw, processed, presentation) under one root.

Each layer is a catalog database whose location is a folder under the root,
so tables written by name land in predictable places and can be registered
again from storage by a later application.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("raw", "processed", "presentation")


@dataclass(frozen=True)
class Lakehouse:
    """Locations and database names of one lakehouse.

    ``prefix`` lets several lakehouses share one catalog (for example, one
    per test run) without their databases colliding.
    """

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def processed(self, name: str) -> str:
        return self.table("processed", name)

    def presentation(self, name: str) -> str:
        return self.table("presentation", name)

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"

    @property
    def landing(self) -> str:
        """Where feeds are delivered: ``<landing>/<feed>/file_date=<D>/``."""
        return f"{self.root.rstrip('/')}/landing"

    @property
    def state(self) -> str:
        """Durable job state: load logs, stream progress."""
        return f"{self.root.rstrip('/')}/_state"

    def create(self, spark: SparkSession, layers=("processed", "presentation")) -> None:
        """Create the layer databases at their locations if absent."""
        for layer in layers:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                      f"LOCATION '{self.location(layer)}'")

    def reset(self, spark: SparkSession, layers=("processed", "presentation")) -> None:
        """Empty layers before a fresh reload.

        Every table and view of each layer is dropped, and the layer database
        stays, or is created, at its location. A managed table takes its data with
        it. A table that an earlier application stored is emptied first, as dropping
        it leaves its files. External tables that lie elsewhere keep their rows. The
        layer folder itself is never deleted.
        """
        self.create(spark, layers)
        for layer in layers:
            for name in self.tables(spark, layer):
                table = self.table(layer, name)
                kind = spark.catalog.getTable(table).tableType
                if kind == "EXTERNAL" and name in self.stored_tables(spark, layer):
                    nothing = spark.createDataFrame([], spark.table(table).schema)
                    nothing.write.insertInto(table, overwrite=True)
                spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {table}")

    def stored_tables(self, spark: SparkSession, layer: str) -> list[str]:
        """Names of the tables whose files lie under a layer's location."""
        jvm = spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.location(layer))
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        visible = lambda path: [s for s in fs.listStatus(path) if not s.getPath().getName().startswith(("_", "."))]
        return sorted(s.getPath().getName() for s in visible(base) if s.isDirectory() and visible(s.getPath()))

    def register_stored(self, spark: SparkSession, layers=("processed", "presentation")) -> None:
        """Make tables that an earlier application stored known to this one's catalog,
        with their schema and partitions. Tables it knows already stay as they are."""
        self.create(spark, layers)
        for layer in layers:
            for name in self.stored_tables(spark, layer):
                table = self.table(layer, name)
                if spark.catalog.tableExists(table):
                    continue
                spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{self.location(layer)}/{name}'")
                if any(c.isPartition for c in spark.catalog.listColumns(table)):
                    spark.catalog.recoverPartitions(table)

    def tables(self, spark: SparkSession, layer: str) -> list[str]:
        return sorted(t.name for t in spark.catalog.listTables(self.database(layer))
                      if not t.isTemporary)
