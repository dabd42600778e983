"""One job run: its lakehouse, load time and source label."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from pitwall.layout import Lakehouse
from pitwall.operators.shaping import load_time_now
from pitwall.session import apply_defaults, new_run_id, storage_root

DEFAULT_SOURCE = "racing-feed"


@dataclass
class Run:
    """Everything one run of a job shares: where tables live and when it loaded."""

    spark: SparkSession
    lake: Lakehouse
    load_time: datetime
    data_source: str = DEFAULT_SOURCE
    opened: bool = False

    @classmethod
    def start(cls, spark: SparkSession, lake: Lakehouse | None = None,
              data_source: str = DEFAULT_SOURCE) -> Run:
        """Start a run; without a lakehouse, a fresh one under the shared storage root.

        Databases are created on first write (``layers``), so read-only reports
        leave nothing behind.
        """
        apply_defaults(spark)
        if lake is None:
            run_id = new_run_id()
            lake = Lakehouse(root=f"{storage_root(spark)}/pitwall/{run_id}",
                             prefix=f"pw{run_id}_")
        return cls(spark=spark, lake=lake, load_time=load_time_now(), data_source=data_source)

    def layers(self) -> Lakehouse:
        """The lakehouse, with its layer databases created if absent and the tables of
        earlier applications registered, so that loads go on from what they stored."""
        if not self.opened:
            self.lake.register_stored(self.spark)
            self.opened = True
        return self.lake

    def next_load(self) -> Run:
        """The same lakehouse with a new load time (the next scheduled run)."""
        return Run(self.spark, self.lake, load_time_now(), self.data_source, self.opened)
