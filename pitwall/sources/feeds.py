"""Feed descriptions: how each racing feed is delivered and what it becomes.

A feed is described as data (file format, reader options, declared schema,
column mapping, merge keys, partition column), so one ingest job serves all
eight feeds instead of one hand-written notebook per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, id_block, race_start

# Race-keyed tables are partitioned by race in blocks of consecutive race ids:
# a folder per single race would mean tens of thousands of tiny files, while a
# block is still decided by the key, so an upsert rewrites only the blocks of
# the races a delivery touches.
RACE_BLOCK_SIZE = 1000
RACE_BLOCK = "race_block"


def with_race_block(df: DataFrame, size: int = RACE_BLOCK_SIZE) -> DataFrame:
    """Add the partition column of race-keyed tables, derived from ``race_id``."""
    return df.withColumn(RACE_BLOCK, id_block("race_id", size))


def parts_by_race_block(delivered: DataFrame, parts: int) -> list[DataFrame]:
    """Delivered rows in ``parts`` of about the same size, each with whole race blocks."""
    if parts == 1:
        return [delivered]
    part = F.pmod(F.coalesce(id_block("raceId", RACE_BLOCK_SIZE), F.lit(0)), F.lit(parts))
    return [delivered.filter(part == i) for i in range(parts)]


@dataclass(frozen=True)
class Feed:
    """One delivered feed and its processed table."""

    name: str                    # processed table name
    fmt: str                     # "csv" or "json"
    schema: str                  # declared schema of the delivered records (DDL)
    columns: tuple               # (target name, source column name or Column builder)
    options: dict = field(default_factory=dict)
    file_pattern: str | None = None   # glob of the delivered files, plain or compressed, inside a delivery folder
    keys: tuple = ()             # upsert keys of the incremental table
    partition_by: str | None = None   # partition column of the incremental table
    dimension: bool = False      # replaced whole by every delivery
    conflicts: str = "keep_first"     # "keep_first" or "reject" repeated keys in a delivery
    first_load_parts: int = 1    # parts in which a new table is loaded, so that one part's shuffle is on disk at once

    def select_list(self) -> list[Column]:
        out = []
        for target, source in self.columns:
            expr = F.col(source) if isinstance(source, str) else source()
            out.append(expr.alias(target))
        return out

    @property
    def target_columns(self) -> list[str]:
        return [t for t, _ in self.columns]


# Declared feed schemas, in delivered column order (CSV binds by position).
CIRCUITS_SCHEMA = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
                   "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES_SCHEMA = ("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
                "date DATE, time STRING, url STRING")
CONSTRUCTORS_SCHEMA = ("constructorId BIGINT, constructorRef STRING, name STRING, "
                       "nationality STRING, url STRING")
DRIVERS_SCHEMA = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
                  "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
                  "nationality STRING, url STRING")
RESULTS_SCHEMA = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
                  "number INT, grid INT, position INT, positionText STRING, positionOrder INT, "
                  "points FLOAT, laps INT, time STRING, milliseconds INT, fastestLap INT, "
                  "rank INT, fastestLapTime STRING, fastestLapSpeed STRING, statusId INT")
PIT_STOPS_SCHEMA = ("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
                    "duration STRING, milliseconds INT")
LAP_TIMES_SCHEMA = ("raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
                    "milliseconds INT")
QUALIFYING_SCHEMA = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
                     "number INT, position INT, q1 STRING, q2 STRING, q3 STRING")

# CSV deliveries quote with '"' and escape a quote by doubling it (RFC 4180),
# so a backslash (as in the text \N) is an ordinary character.
CSV = {"escape": '"'}
# An unquoted empty field is a null and a quoted empty field ("") is empty
# text. Spark's reader would turn both into null, so a quoted empty field is
# first read as this marker and then turned back into empty text.
EMPTY_MARKER = "\u0000"
# JSON that fails to parse must stop the load: it would silently turn into rows
# of nulls otherwise.
JSON_LINES = {"mode": "FAILFAST"}
MULTI_LINE_JSON = {"multiLine": "true", **JSON_LINES}

CIRCUITS = Feed(
    name="circuits", fmt="csv", schema=CIRCUITS_SCHEMA, options={"header": "true", **CSV},
    file_pattern="circuits*.csv{,.gz}",
    columns=(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
             ("location", "location"), ("country", "country"), ("latitude", "lat"),
             ("longitude", "lng"), ("altitude", "alt")),
    keys=("circuit_id",), dimension=True)

RACES = Feed(
    name="races", fmt="csv", schema=RACES_SCHEMA, options={"header": "true", **CSV},
    file_pattern="races*.csv{,.gz}",
    columns=(("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
             ("circuit_id", "circuitId"), ("name", "name"),
             ("race_timestamp", lambda: race_start("date", "time"))),
    keys=("race_id",), partition_by="race_year", dimension=True)

CONSTRUCTORS = Feed(
    name="constructors", fmt="json", schema=CONSTRUCTORS_SCHEMA, options=JSON_LINES,
    file_pattern="constructors*.json{,.gz}",
    columns=(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
             ("name", "name"), ("nationality", "nationality")),
    keys=("constructor_id",), dimension=True)

DRIVERS = Feed(
    name="drivers", fmt="json", schema=DRIVERS_SCHEMA, options=JSON_LINES, file_pattern="drivers*.json{,.gz}",
    columns=(("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
             ("code", "code"), ("name", lambda: full_name("name.forename", "name.surname")),
             ("dob", "dob"), ("nationality", "nationality")),
    keys=("driver_id",), dimension=True)

RESULTS = Feed(
    name="results", fmt="json", schema=RESULTS_SCHEMA, options=JSON_LINES, file_pattern="results*.json{,.gz}",
    columns=(("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
             ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
             ("position", "position"), ("position_text", "positionText"),
             ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
             ("time", "time"), ("milliseconds", "milliseconds"),
             ("fastest_lap", "fastestLap"), ("rank", "rank"),
             ("fastest_lap_time", "fastestLapTime"), ("fastest_lap_speed", "fastestLapSpeed")),
    keys=("race_id", "driver_id"), partition_by=RACE_BLOCK)

PIT_STOPS = Feed(
    name="pit_stops", fmt="json", schema=PIT_STOPS_SCHEMA, options=MULTI_LINE_JSON,
    file_pattern="pit_stops*.json{,.gz}",
    columns=(("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"),
             ("lap", "lap"), ("time", "time"), ("duration", "duration"),
             ("milliseconds", "milliseconds")),
    keys=("race_id", "driver_id", "stop"), partition_by=RACE_BLOCK, conflicts="reject")

LAP_TIMES = Feed(
    name="lap_times", fmt="csv", schema=LAP_TIMES_SCHEMA, options={"header": "false", **CSV},
    file_pattern="lap_times_split*.csv{,.gz}",
    columns=(("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
             ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
    keys=("race_id", "driver_id", "lap"), partition_by=RACE_BLOCK, conflicts="reject", first_load_parts=4)

QUALIFYING = Feed(
    name="qualifying", fmt="json", schema=QUALIFYING_SCHEMA, options=MULTI_LINE_JSON,
    file_pattern="qualifying*.json{,.gz}",
    columns=(("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
             ("constructor_id", "constructorId"), ("number", "number"),
             ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    keys=("qualify_id", "race_id"), partition_by=RACE_BLOCK, conflicts="reject")

FEEDS: dict[str, Feed] = {f.name: f for f in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}

# Feeds in load order: dimensions first, then facts.
LOAD_ORDER = ("circuits", "races", "constructors", "drivers",
              "results", "pit_stops", "lap_times", "qualifying")

DATED_FEEDS = ("races", "results", "pit_stops", "lap_times", "qualifying")

DRIVER_UPDATES_SCHEMA = "driverId BIGINT, dob STRING, forename STRING, surname STRING"


def read_delivered(spark: SparkSession, path: str, feed: Feed,
                   pattern: str | None = None) -> DataFrame:
    """Read delivered feed files with the feed's declared schema (never inferred).

    ``path`` is a file, a folder or a glob; ``pattern`` optionally narrows a
    folder to the files whose names match it.
    """
    reader = spark.read.schema(feed.schema).options(**feed.options)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if feed.fmt == "csv":
        return keep_empty_text(reader.option("emptyValue", EMPTY_MARKER).csv(path))
    if feed.fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown feed format {feed.fmt!r}")


def keep_empty_text(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker of a CSV read back into empty text."""
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields])


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV as landed: every column text, named as its header."""
    return keep_empty_text(spark.read.option("header", "true").option("inferSchema", "false")
                           .options(**CSV).option("emptyValue", EMPTY_MARKER).csv(path))


def delivered_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed delivered as a Parquet table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV and let Spark infer the types: an extra pass over the data, for
    inspecting a new feed. A clean HH:mm:ss column comes back as a timestamp on
    today's date, so loads declare their schema instead."""
    return keep_empty_text(spark.read.option("header", str(header).lower())
                           .option("inferSchema", "true").options(**CSV)
                           .option("emptyValue", EMPTY_MARKER).csv(path))


def read_json_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read JSON with an inferred (possibly nested) schema; dates stay text."""
    return spark.read.option("multiLine", str(multi_line).lower()).json(path)
