from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import assert_same_rows, rows_of_spark

from pitwall.operators.history import VersionNotReadable
from pitwall.plans import driver_changes as dc
from pitwall.sources.feeds import delivered_table

CORE = ["driverId", "dob", "forename", "surname"]


def brute_force_merge(updates: pd.DataFrame) -> list[pd.DataFrame]:
    """Replay the merges row by row in plain pandas; one state per day."""
    table = []  # dicts with driverId, dob, forename, surname, created (day), updated (day)
    states = [pd.DataFrame(columns=CORE + ["created", "updated"])]
    for day in sorted(updates.file_date.unique()):
        rows = updates[updates.file_date == day]
        keyed = rows[rows.driverId.notna()].sort_values(
            ["surname", "forename", "dob"], na_position="last")
        keyed = keyed.drop_duplicates("driverId", keep="first")
        src = pd.concat([keyed, rows[rows.driverId.isna()]])
        for _, r in src.iterrows():
            dob = pd.to_datetime(r.dob, format="%Y-%m-%d", errors="coerce")
            dob = None if pd.isna(dob) else dob.to_pydatetime()
            match = [t for t in table
                     if pd.notna(r.driverId) and t["driverId"] == r.driverId]
            if match:
                for t in match:
                    t.update(dob=dob, forename=r.forename, surname=r.surname, updated=day)
            else:
                table.append(dict(driverId=r.driverId, dob=dob, forename=r.forename,
                                  surname=r.surname, created=day, updated=None))
        states.append(pd.DataFrame([dict(t) for t in table]))
    return states


def _core_rows(df):
    return rows_of_spark(df.select(*CORE))


def _pandas_core_rows(pdf):
    out = []
    for _, r in pdf.iterrows():
        out.append(tuple(None if (v is None or (not isinstance(v, str) and pd.isna(v))) else
                         (int(v) if k == "driverId" else v) for k, v in zip(CORE, r[CORE])))
    from conftest import _key, _norm
    return sorted((tuple(_norm(v) for v in t) for t in out), key=_key)


@pytest.fixture(scope="module")
def merged(spark, medium_dir):
    return dc.merged_driver_table(spark, medium_dir)


@pytest.fixture(scope="module")
def expected_states(spark, medium_dir):
    updates = delivered_table(spark, medium_dir, "driver_updates").toPandas()
    return brute_force_merge(updates)


def test_final_table_matches_brute_force(merged, expected_states):
    assert _core_rows(merged.current()) == _pandas_core_rows(expected_states[-1])


def test_every_version_reads_back_exactly(merged, expected_states):
    for version, state in enumerate(expected_states):
        assert _core_rows(merged.as_of_version(version)) == _pandas_core_rows(state), version


def test_update_time_is_null_exactly_for_ids_seen_once(spark, medium_dir, merged):
    updates = delivered_table(spark, medium_dir, "driver_updates")
    once = {r.driverId for r in updates.filter("driverId is not null").groupBy("driverId")
            .agg(F.count_distinct("file_date").alias("days")).filter("days = 1").collect()}
    for r in merged.current().filter("driverId is not null").collect():
        assert (r.updatedDate is None) == (r.driverId in once)
        assert r.createdDate is not None


def test_history_law(merged):
    history = merged.history().collect()
    latest = merged.latest_version()
    for v in range(latest + 1):
        rows = [r for r in history if r.valid_from <= v and (r.valid_to is None or r.valid_to > v)]
        got = sorted(tuple(str(x) for x in r[:6]) for r in rows)
        want = sorted(tuple(str(x) for x in r) for r in merged.as_of_version(v).collect())
        assert got == want


def test_summary_lists_every_version(merged, expected_states):
    rows = merged.summary().collect()
    assert [r.version for r in rows] == list(range(len(expected_states)))
    assert rows[0].operation == "CREATE"
    assert all(r.operation == "MERGE" for r in rows[1:])
    assert [r.rows_after for r in rows] == [len(s) for s in expected_states]
    times = [r.changed_at for r in rows]
    assert times == sorted(times)


def test_timestamp_reads_resolve_to_last_commit(merged):
    rows = merged.summary().collect()
    second = rows[2]
    assert merged.version_at(second.changed_at) == 2
    assert merged.version_at(second.changed_at + timedelta(microseconds=1)) in (2, 3)
    with pytest.raises(VersionNotReadable):
        merged.version_at(rows[0].changed_at - timedelta(days=1))


def test_restore_then_purge(spark, medium_dir):
    table = dc.merged_driver_table(spark, medium_dir)
    latest = table.latest_version()
    one = rows_of_spark(table.as_of_version(1))
    from datetime import datetime, timezone
    v = table.restore(1, datetime.now(timezone.utc))
    assert v == latest + 1
    assert rows_of_spark(table.current()) == one
    assert table.summary().collect()[-1].operation == "RESTORE"
    assert rows_of_spark(table.as_of_version(latest)) != one or latest == 1
    with pytest.raises(ValueError):
        table.purge(0)
    readable = {r.version: r.readable for r in table.purge(0, allow_short_retention=True).collect()}
    assert readable[v] and not any(readable[k] for k in readable if k != v)
    with pytest.raises(VersionNotReadable):
        table.as_of_version(1)
    assert rows_of_spark(table.current()) == one


def test_default_purge_keeps_recent_versions(spark, small_dir):
    readable = dc.driver_merge_purge(spark, small_dir).collect()
    assert all(r.readable for r in readable)


def test_mask_matches_sql(spark, medium_dir):
    assert_same_rows(dc.mask_driver_identity(spark, medium_dir), medium_dir,
                     dc.MASK_DRIVER_IDENTITY_SQL)


def test_mask_sha256_and_unknown_field(spark, small_dir):
    sha = dc.mask_driver_identity(spark, small_dir, algorithm="sha256").collect()
    assert all(r.driver_name is None or len(r.driver_name) == 64 for r in sha)
    plain = dc.mask_driver_identity(spark, small_dir, fields=("no_such_field",))
    assert "driver_name" in plain.columns
    assert any(r.driver_name and " " in r.driver_name for r in plain.collect())


def test_update_and_delete_are_versions(spark, small_dir):
    from datetime import datetime, timezone
    table = dc.merged_driver_table(spark, small_dir)
    before = table.current().collect()
    latest = table.latest_version()
    v_update = table.update(F.col("surname").isNotNull(), {"surname": F.upper("surname")},
                            datetime.now(timezone.utc))
    after = table.current().collect()
    assert sorted((r.driverId is None, r.surname.upper() if r.surname else None) for r in before) \
        == sorted((r.driverId is None, r.surname) for r in after)
    v_delete = table.delete(F.col("driverId").isNull(), datetime.now(timezone.utc))
    assert table.current().filter("driverId is null").count() == 0
    assert table.current().count() == sum(1 for r in before if r.driverId is not None)
    ops = [r.operation for r in table.summary().collect()]
    assert ops[-2:] == ["UPDATE", "DELETE"] and v_delete == v_update + 1 == latest + 2
    assert rows_of_spark(table.as_of_version(latest)) == rows_of_spark(
        spark.createDataFrame(before, table.current().schema))


def test_restore_by_time(spark, small_dir):
    from datetime import datetime, timezone
    table = dc.merged_driver_table(spark, small_dir)
    first_merge = table.summary().collect()[1]
    table.restore_at(first_merge.changed_at, datetime.now(timezone.utc))
    assert rows_of_spark(table.current()) == rows_of_spark(table.as_of_version(1))


def test_a_commit_that_dies_before_its_log_entry_leaves_no_trace(spark, small_dir):
    from datetime import datetime, timezone
    table = dc.merged_driver_table(spark, small_dir)
    latest = table.latest_version()
    before = rows_of_spark(table.current())
    history_before = rows_of_spark(table.history())
    real = table._append_change

    def lost(*args, **kwargs):
        raise RuntimeError("driver lost before the version was recorded")

    table._append_change = lost
    with pytest.raises(RuntimeError):
        table.delete(F.col("driverId").isNull(), datetime.now(timezone.utc))
    table._append_change = real
    assert table.latest_version() == latest
    assert rows_of_spark(table.current()) == before
    assert rows_of_spark(table.history()) == history_before
    v = table.delete(F.col("driverId").isNull(), datetime.now(timezone.utc))
    assert v == latest + 1
    history = table.history().collect()
    closed_now = [r for r in history if r.valid_to == v]
    assert len(closed_now) == sum(1 for r in before if r[0] is None)
