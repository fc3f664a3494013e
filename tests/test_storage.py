"""Tests for schema enforcement, staging, publishing, CSV round trips and table storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loamflow.schemas import SchemaError, enforce_schema, to_ddl
from loamflow.sources.csv_tables import hand_over, read_daily_table, write_table_csv
from loamflow.sources.folders import CHECKPOINT_DIR, get_shared_dir, stage
from loamflow.sources.store import AppendTable, MonthPartitionedTable, UpsertTable
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    configured,
    read_csv_rows,
    day,
    stopped_at_commit,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(KEY_VALUE_SCHEMA))


def inject_failure(df):
    return df.withColumn("value", F.raise_error("stopped").cast("int"))


def test_enforce_schema_widens_numeric_types_and_reports_all_errors(pairs):
    assert enforce_schema(
        pairs(), {"value": "double", "extra": "int"}, "pairs", ["extra"]
    ).dtypes == [("value", "double")]
    with pytest.raises(
        SchemaError,
        match="pairs: column key is string, not int; required column extra is absent",
    ):
        enforce_schema(pairs(), {"key": "int", "extra": "int"}, "pairs")


def test_enforce_schema_converts_timestamp_to_ntz_in_utc(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-04-06 02:30:00.5+11:00' AS ts")
    assert_rows(
        enforce_schema(df, {"ts": "timestamp_ntz"}, "instants"),
        [(at("04-05 15:30:00.5"),)],
    )


def test_stage_writes_to_configured_shared_dir(spark, pairs):
    assert all(
        get_shared_dir(spark) in path for path in stage(pairs(("a", 1))).inputFiles()
    )
    assert get_shared_dir(spark) == spark.conf.get(CHECKPOINT_DIR)


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)


def test_csv_write_preserves_previous_table_on_failure_and_archives_it_on_success(
    pairs, tmp_path
):
    path = tmp_path / "report"
    write_table_csv(pairs(("first", 1)), str(path))
    with pytest.raises(PySparkException, match="stopped"):
        write_table_csv(inject_failure(pairs(("second", 2))), str(path))
    assert read_csv_rows(path) == [{"key": "first", "value": "1"}]
    write_table_csv(pairs(("third", None)), str(path))
    assert read_csv_rows(path) == [{"key": "third", "value": "NA"}]
    assert [
        read_csv_rows(archived) for archived in (tmp_path / "_superseded").iterdir()
    ] == [[{"key": "first", "value": "1"}]]


@pytest.mark.parametrize(
    "broken_names",
    [[], ["a\nb", "a\r\nb", "a\rb"]],
    ids=["one line each", "line breaks"],
)
def test_daily_table_csv_round_trip_is_lossless(spark, tmp_path, broken_names):
    schema = {
        "sensor": "string",
        "date": "date",
        "ts": "timestamp_ntz",
        "lux": "double",
        "filled": "boolean",
    }
    names = ["NA", "", " ", " a ", "a,b", '"', '""', 'a"b', "é°日", "#x", "\\", '\\"']
    names += [*broken_names, "\ta", "\0"]
    values = [None, 0.0, 1e-300, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [
        (
            name,
            day("10-05"),
            at("10-05 02:30:00.000001"),
            values[i % 5],
            [True, False, None][i % 3],
        )
        for i, name in enumerate(names)
    ]
    df = spark.createDataFrame(rows, to_ddl(schema))
    assert_same_rows(hand_over(df, str(tmp_path / "table"), schema), df, tolerance=0)
    assert_same_rows(
        read_daily_table(spark, str(tmp_path / "table"), schema), df, tolerance=0
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_large_daily_csv_is_split_into_multiple_partitions(spark, tmp_path, line_end):
    lines = [
        "key,value",
        *[f'"plot {number}, east",{number}' for number in range(1000, 3000)],
        "",
    ]
    (tmp_path / "table.csv").write_bytes(line_end.join(lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = read_daily_table(spark, str(tmp_path / "table.csv"), KEY_VALUE_SCHEMA)
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert_rows(
            df, [(f"plot {number}, east", number) for number in range(1000, 3000)]
        )


def test_read_daily_table_rejects_mismatched_header(spark, pairs, tmp_path):
    write_table_csv(pairs(("a", 1)), str(tmp_path / "table"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_daily_table(
            spark, str(tmp_path / "table"), {"key": "string", "lux": "int"}
        ).collect()


def test_batch_writes_are_atomic_and_idempotent(spark, pairs, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException, match="stopped"):
        table.write(0, inject_failure(pairs(("a", 1))))
    assert (table.batch_ids(), table.read().collect()) == ([], [])
    for batch_id in (0, 0, 2, 0):
        table.write(batch_id, pairs(("a", batch_id)))
    assert_rows(table.read(), [("a", 0), ("a", 2)])
    with pytest.raises(ValueError, match="must ascend"):
        table.write(1, pairs())


@pytest.mark.parametrize("by_month", [False, True])
def test_append_table_compacts_batches_in_tiers(spark, tmp_path, by_month):
    schema = {"date": "date", "value": "int"}
    table = AppendTable(spark, str(tmp_path), schema, by_month, merge_every=2)
    rows = [(day(f"0{3 + number // 3}-0{1 + number}"), number) for number in range(7)]
    for date, number in rows:
        table.write(
            10 * number,
            spark.range(1).select(
                F.lit(date).alias("date"), F.lit(number).alias("value")
            ),
        )
    assert_rows(table.read(), rows)
    assert_rows(table.read(before=30), rows[:3])
    assert_rows(table.read_batches([10]), rows[1:2])
    assert_rows(table.read_dates([day("03-03"), day("04-05")]), [rows[2], rows[4]])
    scanned_dirs = {
        path.partition(f"{tmp_path}/")[2].split("/")[0].rpartition("_")[0]
        for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"merged_0_30", "merged_40_50", "batch_60"}


def test_interrupted_compaction_preserves_data_and_completes_on_retry(
    spark, pairs, tmp_path
):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_every=2)
    table.write(0, pairs(("a", 0)))
    with stopped_at_commit("/merged_"):
        table.write(1, pairs(("a", 1)))
    assert_rows(table.read(), [("a", 0), ("a", 1)])
    table.write(1, pairs(("a", 1)))
    assert_rows(table.read(), [("a", 0), ("a", 1)])
    assert len(table.read().inputFiles()) == 1


@pytest.mark.parametrize("snapshot_every", [2, 24])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, pairs, tmp_path, snapshot_every
):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every)
    table.write(0, pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.write(1, pairs(("a", 5)), withdraw=pairs(("a", 0), ("b", 0)))
    table.write(2, pairs(("d", 6)))
    table.write(3, pairs(("c", 7)))
    assert_rows(table.read(), [("a", 5), ("c", 7), ("d", 6)])
    assert_rows(table.read(before=2), [("a", 5), ("c", 4)])
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(scanned_dirs) == min(snapshot_every, 4)


def test_upsert_table_compacts_only_frequently_updated_months(spark, tmp_path):
    schema = {"date": "date", "value": "int"}
    table = UpsertTable(spark, str(tmp_path), schema, ["date"], snapshot_every=2)
    for batch_id, dates in enumerate(
        [["03-01", "04-01"], ["04-02"], ["04-01"], ["03-02"]]
    ):
        table.write(
            batch_id,
            spark.createDataFrame(
                [(day(date_str), batch_id) for date_str in dates], to_ddl(schema)
            ),
        )
    assert_rows(
        table.read(),
        [(day("03-01"), 0), (day("03-02"), 3), (day("04-01"), 2), (day("04-02"), 1)],
    )
    assert_rows(
        table.read_dates([day("04-01"), day("05-01")], before=2), [(day("04-01"), 0)]
    )
    assert [path.name for path in tmp_path.glob("snapshot_*/month=*")] == [
        "month=2025-04-01"
    ]


def test_month_partitioned_table_overwrites_only_written_partitions(spark, tmp_path):
    table = MonthPartitionedTable(spark, str(tmp_path), {"ts": "timestamp_ntz"})
    for batch_id, timestamps in enumerate([["03-01", "04-01", "04-02"], ["04-30"]]):
        table.write(
            batch_id,
            spark.createDataFrame([(at(ts),) for ts in timestamps], "ts timestamp_ntz"),
        )
    assert_rows(table.read(), [(at("03-01"),), (at("04-30"),)])
    assert_rows(table.read(months=[day("03-01")]), [(at("03-01"),)])
