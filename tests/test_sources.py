"""Tables, CSV files, reports, scratch storage and upsert tables."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rostrum.session import map_concurrently
from rostrum.sources.csv_files import read_csv, write_csv
from rostrum.sources.scratch import (
    Workspace,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from rostrum.sources.tables import read_table, write_table
from rostrum.sources.upsert_table import RETAINED_VERSIONS, UpsertTable
from tests.comparison import assert_same_rows
from tests.rough_data import EDGE_CASE_NAMES

DRIVER_NAME_SCHEMA = {"driver_id": "bigint", "name": "string"}


def test_missing_parquet_column_raises(spark, tmp_path):
    write_table(spark.range(1).toDF("driver_id"), str(tmp_path), "t")
    with pytest.raises(ValueError, match="missing.*: name"):
        read_table(spark, f"{tmp_path}/t", DRIVER_NAME_SCHEMA)


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(spark.range(5), str(tmp_path), "t")
    assert write_table(spark.range(2), str(tmp_path), "t").count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        *EDGE_CASE_NAMES,
        "\r",
        "\n",
        "\r\n",
        "\n\n",
        "x\r",
        '""',
        "\ufeffmark",
        "nul\0",
        None,
    ]
    rows = [(name, i) for i, name in enumerate(names)] + [(None, None)]
    df = spark.createDataFrame(rows, "name string, driver_id bigint")
    loaded_df = read_csv(
        spark, write_csv(df, str(tmp_path), "t.csv"), DRIVER_NAME_SCHEMA
    )
    assert_same_rows(
        loaded_df, [(i, None if name in ("", "\\N") else name) for name, i in rows]
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("split", [False, True])
def test_csv_columns_are_resolved_by_name_and_parsed_leniently(
    spark, tmp_path, newline, split
):
    lines = [",name,url,driverId", '0,"a",x,1.0', "1,\\N,x,oops", "2,short"]
    (tmp_path / "t.csv").write_bytes(newline.join(lines).encode())
    loaded_df = read_csv(spark, f"{tmp_path}/t.csv", DRIVER_NAME_SCHEMA, split)
    assert_same_rows(loaded_df, [(1, "a"), (None, None), (None, "short")])


def test_split_csv_read_partitions_file_and_rejects_multiline_values(
    spark, session_conf, tmp_path
):
    session_conf({"spark.sql.files.maxPartitionBytes": "4k"})
    path = tmp_path / "results.csv"
    rows = [(n, f' "{n}", \\ ') for n in range(2000)]

    def write_rows(rows: list[tuple]) -> None:
        with path.open("w", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
                [tuple(DRIVER_NAME_SCHEMA), *rows]
            )

    write_rows(rows)
    loaded_df = read_csv(spark, str(path), DRIVER_NAME_SCHEMA, split=True)
    assert loaded_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_same_rows(loaded_df, rows)
    rows.insert(1000, (-1, "two\nlines"))
    write_rows(rows)
    assert_same_rows(read_csv(spark, str(path), DRIVER_NAME_SCHEMA), rows)
    with pytest.raises(Exception, match="line break"):
        read_csv(spark, str(path), DRIVER_NAME_SCHEMA, split=True).count()


def test_read_csv_preserves_infinities(spark, tmp_path):
    (tmp_path / "t.csv").write_text("points\nInfinity\n-inf\nNaN\n1.5\n")
    loaded_df = read_csv(spark, f"{tmp_path}/t.csv", {"points": "double"})
    assert [row.points for row in loaded_df.collect()] == [
        float("inf"),
        float("-inf"),
        None,
        1.5,
    ]


@pytest.mark.parametrize("split", [False, True])
def test_column_missing_from_any_csv_header_raises(spark, tmp_path, split):
    (tmp_path / "b.csv").write_text("driver_id,other\n1,x\n")
    with pytest.raises(ValueError, match="missing.*: name"):
        read_csv(spark, f"{tmp_path}/b.csv", DRIVER_NAME_SCHEMA, split)
    (tmp_path / "a.csv").write_text("driver_id,name\n1,x\n2,y\n")
    with pytest.raises(Exception, match="b.csv|header"):
        read_csv(spark, str(tmp_path), DRIVER_NAME_SCHEMA, split).collect()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def is_on_disk(table) -> bool:
    return Path(table.inputFiles()[0].removeprefix("file://")).exists()


def test_workspace_deletes_intermediate_tables_and_keeps_results(spark):
    with Workspace() as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(first_df.select((F.col("id") + 1).alias("id")))
        workspace.discard(first_df)
        assert not is_on_disk(first_df)
        result_df = workspace.keep(second_df)
    assert not is_on_disk(second_df)
    assert_same_rows(result_df, [(1,), (2,), (3,)])


def test_scratch_scope_deletes_its_tables_including_those_from_worker_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = map_concurrently(spark, materialize, [unscoped_df, unscoped_df])
        with scratch_scope():
            nested_df = materialize(unscoped_df)
        assert all(map(is_on_disk, scoped_dfs)) and not is_on_disk(nested_df)
    assert is_on_disk(unscoped_df) and not any(map(is_on_disk, scoped_dfs))


class TestUpsertTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: spark.createDataFrame(
            values.items(), "key string, value int"
        )

    def test_upserts_and_deletes_match_dict_across_snapshots(
        self, table, rows, tmp_path
    ):
        expected = {}
        batches = [
            {"a": 1, "b": 1},
            {"b": 2, "c": 2},
            {"a": None},
            {"d": 4},
            {"a": 5, "c": None},
        ]
        for changes in batches:
            table.commit(rows(**changes), deleted=F.isnull("value"))
            expected = {k: v for k, v in (expected | changes).items() if v is not None}
            assert dict(table.read().collect()) == expected
            expected_matches = {
                key: value for key, value in expected.items() if key in "ac"
            }
            assert dict(table.find(rows(a=0, c=0)).collect()) == expected_matches
        assert table.find(rows()).isEmpty()
        assert list(tmp_path.glob("*snapshot"))

    def test_reads_and_rewrites_only_affected_buckets_and_deletes_expired_versions(
        self, table, rows, tmp_path
    ):
        expected = {f"key{n}": 0 for n in range(50)}
        table.replace(rows(**expected))
        initial_files = set(table.read().inputFiles())
        for value in range(RETAINED_VERSIONS):
            table.commit(rows(key7=value).coalesce(1))
        assert dict(table.read().collect()) == expected | {"key7": value}
        assert len(initial_files - set(table.read().inputFiles())) == 1
        assert (
            len(
                {
                    Path(file).parent.name
                    for file in table.find(rows(key7=0)).inputFiles()
                }
            )
            == 1
        )
        assert not list(tmp_path.glob("*01-0000-changes"))

    def test_failed_write_preserves_committed_rows(self, table, rows):
        table.commit(rows(a=1))
        with pytest.raises(Exception, match="stopped"):
            table.commit(
                rows(a=2).withColumn("value", F.raise_error("stopped").cast("int"))
            )
        assert (table.last_batch(), dict(table.read().collect())) == (0, {"a": 1})
        table.commit(rows(a=3))
        assert (table.last_batch(), dict(table.read().collect())) == (1, {"a": 3})

    def test_only_latest_batch_can_be_replayed(self, table, rows):
        table.commit(rows(a=1), 0)
        table.commit(rows(b=1), 1)
        table.commit(rows(c=1), 1)
        assert dict(table.read().collect()) == {"a": 1, "c": 1}
        assert dict(table.read(before=1).collect()) == {"a": 1}
        with pytest.raises(ValueError, match="cannot follow"):
            table.commit(rows(a=2), 0)

    def test_read_before_first_commit_raises(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
