"""Tests for stored tables, session configuration and recursive folder reads."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.session import (
    TUNING_OPTIONS,
    create_local_df,
    get_shared_folder,
    repartition_if_small,
    tune_session,
)
from glyphmill.sources.files import HadoopPath
from glyphmill.sources.stored import Batch, BucketSpec, StoredTable, merge_by_max
from glyphmill.sources.tables import read_table
from glyphmill.sources.trees import read_folder
from tests.support import assert_rows_equal

SCHEMA = "key long, n long"
MAX_N_MERGE = merge_by_max(["key"], ["n"])


@pytest.fixture
def rows(spark):
    return lambda *keys, n=1: create_local_df(
        spark, [(key, n) for key in keys], SCHEMA
    ).coalesce(1)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a new job."""
    return lambda num_buckets=4: StoredTable(
        spark,
        str(tmp_path / "my table"),
        SCHEMA,
        buckets=BucketSpec(F.col("key"), num_buckets),
    )


def assert_stored(table, expected):
    """Assert that both StoredTable.read() and a direct Parquet read return the expected rows."""
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.spark.read.parquet(table.path).select("key", "n"), expected)


def test_failed_write_preserves_table_and_leaves_no_staging_files(
    spark, tmp_path, open_table, rows
):
    table = open_table().replace(rows(1, 2))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("key")
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    assert_stored(table, [(1, 1), (2, 1)])
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_replace_overwrites_table_even_with_empty_input(open_table, rows):
    assert open_table().read().isEmpty() and not open_table().exists()
    assert_stored(open_table().initialize(rows(1)).initialize(rows(2)), [(1, 1)])
    assert_stored(open_table().replace(rows(2)), [(2, 1)])
    assert_stored(open_table().replace(rows()), [])
    assert_stored(
        open_table().append(rows(3)).upsert(rows(4), MAX_N_MERGE), [(3, 1), (4, 1)]
    )


def test_job_deletes_only_its_own_files(spark, tmp_path, open_table, rows):
    open_table().replace(rows(1))
    job_table = open_table().replace(rows(2)).replace(rows(3))
    open_table().append(rows(4))
    job_table.replace(rows(5))
    retained_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "_replaced" / "my table")
    )
    assert_rows_equal(retained_df.select("key"), [(1,), (3,), (4,)])


def test_appends_skip_replayed_batches_and_existing_rows(open_table, rows):
    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0)):
        table = open_table().append(rows(1, None), batch)
    assert_stored(
        table.append_new(rows(1, None, 2, 2)), [(1, 1), (None, 1), (2, 1)] * 2
    )


def test_upsert_deduplicates_by_key_and_rewrites_only_affected_buckets(
    tmp_path, open_table, rows
):
    open_table().upsert(rows(*range(8), 0), MAX_N_MERGE)
    original_files = set((tmp_path / "my table").rglob("*.parquet"))
    for n in (3, 3, 2):
        table = open_table().upsert(rows(1, 9, n=n), MAX_N_MERGE)
    assert_stored(table, [(key, 3 if key in (1, 9) else 1) for key in (*range(8), 9)])
    assert [file.parent.name for file in original_files if not file.exists()] == [
        "bucket=1-of-4"
    ]
    with pytest.raises(SettingsError, match="5 buckets"):
        open_table(5).upsert(rows(1), MAX_N_MERGE)


@pytest.mark.parametrize("n_renames", range(5))
def test_upsert_is_atomic_when_renames_are_interrupted(
    open_table, rows, monkeypatch, n_renames
):
    open_table().replace(rows(0, 1, 2))
    original_move_to = HadoopPath.move_to
    allowed_renames = iter(range(n_renames))

    def move_or_raise(self, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", move_or_raise)
        open_table().upsert(rows(0, 1, n=2), MAX_N_MERGE)
    expected = [(0, 2), (1, 2), (2, 1)] if n_renames else [(0, 1), (1, 1), (2, 1)]
    assert_rows_equal(open_table().read(), expected)
    assert_stored(open_table().append(rows(7)), [*expected, (7, 1)])


def test_read_table_does_not_modify_session_config(spark, small_data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, small_data_dir, "runs")
    assert session.conf.getAll == original_conf


def test_shared_folder_requires_checkpoint_dir_unless_local():
    def make_mock_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", {}))


def test_repartitions_only_small_inputs(spark):
    high_partition_count = 2 * spark.sparkContext.defaultParallelism + 4
    assert [
        repartition_if_small(spark.range(99, numPartitions=n), 4).rdd.getNumPartitions()
        for n in (1, high_partition_count)
    ] == [4, high_partition_count]


def test_tune_session_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    tune_session(session)
    assert {key: session.conf.get(key) for key in TUNING_OPTIONS} == TUNING_OPTIONS | {
        "spark.sql.files.openCostInBytes": "1m"
    }


def test_read_folder_handles_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    contents = {
        "a b/zähler+1%.txt": b"x",
        "a b/empty +%20": b"",
        "top": b"\xff",
        "1/2/3/4/_deep": b"y",
    }
    for name, data in contents.items():
        (tmp_path / "my root" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my root" / name).write_bytes(data)
    assert_rows_equal(
        read_folder(spark, str(tmp_path / "my root")).drop("modified_at"),
        contents.items(),
    )
