"""Test table writes: overwrite and append semantics, partition isolation and failure recovery."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from clickloom.schemas import SchemaError
from clickloom.sources.files import Folder
from clickloom.sources.tables import ShardPartitionedTable, VersionedTable, refresh
from tests.comparing import assert_rows
from tests.rows import get_file_mtimes, table_of

SCHEMA = "shard_day string, value int"


@pytest.fixture
def rows(spark):
    return partial(table_of, spark, SCHEMA)


@pytest.fixture
def folders(spark, tmp_path):
    return ShardPartitionedTable(
        spark, str(tmp_path / "folders"), StructType.fromDDL(SCHEMA)
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "shard_day")


def fail_on_negative_values(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error in any task that evaluates a negative value."""
    value = when(col("value") < 0, raise_error("made-up failure")).otherwise(
        col("value")
    )
    return df.repartition(2).withColumn("value", value)


def test_replace_days_leaves_other_shards_untouched(folders, rows):
    folders.replace_days(rows(("01", 1), ("02", 2)))
    mtimes = get_file_mtimes(f"{folders.folder.path}/shard_day=01")
    fingerprints = folders.fingerprints()
    folders.replace_days(rows(("02", 3), ("03", 4)))
    assert_rows(folders.read(), ("01", 1), ("02", 3), ("03", 4))
    assert get_file_mtimes(f"{folders.folder.path}/shard_day=01") == mtimes
    assert dict(folders.fingerprints().items() & fingerprints.items()).keys() == {"01"}


def test_append_matches_columns_by_name_and_rejects_type_mismatch(folders, rows):
    folders.append(rows(("01", 1)).select("value", "shard_day"))
    fingerprints = folders.fingerprints()
    folders.append(rows(("01", 1)).drop("value"))
    with pytest.raises(SchemaError):
        folders.append(rows(("01", 1)).withColumn("value", lit("text")))
    assert_rows(folders.read(), ("01", 1), ("01", None))
    assert folders.fingerprints() != fingerprints


def test_partition_values_with_special_characters_round_trip(folders, table, rows):
    special_rows = [
        (name, 1) for name in ("", " 01", "a/b", "a=b", "50%", "*", "{a,b}", "é")
    ]
    folders.replace_days(rows(*special_rows))
    table.overwrite(rows(*special_rows))
    assert (
        folders.days() == table.partitions() == sorted(name for name, _ in special_rows)
    )
    for target_table in (folders, table):
        assert_rows(target_table.read(), *special_rows)
        assert_rows(target_table.read(["", "*"]), ("", 1), ("*", 1))


def test_failed_load_leaves_table_unchanged(folders, rows):
    folders.replace_days(rows(("01", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        folders.replace_days(
            fail_on_negative_values(rows(("01", 2), ("02", 3), ("03", -1)))
        )
    assert_rows(folders.read(), ("01", 1))


def test_failed_write_preserves_previous_version_and_allows_next_write(table, rows):
    table.overwrite(rows(("01", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(
            fail_on_negative_values(rows(("01", 2), ("02", -1))),
            ["01"],
            {"applied": True},
            arranged=True,
        )
    assert_rows(table.read(), ("01", 1))
    assert table.note("applied") is None
    table.append(rows(("01", 5)))
    assert_rows(table.read(), ("01", 1), ("01", 5))


def plain(table: VersionedTable) -> DataFrame:
    """Read the table directory as plain Parquet, as an external tool would."""
    df = table.folder.spark.read.parquet(table.folder.path)
    assert sorted(df.columns) == ["shard_day", "value"]
    return df.select("shard_day", "value")


def test_table_can_be_rewritten_from_itself_and_retains_superseded_rows(
    spark, table, rows
):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    other_reader = VersionedTable(spark, table.folder.path, "shard_day")
    assert_rows(other_reader.read(), ("a", 1), ("b", 2), ("c", 3))
    table.replace_partitions(table.read(["a"]).withColumn("value", lit(9)), ["a", "b"])
    assert_rows(other_reader.read(), ("a", 9), ("c", 3))
    assert_rows(plain(table), ("a", 9), ("c", 3))
    assert_rows(spark.read.parquet(*table.superseded()), (1, "a"), (2, "b"))
    assert VersionedTable(spark, table.folder.path).superseded() == table.superseded()


@pytest.mark.parametrize("partition_by", ["shard_day", None])
def test_directory_has_no_stale_rows_after_reruns_and_uncommitted_writes(
    spark, tmp_path, rows, partition_by
):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path / "table"), partition_by)

    open_table().overwrite(rows())
    assert_rows(plain(open_table()))
    open_table().append(rows(("a", 1)))
    open_table().overwrite(rows(("a", 2)))
    open_table().stage(rows(("a", 3)), None)
    open_table().append(rows(("a", 4), ("b", 5)))
    assert_rows(plain(open_table()), ("a", 2), ("a", 4), ("b", 5))


@pytest.mark.parametrize(
    ("replacing", "renames"), [(None, 1), ("ab", 0), ("ab", 1), ("ab", 2)]
)
def test_commit_interrupted_between_renames_is_completed_on_next_access(
    spark, table, rows, monkeypatch, replacing, renames
):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    commit = table.stage(rows(("a", 9)), replacing)
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "move_to",
            lambda *paths: (next(allowed_renames), original_move(*paths)),
        )
        commit()
    assert VersionedTable(spark, table.folder.path).current().number == 2
    assert_rows(plain(table), ("a", 9), *([("c", 3)] if replacing else []))


def test_cleanup_deletes_only_superseded_rows_written_by_same_run(spark, table, rows):
    VersionedTable(spark, table.folder.path, "shard_day").overwrite(rows(("a", 1)))
    for value in (2, 3):
        table.overwrite(rows(("a", value)))
    table.remove_own_superseded()
    assert_rows(spark.read.parquet(*table.superseded()), (1, "a"))


def test_refresh_rebuilds_only_changed_partitions(spark, tmp_path, table, rows):
    def sum_by_day(source_df: DataFrame) -> DataFrame:
        return source_df.groupBy("shard_day").agg(F.sum("value").alias("total"))

    totals = VersionedTable(spark, str(tmp_path / "totals"), "shard_day")
    table.overwrite(rows(("kept", 1), ("grown", 2), ("emptied", 3)))
    assert refresh(totals, table, sum_by_day)
    assert not refresh(totals, table, sum_by_day)
    original_fingerprint = totals.fingerprints()["kept"]

    table.append(rows(("grown", 10)))
    table.replace_partitions(rows(("added", 4)), ["emptied"])
    assert refresh(totals, table, sum_by_day)
    assert_rows(totals.read(), ("kept", 1), ("grown", 12), ("added", 4))
    assert totals.fingerprints()["kept"] == original_fingerprint


def test_unpublished_table_cannot_be_read(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_second_write_to_same_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_file("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.create_file("1.json", b"second")
    assert folder.read_text("1.json") == "first"
