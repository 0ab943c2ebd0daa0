"""Test replacing rows by key in a partitioned table."""

from pathlib import Path

import pytest

from hardwood.schemas import Schema
from hardwood.sources.table import Table
from tests.support import values

SCORES_SCHEMA = Schema.of("game string, day string, points bigint")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "scores"),
        SCORES_SCHEMA,
        key=["game"],
        partition_by=["day"],
    )


@pytest.fixture
def rows(spark):
    return lambda *data, columns=SCORES_SCHEMA.ddl: spark.createDataFrame(
        list(data), columns
    )


def list_table_files(table: Table, pattern: str = "**/*") -> set[Path]:
    return {path for path in Path(table.path).glob(pattern) if path.is_file()}


def test_moving_key_deletes_old_rows_and_preserves_other_keys(table, rows):
    table.replace(rows(("a", "1", 1), ("a", "2", 2), ("b", "2", 3), ("c", "3", 4)))
    unaffected_files = list_table_files(table, "day=3/*")
    for _ in range(2):
        table.replace(rows(("a", "4", 5), ("a", "4", 5)))
        assert values(table.read()) == [
            ("a", "4", 5),
            ("a", "4", 5),
            ("b", "2", 3),
            ("c", "3", 4),
        ]
    assert list_table_files(table, "day=3/*") == unaffected_files
    assert not list_table_files(table, "_staged/**/*")


@pytest.mark.parametrize("stored", [False, True])
def test_scans_only_old_and_new_partitions(
    table, rows, stored, as_if_huge, monkeypatch
):
    table.replace(
        rows(("a", "1", 1), ("b", "2", 2), ("c", "3", 3), ("d", None, 4)), stored=stored
    )
    scanned_partitions = set()
    original_read = Table.read

    def spy_read(self, folders=None):
        df = original_read(self, folders)
        scanned_partitions.update(Path(path).parent.name for path in df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        table.replace(rows(("a", "2", 5), ("new", "4", 6)))
        assert scanned_partitions == {"day=1", "day=2"}
        assert values(table.matching(rows(("new",), columns="game string"))) == [
            ("new", "4", 6)
        ]
        assert scanned_partitions == {"day=1", "day=2", "day=4"}


def test_replace_locates_keys_in_externally_written_files(table, rows):
    rows(("a", "1", 1), ("b", "2", 2)).write.partitionBy("day").parquet(table.path)
    table.replace(rows(("a", "3", 3)))
    assert values(table.read()) == [("a", "3", 3), ("b", "2", 2)]


def test_empty_input_is_noop(table, rows):
    table.replace(rows(columns="game string, day string, other int"))
    assert not table.exists() and not list_table_files(table, "**/*.parquet")
    assert table.read().dtypes == list(SCORES_SCHEMA.types.items())

    table.replace(rows(("a", "1", 1)))
    files_before = list_table_files(table)
    table.replace(rows(columns="game string, day string, points string"))
    assert list_table_files(table) == files_before


def test_keys_and_partition_values_support_arbitrary_strings(table, rows):
    days = [None, "", "007", "N/A", "a b ", "x=%2F:é", "it's\\\n"]
    for points in (1, 2):
        expected = [(f"{game}{day}", day, points) for game, day in enumerate(days)]
        table.replace(rows(*expected))
        assert values(table.read()) == expected


def test_replace_supports_deletes_and_null_keys(table, rows):
    table.replace(rows(("a", "1", 1), (None, "2", 2), ("b", None, 3)))
    table.replace(rows((None, "2", 9)), also_delete=rows(("b", "", 0)))
    assert values(table.read()) == [("a", "1", 1), (None, "2", 9)]


def test_overwrites_partitions_when_keyed_by_partition_column(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), SCORES_SCHEMA, key=["day"], partition_by=["day"]
    )
    table.replace(rows(("a", "1", 1), ("b", "1", 2), ("c", "2", 3)))
    table.replace(rows(("d", "1", 4)))
    table.replace(rows())
    assert values(table.read()) == [("c", "2", 3), ("d", "1", 4)]
    with pytest.raises(ValueError, match="day"):
        table.replace(rows(("a", "1", 1)).drop("day"))


def test_incoming_schema_overwrites_table_schema(table, rows):
    table.replace(rows(("a", "1", 1), ("b", "2", 2)))
    table.replace(
        rows(("a", "1", "many"), columns="game string, day string, points string")
    )
    assert values(table.read()) == [("a", "1", "many"), ("b", "2", "2")]
    table.replace(
        rows(("a", "1", True), columns="game string, day string, final boolean")
    )
    assert values(table.read()) == [("a", "1", True), ("b", "2", None)]


def test_schemas_can_be_merged(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), SCORES_SCHEMA, ["game"], ["day"], merge_schema=True
    )
    table.replace(rows(("a", "1", 1), ("b", "2", 2)))
    table.replace(
        rows(("a", "1", True), columns="game string, day string, final boolean")
    )
    assert values(table.read()) == [("a", "1", None, True), ("b", "2", 2, None)]


def test_next_write_recovers_interrupted_write(table, rows, monkeypatch):
    table.replace(rows(("a", "1", 1), ("b", "1", 2)))

    def corrupt_partition_and_fail(*_):
        for path in list_table_files(table, "day=1/*"):
            path.write_bytes(b"")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", corrupt_partition_and_fail)
        table.replace(rows(("a", "1", 5)))

    table.replace(rows(("c", "2", 3)))
    assert values(table.read()) == [("a", "1", 5), ("b", "1", 2), ("c", "2", 3)]
    table.replace(rows(("a", "1", 6)))
    table.recover()
    assert values(table.read().filter("game = 'a'")) == [("a", "1", 6)]
