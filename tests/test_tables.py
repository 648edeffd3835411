import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_results_equal, day, make_dataframe
from tickertone.sources import files
from tickertone.sources.tables import VersionedTable

SCHEMA = "name string, amount int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), ["name"], SCHEMA)


def test_upsert_insert_and_replace(spark, table):
    assert_results_equal(table.read(), make_dataframe(spark, [], SCHEMA))
    table.upsert(make_dataframe(spark, [("a", 1), ("b", 1)], SCHEMA))
    table.upsert(make_dataframe(spark, [("b", 2)], SCHEMA))
    table.insert(make_dataframe(spark, [("a", 3), ("c", 3)], SCHEMA))
    snapshot_df = table.read()
    assert_results_equal(
        table.replace(make_dataframe(spark, [("d", 4)], SCHEMA)), [("d", 4)]
    )
    assert_results_equal(snapshot_df, [("a", 1), ("b", 2), ("c", 3)])


def test_uncommitted_write_is_ignored_and_does_not_block_later_writes(
    spark, table, tmp_path
):
    table.upsert(make_dataframe(spark, [("a", 1)], SCHEMA))
    uncommitted_dir = tmp_path / "version=000000002" / "change=upsert"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([("a", 99)], SCHEMA), uncommitted_dir / "part-0.parquet"
    )
    assert_results_equal(table.read(), [("a", 1)])
    table.upsert(make_dataframe(spark, [("b", 2)], SCHEMA))
    assert_results_equal(table.read(), [("a", 1), ("b", 2)])


def test_version_listing_is_cached_and_still_detects_new_writes(
    spark, table, monkeypatch
):
    table.upsert(make_dataframe(spark, [("a", 1)], SCHEMA))
    VersionedTable(spark, table.path, table.key).upsert(
        make_dataframe(spark, [("b", 2)], SCHEMA)
    )
    patterns, original_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: patterns.append(args[-1]) or original_find(*args)
    )
    table.upsert(make_dataframe(spark, [("a", 3)], SCHEMA))
    assert_results_equal(table.read(), [("a", 3), ("b", 2)])
    assert set(map(files.version_number, patterns)) == {2, 3}


def test_compaction_merges_versions(spark, table):
    table.compact_after = 2
    for amount, name in enumerate("aba"):
        table.upsert(make_dataframe(spark, [(name, amount)], SCHEMA))
    assert all("change=replace" in path for path in table.read().inputFiles())
    assert_results_equal(table.read(), [("a", 2), ("b", 1)])


def test_compaction_skips_unchanged_month_partitions(spark, tmp_path):
    schema = "day date, amount int"
    table = VersionedTable(
        spark, str(tmp_path), ["day"], schema, dated_by="day", compact_after=2
    )
    table.append(
        make_dataframe(spark, [(day(0), 0), (day(40), 0), (day(41), 0)], schema)
    )
    for amount in (1, 2):
        table.upsert(make_dataframe(spark, [(day(40), amount)], schema))
    assert [path.name for path in tmp_path.glob("*/change=compact/month=*")] == [
        "month=202502"
    ]
    assert_results_equal(
        VersionedTable(spark, str(tmp_path), ["day"]).read(),
        [(day(0), 0), (day(40), 2), (day(41), 0)],
    )
    table.upsert(make_dataframe(spark, [(day(0), 3), (day(41), 3)], schema))
    assert_results_equal(
        table.read_days([day(0), day(40)]), [(day(0), 3), (day(40), 2)]
    )
    assert_results_equal(table.read_days([]), [])
    assert_results_equal(table.read_since(day(41)), [(day(41), 3)])


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        VersionedTable(spark, f"{tmp_path}/nothing", ["name"]).read()
