"""The data read by a batch of runs does not grow with the number of earlier batches."""

from tests.support import assert_results_equal, make_dataframe
from tickertone.sources.tables import VersionedTable


def test_read_matching_returns_latest_rows_and_scans_only_matching_versions(
    spark, tmp_path
):
    schema = "name string, part int, value int"
    table = VersionedTable(spark, str(tmp_path), ["name", "part"], schema)
    keys_df = make_dataframe(spark, [("a",)], "name string")
    assert_results_equal(table.read_matching(keys_df), [])
    for rows in (
        [("a", 1, 1), ("a", 2, 1), ("b", 1, 1)],
        [("b", 1, 2)],
        [("c", 1, 3)],
        [("a", 1, 4)],
    ):
        table.upsert(make_dataframe(spark, rows, schema).coalesce(1))
    matched_df = table.read_matching(keys_df.union(keys_df))
    assert_results_equal(matched_df, [("a", 1, 4), ("a", 2, 1)])
    assert len(matched_df.inputFiles()) == 2
    assert_results_equal(table.read_matching(keys_df.limit(0)), [])
