"""Store queries against their DuckDB statements, and the cell store's failure behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.store import CellStore, new_attempt_id
from ledgerloom.plans import store as S
from tests.oracle import assert_same_rows

CASES = [
    (S.position_store_view, S.POSITION_STORE_VIEW_SQL),
    (S.position_store_compaction, S.POSITION_STORE_COMPACTION_SQL),
    (S.orphan_cells, S.ORPHAN_CELLS_SQL),
    (S.load_progress_report, S.LOAD_PROGRESS_REPORT_SQL),
    (S.position_store_merge, S.POSITION_STORE_MERGE_SQL),
    (S.position_load_resume, S.POSITION_LOAD_RESUME_SQL),
    (S.position_merge_preview, S.POSITION_MERGE_PREVIEW_SQL),
    (S.position_batch_withdrawal, S.POSITION_BATCH_WITHDRAWAL_SQL),
    (S.position_store_export, S.POSITION_STORE_EXPORT_SQL),
    (S.position_store_snapshot_diff, S.POSITION_STORE_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_medium, query, sql):
    assert assert_same_rows(query(spark, sf_medium), sf_medium, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_data(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, acct_key string, row_key string, family string, "
                                       "qualifier string, value string")


def _state(store):
    return {(r.row_key, r.qualifier): (r.value, r.batch_id) for r in store.visible().collect()}


def test_stop_before_markers_stays_invisible_and_rerun_completes(spark, tmp_dir):
    store = CellStore(spark, tmp_dir)
    # Made-up cells of two batches.
    first = _cells(spark, [(1, "1", "1_2", "position", "amount", "20"),
                           (1, "11", "11_1", "position", "amount", "40")])
    store.load(first)
    before = _state(store)
    second = _cells(spark, [(2, "1", "1_2", "position", "amount", "25"),
                            (2, "11", "11_1", "position", "amount", "41")])
    # A try that stops after its cells and before its markers.
    store.stage(store.pending(second), new_attempt_id())
    assert _state(store) == before
    store.load(second)
    after = _state(store)
    assert after == {("1_2", "amount"): ("25", 2), ("11_1", "amount"): ("41", 2)}
    # Each pair is marked exactly once, and a second rerun changes nothing.
    store.load(second)
    assert _state(store) == after
    marks = store.marks().groupBy("batch_id", "acct_key").count()
    assert marks.where(F.col("count") > 1).count() == 0 and marks.count() == 4
    assert store.cells().count() == 6


def test_snapshot_table_switches_readers_whole(spark, tmp_dir):
    from ledgerloom.operators.store import SnapshotTable

    table = SnapshotTable(spark, tmp_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    # Made-up cells.
    first = spark.createDataFrame([("1_2", "amount", "20")], "row_key string, qualifier string, value string")
    table.write(first)
    assert [tuple(r) for r in table.read().collect()] == [("1_2", "amount", "20")]
    # A snapshot folder without its publish row is not what readers see.
    first.write.parquet(f"{tmp_dir}/snapshots/unpublished")
    second = spark.createDataFrame([("1_2", "amount", "25"), ("7_1", "amount", "1")],
                                   "row_key string, qualifier string, value string")
    snap = table.write(second)
    assert table.current_snapshot() == snap
    assert sorted(tuple(r) for r in table.read().collect()) == [("1_2", "amount", "25"), ("7_1", "amount", "1")]


def test_withdrawn_batch_is_hidden_as_a_whole_and_only_once(spark, sf_small, tmp_dir):
    log = f"{tmp_dir}/withdrawals"
    before = {(r.row_key, r.qualifier): r for r in S.position_store_view(spark, sf_small).collect()}
    effect = sorted(map(tuple, S.position_batch_withdrawal(spark, sf_small, 38, log).collect()), key=repr)
    after = {(r.row_key, r.qualifier): r for r in S.position_store_view(spark, sf_small, log).collect()}
    assert effect and all(r.batch_id != 38 for r in after.values())
    changed = {k for k in before if after.get(k) != before[k]}
    assert changed == {(row_key, qualifier) for row_key, _, qualifier, *_ in effect}
    again = sorted(map(tuple, S.position_batch_withdrawal(spark, sf_small, 38, log).collect()), key=repr)
    assert again == effect and S.withdrawn_batches(spark, log).count() == 1


def test_swapped_snapshots_swap_the_difference(spark, sf_small):
    names = {"removed": "added", "added": "removed", "changed": "changed"}
    there = S.position_store_snapshot_diff(spark, sf_small).collect()
    back = S.position_store_snapshot_diff(spark, sf_small, old="next", new="current").collect()
    assert {(r.row_key, r.qualifier, names[r.change], r.new_value, r.old_value) for r in there} == \
           {(r.row_key, r.qualifier, r.change, r.old_value, r.new_value) for r in back}
