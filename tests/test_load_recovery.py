"""Load jobs stopped midway: readers see the earlier state; reruns finish and then change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators.positions import split_usable
from ledgerloom.operators.store import CellStore, new_attempt_id
from ledgerloom.plans import loads, store
from ledgerloom.plans.positions import wide_batch_cells
from ledgerloom.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_atomic_load_after_a_stop(spark, sf_small, tmp_dir):
    positions = read_table(spark, sf_small, "positions")
    valid, _ = split_usable(positions)
    cells = wide_batch_cells(valid)
    target = CellStore(spark, tmp_dir)
    # First run loads batches up to 60 completely.
    target.load(cells.where(F.col("batch_id") <= 60))
    before = _rows(target.visible())
    # A second run writes the later batches' cells and stops before any marker.
    target.stage(target.pending(cells), new_attempt_id())
    assert _rows(target.visible()) == before
    # A rerun completes the load: same table as a clean single run.
    full = _rows(loads.account_atomic_load(spark, sf_small, tmp_dir))
    assert full == _rows(loads.position_upsert_load(spark, sf_small, f"{tmp_dir}-clean"))
    cells_after = target.cells().count()
    # A second rerun writes no cell and no marker.
    assert _rows(loads.account_atomic_load(spark, sf_small, tmp_dir)) == full
    assert target.cells().count() == cells_after
    pairs = target.marks().groupBy("batch_id", "acct_key").count()
    assert pairs.where(F.col("count") > 1).count() == 0


def test_resume_writes_only_unmarked_pairs_once(spark, sf_small, tmp_dir):
    resumed = store.run_position_load_resume(spark, sf_small, tmp_dir)
    written = _rows(resumed.cells().select("batch_id", "row_key", "family", "qualifier", "value"))
    assert written == _rows(store.resume_cells(spark, sf_small)
                            .select("batch_id", "row_key", "family", "qualifier", "value"))
    marked = resumed.marks().select("batch_id", "acct_key")
    already = read_table(spark, sf_small, "load_marks").where("target = 'wide'").select("batch_id", "acct_key")
    assert marked.join(already, ["batch_id", "acct_key"], "left_semi").count() == 0
    store.run_position_load_resume(spark, sf_small, tmp_dir)
    assert resumed.cells().count() == len(written)


def test_merge_rerun_leaves_state_unchanged(spark, sf_small, tmp_dir):
    first = _rows(store.position_store_merge(spark, sf_small, tmp_dir))
    assert len(first) > 0
    again = _rows(store.position_store_merge(spark, sf_small, tmp_dir))
    assert first == again
    marks = CellStore(spark, tmp_dir).marks().groupBy("batch_id", "acct_key").count()
    assert marks.where(F.col("count") > 1).count() == 0


def test_quarantine_is_read_once_after_reruns(spark, sf_small, tmp_dir):
    loads.position_upsert_load(spark, sf_small, tmp_dir)
    loads.position_upsert_load(spark, sf_small, tmp_dir)
    quarantined = CellStore(spark, tmp_dir).quarantine(
        "batch_id bigint, seq bigint, acct_key string, pp_code string, posn string, amount string")
    positions = read_table(spark, sf_small, "positions")
    _, expected = split_usable(positions)
    assert quarantined.count() == expected.count() > 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_generic_load_matches_generic_state_and_takes_any_schema(spark, sf_small, tmp_dir):
    from ledgerloom.plans.positions import generic_state

    records = read_table(spark, sf_small, "positions")
    for sep, sub in (("_", "sep"), ("", "joined")):
        written = loads.generic_load(spark, records, f"{tmp_dir}/{sub}", sep=sep)
        assert _rows(written.visible().select("row_key", "family", "qualifier", "value")) == \
            _rows(generic_state(records, sep=sep))
    # Made-up records of another schema: every data column becomes a cell.
    other = spark.createDataFrame([(1, 1, "A", "x", None), (1, 2, "A", "y", "5"), (2, 1, "A", None, "6")],
                                  "batch_id long, seq long, acct_key string, note string, qty string")
    state = loads.generic_load(spark, other, f"{tmp_dir}/other", key_parts=("acct_key",), family="f")
    got = {(r.row_key, r.qualifier): r.value for r in state.visible().collect()}
    assert got == {("A", "ACCT_KEY"): "A", ("A", "NOTE"): "y", ("A", "QTY"): "6"}


def _jobs_for(spark, group, run):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_load_job_count_does_not_grow_with_accounts(spark, sf_small, sf_medium, tmp_dir):
    small = _jobs_for(spark, "load-small", lambda: loads.position_upsert_load(
        spark, sf_small, f"{tmp_dir}/small").collect())
    medium = _jobs_for(spark, "load-medium", lambda: loads.position_upsert_load(
        spark, sf_medium, f"{tmp_dir}/medium").collect())
    accounts = (read_table(spark, sf_medium, "positions").select("acct_key").distinct().count(),
                read_table(spark, sf_small, "positions").select("acct_key").distinct().count())
    assert accounts[0] > 5 * accounts[1]
    assert 0 < medium <= small + 3, (small, medium)


def test_compaction_keeps_the_table_and_prunes_old_attempts(spark, sf_small, tmp_dir, capsys):
    positions = read_table(spark, sf_small, "positions")
    valid, _ = split_usable(positions)
    cells = wide_batch_cells(valid)
    target = CellStore(spark, tmp_dir)
    target.load(cells.where(F.col("batch_id") <= 60))
    target.load(cells.where(F.col("batch_id") <= 80))
    before = _rows(target.visible())
    target.compact()
    assert _rows(target.visible()) == before
    versions = target.visible_versions()
    assert versions.count() == len(before)
    capsys.readouterr()
    versions.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(attempt" in capsys.readouterr().out
    # Loading after a compaction still skips marked pairs and ends in the full state.
    target.load(cells)
    assert _rows(target.visible().select("row_key", "family", "qualifier", "value")) == \
        _rows(loads.position_upsert_load(spark, sf_small, f"{tmp_dir}-clean"))


def test_sorted_export_is_in_key_order_across_files(spark, sf_small, tmp_dir):
    import glob as globmod

    state = loads.load_wide(spark, read_table(spark, sf_small, "positions"), f"{tmp_dir}/store")
    state.export_sorted(f"{tmp_dir}/export", ranges=4)
    lines = []
    for part in sorted(globmod.glob(f"{tmp_dir}/export/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    keys = [tuple(part.encode() for part in line.split("\t")[:2]) for line in lines]
    assert keys == sorted(keys) and len(lines) == state.visible().count()
    assert all(len(line.split("\t")) == 3 for line in lines)


def test_load_under_way_during_a_compaction_stays_visible(spark, tmp_dir):
    # Made-up cells: batch 2 is staged before the compaction and published after it.
    schema = "row_key string, family string, qualifier string, value string, acct_key string, batch_id bigint"
    cell = lambda batch, value: spark.createDataFrame([("1_2", "position", "amount", value, "1", batch)], schema)
    store = CellStore(spark, tmp_dir)
    store.load(cell(1, "10"))
    late = new_attempt_id()
    store.stage(cell(2, "20"), late)
    store.compact()
    assert [r.value for r in store.visible().collect()] == ["10"]
    store.publish(late)
    assert [r.value for r in store.visible().collect()] == ["20"]


def test_reader_sees_a_load_that_commits_while_it_lists_as_a_whole(spark, tmp_dir, monkeypatch):
    # Made-up cells of one account; the load finishes after the reader listed the commits.
    schema = "row_key string, family string, qualifier string, value string, acct_key string, batch_id bigint"
    rows = [(f"1_{k}", "position", "amount", str(k), "1", 1) for k in range(2)]
    store, loader = CellStore(spark, tmp_dir), CellStore(spark, tmp_dir)
    attempt, listed = new_attempt_id(), CellStore.commits
    loader.stage(spark.createDataFrame(rows[:1], schema), attempt)

    def commits(self):
        found = listed(self)
        monkeypatch.undo()
        spark.createDataFrame(rows[1:], schema).write.mode("append").parquet(f"{tmp_dir}/cells/attempt={attempt}")
        loader.publish(attempt)
        return found

    monkeypatch.setattr(CellStore, "commits", commits)
    assert store.visible().count() == 0
    assert store.visible().count() == 2


def test_merge_and_resume_set_refused_rows_aside(spark, sf_small, tmp_dir):
    positions = read_table(spark, sf_small, "positions")
    refused = split_usable(positions)[1].count()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in positions.schema)
    store.merge_into_store(spark, sf_small, f"{tmp_dir}/merge")
    store.run_position_load_resume(spark, sf_small, f"{tmp_dir}/resume")
    assert refused > 0
    assert [CellStore(spark, f"{tmp_dir}/{job}").quarantine(schema).count() for job in ("merge", "resume")] == [refused] * 2


CELLS = "row_key string, family string, qualifier string, value string, acct_key string, batch_id bigint"


def _state(target):
    return {(r.row_key, r.qualifier): r.value for r in target.visible().collect()}


def test_reload_that_overlaps_a_compaction_replaces_the_batch(spark, tmp_dir):
    # Made-up cells: batch 1 is delivered again with another amount and without its code.
    target = CellStore(spark, tmp_dir)
    first = [("1_2", "position", "amount", "10", "1", 1), ("1_2", "position", "pp_code", "AB", "1", 1),
             ("7_1", "position", "amount", "5", "7", 1)]
    target.load(spark.createDataFrame(first, CELLS))
    again = new_attempt_id()
    target.stage(spark.createDataFrame([("1_2", "position", "amount", "11", "1", 1)], CELLS), again)
    target.compact()
    target.publish(again, reloads=True)
    assert _state(target) == {("1_2", "amount"): "11", ("7_1", "amount"): "5"}
    target.compact()
    assert _state(target) == {("1_2", "amount"): "11", ("7_1", "amount"): "5"}
    # The pairs stay marked, so a rerun of the first load changes nothing.
    target.load(spark.createDataFrame(first, CELLS))
    assert _state(target) == {("1_2", "amount"): "11", ("7_1", "amount"): "5"}


def test_load_committed_last_wins_whenever_it_began(spark, tmp_dir):
    # Made-up cells of one batch in three tries; the first to begin commits last.
    target = CellStore(spark, tmp_dir)
    tries = [new_attempt_id() for _ in range(3)]
    for value, attempt in enumerate(tries):
        target.stage(spark.createDataFrame([("1_2", "position", "amount", str(value), "1", 1)], CELLS), attempt)
    for attempt in (tries[1], tries[2], tries[0]):
        target.publish(attempt, reloads=True)
    assert _state(target) == {("1_2", "amount"): "0"}


def test_overlapping_compactions_keep_the_later_listing(spark, tmp_dir, monkeypatch):
    # Made-up cells: a compaction lists the log, then another load and compaction finish before it does.
    target = CellStore(spark, tmp_dir)
    target.load(spark.createDataFrame([("1_2", "position", "amount", "1", "1", 1)], CELLS))
    stage = CellStore.stage

    def slow(self, *args, **kwargs):
        monkeypatch.undo()
        target.replace(spark.createDataFrame([("1_3", "position", "amount", "2", "1", 1)], CELLS),
                       spark.createDataFrame([(1, "1", 1)], "batch_id long, acct_key string, records long"))
        target.compact()
        stage(self, *args, **kwargs)

    monkeypatch.setattr(CellStore, "stage", slow)
    target.compact()
    assert _state(target) == {("1_3", "amount"): "2"}


def test_readers_join_no_markers(spark, tmp_dir, capsys):
    target = CellStore(spark, tmp_dir)
    for batch in (1, 2):
        target.load(spark.createDataFrame([("1_2", "position", "amount", "1", "1", batch)], CELLS))
    target.visible_versions().explain()
    plan = capsys.readouterr().out
    assert "marks" not in plan and "hashpartitioning" not in plan
