"""Streaming jobs on landing files the test writes, one file per arrival."""

from __future__ import annotations

import datetime as dt
import re

from ledgerloom.streaming import ledger_streams

SCHEMA = ledger_streams.TXN_RECORD_SCHEMA


def _land(spark, root, arrivals):
    """Write each arrival as its own folder, in order, so the file source reads them in turn."""
    for i, rows in enumerate(arrivals):
        recs = [(acct, date, typ, amt, "f", n, dt.datetime(2020, 1, 1))
                for n, (acct, date, typ, amt) in enumerate(rows)]
        spark.createDataFrame(recs, SCHEMA).coalesce(1).write.parquet(f"{root}/m{i:04d}")
    return f"{root}/*"


def test_closed_months_drop_rows_later_than_the_allowance(spark, tmp_dir):
    # Made-up transactions arriving in four files.
    glob = _land(spark, f"{tmp_dir}/landing", [
        [("A", f"0{d}JAN2018", "D", "10") for d in range(1, 6)],
        [("A", "10MAR2018", "D", "7")],
        [("A", "20JAN2018", "D", "1000"), ("A", "15FEB2018", "c", "3")],
        [("A", "20APR2018", "D", "1"), ("A", "2018-04-20", "D", "5")],
    ])
    out = ledger_streams.run_closed_month_balances(spark, glob, f"{tmp_dir}/out", lateness_days=30)
    got = {(r.month, r.year): (r.balance, r.closed) for r in out.collect()}
    # The 20 JAN row arrived after the stream had reached 10 MAR, when January had been
    # closed for more than the 30-day allowance: it is dropped.  15 FEB still counts.
    assert got == {("JAN", "2018"): (50, True), ("FEB", "2018"): (-3, True),
                   ("MAR", "2018"): (7, False), ("APR", "2018"): (1, False)}
    late = spark.read.parquet(f"{tmp_dir}/out/late").collect()
    assert [(r.txn_date, r.amount) for r in late] == [("20JAN2018", "1000")]
    undated = spark.read.parquet(f"{tmp_dir}/out/undated").collect()
    assert [(r.txn_date, r.amount) for r in undated] == [("2018-04-20", "5")]


def test_live_balances_restate_late_months(spark, tmp_dir):
    # Made-up transactions; the second file restates January.
    glob = _land(spark, f"{tmp_dir}/landing", [
        [("A", "05JAN2018", "D", "10"), ("B", "05JAN2018", "c", "4")],
        [("A", "06JAN2018", "D", "00-3"), ("A", "01FEB2018", "X", "n/a")],
    ])
    out = ledger_streams.run_monthly_balance(spark, glob, f"{tmp_dir}/out")
    got = {(r.account_number, r.month): r.balance for r in out.collect()}
    assert got == {("A", "JAN"): 7, ("B", "JAN"): -4, ("A", "FEB"): 0}


def test_restart_after_new_files_counts_each_row_once(spark, tmp_dir):
    # Made-up transactions: the job runs, stops, more files land, and it resumes.
    root = f"{tmp_dir}/landing"
    glob = _land(spark, root, [[("A", "05JAN2018", "D", "10"), ("B", "05JAN2018", "c", "4")]])
    out = f"{tmp_dir}/out"
    first = {(r.account_number, r.month): r.balance
             for r in ledger_streams.run_monthly_balance(spark, glob, out).collect()}
    assert first == {("A", "JAN"): 10, ("B", "JAN"): -4}
    spark.createDataFrame([("A", "07JAN2018", "D", "5", "g", 1, dt.datetime(2020, 1, 2)),
                           ("C", "01FEB2018", "D", "1", "g", 2, dt.datetime(2020, 1, 2))],
                          SCHEMA).coalesce(1).write.parquet(f"{root}/m0001")
    second = {(r.account_number, r.month): r.balance
              for r in ledger_streams.run_monthly_balance(spark, glob, out).collect()}
    assert second == {("A", "JAN"): 15, ("B", "JAN"): -4, ("C", "FEB"): 1}
    third = {(r.account_number, r.month): r.balance
             for r in ledger_streams.run_monthly_balance(spark, glob, out).collect()}
    assert third == second


def test_compacted_changelog_reads_the_same_and_prunes_epochs(spark, tmp_dir, capsys):
    from ledgerloom.streaming.sinks import EpochTable

    # Made-up transactions in three arrivals; the changelog is compacted after two.
    root = f"{tmp_dir}/landing"
    glob = _land(spark, root, [[("A", "05JAN2018", "D", "10")], [("A", "06JAN2018", "c", "3")]])
    out = f"{tmp_dir}/out"
    ledger_streams.run_monthly_balance(spark, glob, out)
    table = EpochTable(spark, f"{out}/balances", "account_number string, month string, year string, balance bigint")
    base = table.compact(["account_number", "month", "year"])
    assert base is not None
    spark.createDataFrame([("A", "07FEB2018", "D", "2", "g", 1, dt.datetime(2020, 1, 2))],
                          SCHEMA).coalesce(1).write.parquet(f"{root}/m0002")
    result = ledger_streams.run_monthly_balance(spark, glob, out)
    assert {(r.month, r.balance) for r in result.collect()} == {("JAN", 7), ("FEB", 2)}
    capsys.readouterr()
    table.latest_by_key(["account_number", "month", "year"]).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[isnotnull\(epoch#\d+L?\), \(epoch#\d+L? > %d\)\]" % base, plan), plan


def test_position_stream_handles_batches_split_over_files(spark, tmp_dir):
    from ledgerloom.plans.positions import wide_state
    from ledgerloom.streaming import position_stream

    # Made-up position records; batch 2 arrives in two files.
    files = [[(1, 1, "1", "AA", "2", "10"), (1, 2, "1", "AB", "2", "20")],
             [(2, 1, "1", "AC", "2", "30")],
             [(2, 2, "1", None, "2", "40"), (2, 3, "7", "ZZ", "1", "5")],
             [(3, 1, "7", "YY", "1", None), (3, 2, None, "QQ", "1", "1")]]
    root = f"{tmp_dir}/landing"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, position_stream.POSITION_SCHEMA).coalesce(1).write.parquet(f"{root}/f{i}")
    out = position_stream.run_position_upsert(spark, f"{root}/*", f"{tmp_dir}/store")
    every = spark.createDataFrame([r for rows in files for r in rows], position_stream.POSITION_SCHEMA)
    expected = wide_state(every).select("row_key", "family", "qualifier", "value")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    got = {(r.row_key, r.qualifier): r.value for r in out.collect()}
    # Batch 2's winner (seq 2) has no product code, so batch 1's stays; its amount replaces.
    assert got[("1_2", "pp_code")] == "AB" and got[("1_2", "amount")] == "40"
    from ledgerloom.streaming.sinks import EpochTable
    refused = EpochTable(spark, f"{tmp_dir}/store/quarantine", position_stream.POSITION_SCHEMA + ", reason string")
    assert [(r.batch_id, r.reason) for r in refused.rows().collect()] == [(3, "null_acct_key")]


def test_position_stream_takes_files_in_any_order_and_batches_over_runs(spark, tmp_dir):
    from ledgerloom.plans.positions import wide_state
    from ledgerloom.streaming import position_stream

    # Made-up position records: later batches first, and batch 2 ends in the second run with a null code.
    runs = [[[(3, 1, "7", "YY", "1", "9")], [(2, 1, "1", "AC", "2", "30"), (2, 2, "7", "ZZ", "1", "8")]],
            [[(2, 3, "1", None, "2", "40")], [(1, 1, "1", "AB", "2", "20"), (1, 2, "5", "NN", "1", "1")]]]
    every = []
    for i, files in enumerate(runs):
        for k, rows in enumerate(files):
            spark.createDataFrame(rows, position_stream.POSITION_SCHEMA).coalesce(1).write.parquet(
                f"{tmp_dir}/landing/f{i}{k}")
            every += rows
        out = position_stream.run_position_upsert(spark, f"{tmp_dir}/landing/*", f"{tmp_dir}/store")
        expected = wide_state(spark.createDataFrame(every, position_stream.POSITION_SCHEMA))
        assert sorted(map(tuple, out.collect())) == sorted(
            map(tuple, expected.select("row_key", "family", "qualifier", "value").collect()))


def test_streams_that_compact_as_they_go_end_the_same(spark, tmp_dir):
    # Made-up transactions in five arrivals, compacted every second epoch.
    arrivals = [[("A", f"0{d}JAN2018", "D", str(d)), ("B", f"0{d}FEB2018", "c", "1")] for d in range(1, 6)]
    glob = _land(spark, f"{tmp_dir}/landing", arrivals)
    plain = ledger_streams.run_monthly_balance(spark, glob, f"{tmp_dir}/plain")
    compacted = ledger_streams.run_monthly_balance(spark, glob, f"{tmp_dir}/compacted", compact_every=2)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, plain.collect()))
    assert {(r.account_number, r.balance) for r in plain.collect()} == {("A", 15), ("B", -5)}
    snapshots = spark.read.parquet(f"{tmp_dir}/compacted/balances_base/published").count()
    assert snapshots == 2
    counts = ledger_streams.run_monthly_txn_count(spark, glob, f"{tmp_dir}/counts", compact_every=2)
    assert {(r.account_number, r.txn_count) for r in counts.collect()} == {("A", 5), ("B", 5)}


def test_streams_read_csv_landing_files(spark, tmp_dir):
    import os

    # Made-up landing files with a header line, as the transaction feeds deliver them.
    os.makedirs(f"{tmp_dir}/csv", exist_ok=True)
    for i, body in enumerate(["A,05JAN2018,D,10\nB,05JAN2018,c,4\n", "A,06JAN2018,D,00-3\nA,01FEB2018,X,n/a\n"]):
        with open(f"{tmp_dir}/csv/t{i}.csv", "w") as fh:
            fh.write("Dummy_ID,Date_of_Txn,Transaction_Type,Amount\n" + body)
    out = ledger_streams.run_monthly_balance(spark, f"{tmp_dir}/csv/*.csv", f"{tmp_dir}/out", fmt="csv")
    assert {(r.account_number, r.month): r.balance for r in out.collect()} == \
        {("A", "JAN"): 7, ("B", "JAN"): -4, ("A", "FEB"): 0}
    valid = ledger_streams.run_txn_quarantine(spark, f"{tmp_dir}/csv/*.csv", f"{tmp_dir}/q", fmt="csv")
    rows = valid.collect()
    # Only the first file's two rows pass the strict checks ("00-3" and type X are refused).
    assert sorted(r.amount for r in rows) == [4, 10] and all(r.src_file.endswith(".csv") for r in rows)
    assert all(r.received_at is not None for r in rows)


def test_position_files_apply_by_name_and_load_once(spark, tmp_dir):
    import os

    from ledgerloom.operators.store import CellStore
    from ledgerloom.streaming import position_stream

    header, landing, store = "ACCT_KEY,PP_CODE,POSN,AMOUNT\n", f"{tmp_dir}/landing", f"{tmp_dir}/store"
    os.makedirs(landing)

    def deliver(name, text):  # made-up lines
        with open(f"{landing}/{name}", "w", newline="") as file:
            file.write(text)

    def load():
        rows = position_stream.run_position_files(spark, landing, store).collect()
        return {(r.row_key, r.qualifier): (r.value, r.src_file.rsplit("/", 1)[1]) for r in rows}

    deliver("b.csv", header + '1,"A,""X",2,10\r\n\r\n1,,2,11\r\n1,B,3\r\n1_2,B,3,4\r\n,B,3,4\r\n7,C,1,,more\n')
    b = "b.csv"
    assert load() == {("1_2", "position"): ("2", b), ("1_2", "amount"): ("11", b),
                      ("7_1", "position"): ("1", b), ("7_1", "pp_code"): ("C", b)}
    # An earlier file arrives later: it only fills what the later file left open.
    deliver("a.csv", '1,"A,""X",2,10\n8,D,1,5\n')
    expected = {("1_2", "position"): ("2", b), ("1_2", "amount"): ("11", b), ("1_2", "pp_code"): ('A,"X', "a.csv"),
                ("7_1", "position"): ("1", b), ("7_1", "pp_code"): ("C", b), ("8_1", "position"): ("1", "a.csv"),
                ("8_1", "pp_code"): ("D", "a.csv"), ("8_1", "amount"): ("5", "a.csv")}
    assert load() == expected == load()
    marks = CellStore(spark, store, batch_type="string").marks().collect()
    assert sorted((m.batch_id.rsplit("/", 1)[1], m.acct_key, m.cell_count) for m in marks) == [
        ("a.csv", "1", 3), ("a.csv", "8", 3), ("b.csv", "1", 2), ("b.csv", "7", 2)]
    refused = position_stream.EpochTable(spark, f"{store}/quarantine", position_stream.REFUSED_LINE_SCHEMA).rows()
    assert sorted(r.reason for r in refused.collect()) == ["fields", "null_acct_key", "separator_in_acct_key"]


def test_lines_of_a_split_position_file_keep_their_order(spark, tmp_dir):
    import os

    from ledgerloom.streaming import position_stream

    os.makedirs(f"{tmp_dir}/landing")
    with open(f"{tmp_dir}/landing/large.csv", "w") as file:  # made-up lines: the last of each position counts
        file.writelines(f"1,A,{k % 7},{k}\n" for k in range(3000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = position_stream.run_position_files(spark, f"{tmp_dir}/landing", f"{tmp_dir}/store").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    amounts = {r.row_key: int(r.value) for r in rows if r.qualifier == "amount"}
    assert amounts == {f"1_{k % 7}": k for k in range(2993, 3000)}


def test_lines_delivered_again_pass_once(spark, tmp_dir):
    import datetime as dt

    from ledgerloom.sources.files import TXN_RECORD_SCHEMA
    from ledgerloom.streaming import ledger_streams

    # Made-up lines: copies in one file, in a later file and in a later run; equal contents on other lines; no number.
    day = dt.datetime(2018, 1, 5, 12)
    line = lambda number, when=day, amount="5": ("1", "05JAN2018", "D", amount, "f", number, when)
    runs = [[[line(1), line(1), line(2)], [line(1), line(3, day + dt.timedelta(days=1)), line(None), line(None)]],
            [[line(3, day + dt.timedelta(days=1)), line(2), line(4, None, None)]]]
    for i, files in enumerate(runs):
        for k, rows in enumerate(files):
            spark.createDataFrame(rows, TXN_RECORD_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in/r{i}f{k}")
        found = ledger_streams.run_txn_once(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out")
    assert sorted((r.src_line or 0 for r in found.collect())) == [0, 0, 1, 2, 3, 4]


def test_written_epochs_are_read_without_sorting_or_shuffling_them_whole(spark, tmp_dir, capsys):
    from ledgerloom.streaming.sinks import EpochTable

    # Made-up balances: the second epoch was tried twice and restates one account.
    table = EpochTable(spark, f"{tmp_dir}/t", "account_number string, balance bigint")
    for epoch, rows in [(0, [("A", 1), ("B", 2)]), (1, [("A", 5)]), (1, [("A", 5)])]:
        table.write(spark.createDataFrame(rows, table.schema), epoch)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as with tables too large to broadcast
    try:
        latest, every = table.latest_by_key(["account_number"]), table.rows()
        assert sorted(map(tuple, latest.collect())) == [("A", 5), ("B", 2)]
        assert sorted(map(tuple, every.collect())) == [("A", 1), ("A", 5), ("B", 2)]
        capsys.readouterr()
        latest.select("account_number", "balance").explain()
        every.explain()
        plans = capsys.readouterr().out
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans
    assert "HashAggregate(keys=[account_number" in plans and "SortAggregate(key=[account_number" not in plans


def test_lines_of_a_day_land_in_one_file(spark, tmp_dir):
    # Made-up lines of one day, some of them without a number.
    day = dt.datetime(2018, 1, 5, 12)
    rows = [("1", "05JAN2018", "D", "5", "f", n if n % 2 else None, day) for n in range(40)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    assert ledger_streams.run_txn_once(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out").count() == 40
    assert len(spark.read.parquet(f"{tmp_dir}/out/lines").inputFiles()) == 1


def test_quarantine_keeps_no_copy_of_a_micro_batch(spark, tmp_dir, monkeypatch):
    glob = _land(spark, f"{tmp_dir}/landing", [[("A", "05JAN2018", "D", "10"), ("A", "05JAN2018", "X", "1")]])  # made up
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    valid = ledger_streams.run_txn_quarantine(spark, glob, f"{tmp_dir}/out")
    assert [r.amount for r in valid.collect()] == [10] and not kept
    assert [r.txn_type for r in spark.read.parquet(f"{tmp_dir}/out/quarantine").collect()] == ["X"]


def test_counts_grow_without_state_and_fold_into_snapshots(spark, tmp_dir):
    import os

    from ledgerloom.streaming.sinks import EpochTable

    # Made-up transactions in three arrivals, compacted every second epoch; then the last epoch is tried again.
    glob = _land(spark, f"{tmp_dir}/landing", [[("A", "05JAN2018", "D", "1"), ("B", "x", None, "1")],
                                               [("A", "06JAN2018", "c", "1")], [("A", "07JAN2018", "D", "1")] * 2])
    out = f"{tmp_dir}/out"
    counts = ledger_streams.run_monthly_txn_count(spark, glob, out, compact_every=2)
    expected = [("", "", "B", 1), ("JAN", "2018", "A", 4)]
    assert sorted(map(tuple, counts.collect())) == expected
    assert not os.path.exists(f"{out}/_checkpoint/state")
    table = EpochTable(spark, f"{out}/counts", "month string, year string, account_number string, txn_count bigint")
    table.write(spark.createDataFrame([("JAN", "2018", "A", 2)], table.schema), 2)
    keys = ["month", "year", "account_number"]
    assert sorted(map(tuple, table.total_by_key(keys).select(*keys, "txn_count").collect())) == expected


def test_closed_months_keep_only_rows_set_aside(spark, tmp_dir, monkeypatch):
    # Made-up transactions: one row without a date, then one row that arrives too late.
    glob = _land(spark, f"{tmp_dir}/landing", [
        [("A", "10MAR2018", "D", "7"), ("A", "11MAR2018", "D", "1"), ("A", "n/a", "D", "5")],
        [("A", "12MAR2018", "D", "2"), ("A", "20JAN2018", "D", "9")]])
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.count()) or persist(self, *level))
    out = ledger_streams.run_closed_month_balances(spark, glob, f"{tmp_dir}/out")
    assert [(r.month, r.balance, r.closed) for r in out.collect()] == [("MAR", 10, False)]
    assert kept == [1, 1]


def test_closed_months_take_micro_batches_without_a_row_on_time(spark, tmp_dir):
    # Made-up transactions: nothing dated at first, and only late rows at the end.
    glob = _land(spark, f"{tmp_dir}/landing", [
        [("A", "n/a", "D", "5")], [("A", "10MAR2018", "D", "7")], [("A", "20JAN2018", "D", "9")]])
    out = ledger_streams.run_closed_month_balances(spark, glob, f"{tmp_dir}/out")
    assert [(r.month, r.balance, r.closed) for r in out.collect()] == [("MAR", 7, False)]
    assert [r.amount for r in spark.read.parquet(f"{tmp_dir}/out/late").collect()] == ["9"]
    dates = spark.read.parquet(f"{tmp_dir}/out/clock").selectExpr("epoch", "unix_seconds(max_event_time)").collect()
    assert sorted(map(tuple, dates)) == [(0, None), (1, 1520640000), (2, 1516406400)]


def test_latest_tries_are_found_without_reading_rows(spark, tmp_dir, capsys):
    from ledgerloom.streaming.sinks import EpochTable

    # Made-up accounts: the second epoch was tried three times.
    table = EpochTable(spark, f"{tmp_dir}/t", "account_number string")
    for epoch, account in [(0, "A"), (1, "B"), (1, "C"), (1, "D"), (2, None)]:
        table.write(spark.createDataFrame([(account,)], table.schema), epoch)
    assert {r.account_number for r in table.rows().collect()} == {"A", "D", None}
    assert {r.account_number for r in table.rows(before_epoch=1).collect()} == {"A"}
    capsys.readouterr()
    table.rows().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_passed_lines_have_a_folder_for_each_month(spark, tmp_dir):
    from ledgerloom.streaming.sinks import EpochTable

    # Made-up lines of 40 days.  An earlier version passed on the first two, in folders of single days.
    line = lambda n: ("1", "05JAN2018", "D", "5", "f", n, dt.datetime(2018, 1, 1, 12) + dt.timedelta(days=n))
    spark.createDataFrame([line(n) for n in range(40)] * 2, SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    spark.createDataFrame([line(0)], SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in/b")
    earlier = spark.createDataFrame([(*line(n), line(n)[-1].date()) for n in range(2)], f"{SCHEMA}, arrived date")
    EpochTable(spark, f"{tmp_dir}/out/lines", f"{SCHEMA}, arrived date").write(earlier, -1, by=["arrived"])
    found = ledger_streams.run_txn_once(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out")
    assert sorted(r.src_line for r in found.collect()) == list(range(40))
    assert found.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
    written = spark.read.parquet(f"{tmp_dir}/out/lines").where("epoch = 0")
    assert sorted(str(r.arrived) for r in written.select("arrived").distinct().collect()) == ["2018-01-01", "2018-02-01"]
