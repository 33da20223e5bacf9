"""Queries without a SQL twin, checked against plain-Python readings of the same tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from ledgerloom.plans import ingest, statements
from ledgerloom.sources.tables import read_table, table_columns


def _catalog_reason(doc: str, source_cols: set[str] | None) -> str | None:
    try:
        cat = json.loads(doc)
    except ValueError:
        return "json"
    if not (isinstance(cat, dict) and isinstance(cat.get("table"), dict) and cat["table"].get("name")
            and cat.get("rowkey") is not None and isinstance(cat.get("columns"), dict)):
        return "json"
    cols = cat["columns"]
    parts = cat["rowkey"].split(":")
    key_cols = [k for k, v in cols.items() if v.get("cf") == "rowkey"]
    if not (all(p in key_cols for p in parts) and all(k in parts for k in key_cols)):
        return "rowkey"
    if not any(v.get("cf") not in (None, "rowkey") for v in cols.values()):
        return "no_data_column"
    if source_cols is None or not all(k.lower() in source_cols for k in cols):
        return "unknown_column"
    return None


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_catalog_validate_matches_python(spark, folder, request):
    base = request.getfixturevalue(folder)
    sources = {t: {c.lower() for c in table_columns(spark, base, t)}
               for t in ("positions", "product_txns", "txn_records")}
    expected = {}
    for r in read_table(spark, base, "mapping_catalogs").collect():
        reason = _catalog_reason(r.catalog_json, sources.get(r.source_table))
        expected[r.catalog_name] = (reason is None, reason)
    got = {r.catalog_name: (r.valid, r.reason) for r in ingest.catalog_validate(spark, base).collect()}
    assert got == expected


def test_grouped_text_export_round_trips(spark, sf_medium, tmp_dir):
    txns = read_table(spark, sf_medium, "txn_records").collect()
    groups = defaultdict(list)
    for r in txns:
        month = None if r.txn_date is None else r.txn_date[2:5]
        text = ",".join("null" if v is None else v for v in (r.account_number, r.txn_date, r.txn_type, r.amount))
        groups[("null" if r.account_number is None else r.account_number,
                "null" if month is None else month)].append(((r.src_file, r.src_line), text))
    out = statements.grouped_txn_text_export(spark, sf_medium, f"{tmp_dir}/text").collect()
    got = {}
    for row in out:
        account, month, n, *lines = row.value.split("\t")
        assert int(n) == len(lines)
        got[(account, month)] = lines
    expected = {k: [t for _, t in sorted(v)] for k, v in groups.items()}
    assert got == expected
