"""Column-mapping catalogs: JSON documents that map a table to keyed cells.

A catalog names its target ``table``, the ``rowkey`` (key column names
joined by ``:``) and ``columns``, each mapping a field to a family (``cf``,
where ``rowkey`` marks a key part) and a qualifier (``col``).  Validation is
a Spark query over all catalogs; applying one catalog reads its single JSON
document as a job parameter and turns it into a ``select``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import joined_key

CATALOG_SCHEMA = ("table struct<namespace:string,name:string>, rowkey string, "
                  "columns map<string,struct<cf:string,col:string,type:string>>")
ROWKEY_FAMILY = "rowkey"
# Checks in the order they are applied; the first that fails is the reason.
CHECKS = ("json", "rowkey", "no_data_column", "unknown_column")


def validate_catalogs(catalogs: DataFrame, source_columns: DataFrame) -> DataFrame:
    """One row per catalog: ``catalog_name``, ``valid`` and the first failed check.

    ``source_columns`` holds ``(source_table, columns array<string>)`` for the
    tables catalogs may map; a column name matches ignoring case.
    """
    c = F.from_json(F.col("catalog_json"), CATALOG_SCHEMA)
    parsed = catalogs.select("catalog_name", "source_table", c.alias("c"))
    cols = F.col("c.columns")
    key_cols = F.map_keys(F.map_filter(cols, lambda k, v: v["cf"] == ROWKEY_FAMILY))
    parts = F.split(F.col("c.rowkey"), ":")
    checks = {
        "json": (F.col("c.table.name").isNotNull() & F.col("c.rowkey").isNotNull() & cols.isNotNull()),
        "rowkey": (F.forall(parts, lambda p: F.array_contains(key_cols, p))
                   & F.forall(key_cols, lambda k: F.array_contains(parts, k))),
        "no_data_column": F.exists(F.map_values(cols), lambda v: F.coalesce(v["cf"] != ROWKEY_FAMILY, F.lit(False))),
        "unknown_column": F.forall(F.map_keys(cols),
                                   lambda k: F.array_contains(F.col("_source_cols"), F.lower(k))),
    }
    lowered = source_columns.select(F.col("source_table").alias("_source"),
                                    F.transform("columns", lambda x: F.lower(x)).alias("_source_cols"))
    joined = parsed.join(F.broadcast(lowered), parsed["source_table"] == lowered["_source"], "left")
    reason = None
    for name in CHECKS:
        failed = ~F.coalesce(checks[name], F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return (joined.select("catalog_name", reason.alias("reason"))
                  .select("catalog_name", F.col("reason").isNull().alias("valid"), "reason"))


def read_catalog(catalogs: DataFrame, name: str) -> dict:
    """The JSON document of one catalog, as a job parameter (a single small row)."""
    row = catalogs.where(F.col("catalog_name") == name).select("catalog_json").first()
    if row is None:
        raise KeyError(f"no catalog named {name!r}")
    return json.loads(row["catalog_json"])


def _resolve(df: DataFrame, name: str) -> Column:
    by_lower = {c.lower(): c for c in df.columns}
    if name.lower() not in by_lower:
        raise ValueError(f"catalog column {name!r} is not in the source table")
    return F.col(by_lower[name.lower()])


def catalog_key_columns(df: DataFrame, catalog: dict) -> list[Column]:
    """Source columns of the row key, in ``rowkey`` order."""
    return [_resolve(df, p) for p in catalog["rowkey"].split(":")]


def apply_catalog(df: DataFrame, catalog: dict, carry: Sequence[str] = ()) -> DataFrame:
    """Cells ``(row_key, family, qualifier, value)`` of each record through a catalog.

    Records with a null key part give no cells; a null value writes no cell.
    """
    key_parts = catalog_key_columns(df, catalog)
    data = [(spec["cf"], spec.get("col") or name, _resolve(df, name))
            for name, spec in catalog["columns"].items() if spec.get("cf") != ROWKEY_FAMILY]
    row_key = key_parts[0] if len(key_parts) == 1 else joined_key(*key_parts)
    entries = F.array(*[F.struct(F.lit(cf).alias("family"), F.lit(q).alias("qualifier"),
                                 v.cast("string").alias("value")) for cf, q, v in data])
    return (df.where(row_key.isNotNull())
              .select(*carry, row_key.alias("row_key"), F.inline(entries))
              .where(F.col("value").isNotNull())
              .select(*carry, "row_key", "family", "qualifier", "value"))
