"""Comparing Spark results with reference SQL run by DuckDB over the raw tables."""

from __future__ import annotations

import contextlib
import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("genome_fasta", "panel_bed", "sample_bed", "deep_bed", "sample_manifest", "sample_reads", "documents")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    return sorted(
        (tuple(_normal(v) for v in row) for row in pdf.itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> int:
    """The Spark result and the SQL hold the same multiset of rows."""
    columns = columns or df.columns
    got = rows_of(df.toPandas(), columns)
    want = rows_of(con.execute(sql).df(), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
    return len(got)


@contextlib.contextmanager
def broadcasts(spark, allowed: bool):
    """Joins inside may broadcast a side, or must shuffle both."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names if not allowed else []:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name in names if not allowed else []:
            spark.conf.unset(name)
