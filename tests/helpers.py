"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path


def rows(df, *cols):
    """The rows of ``df`` (optionally only ``cols``) as a sorted list of tuples."""
    if cols:
        df = df.select(*cols)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def comparable(values) -> list[tuple]:
    """Rows in an order and form that do not depend on the engine that computed them."""

    def plain(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return tuple(map(plain, v)) if isinstance(v, (list, tuple)) else v

    return sorted((plain(tuple(r)) for r in values), key=repr)


def run_sql(folder: str, sql: str) -> list[tuple]:
    """The rows that DuckDB returns for ``sql`` over the tables in ``folder``."""
    import duckdb

    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else str(path)
            db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')")
        return db.execute(sql).fetchall()
