"""Shared fixtures: a local Spark session, the test tables and a DuckDB
comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from carespan.session import RECOMMENDED_CONF
from carespan.sources.records import RECORD_TABLES
from carespan.sources.schemas import SOURCE_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("carespan-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="carespan-warehouse-")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carespan-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*SOURCE_SCHEMAS, *sorted(set(RECORD_TABLES.values()))]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, Row):
        return {k: normalize(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def spark_rows(df) -> list:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return rel.columns, [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """The DataFrame and the SQL result hold the same multiset of rows."""
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in spark_rows(df)), key=repr)
    want = sorted((tuple(r[i] for i in keep) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
