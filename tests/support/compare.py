"""Compare DataFrames regardless of row order, and inspect query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import functions as F

from tests.support.tables import TABLES


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(df, *columns):
    """Collect a DataFrame, or the given columns, as a multiset of tuples."""
    return _table_to_multiset((df.select(*columns) if columns else df).toArrow())


def _table_to_multiset(table):
    columns = [column.to_pylist() for column in table.columns]
    rounded = [
        [float(f"{v:.11g}") if isinstance(v, float) else v for v in c] for c in columns
    ]
    return Counter(zip(*rounded))


def assert_rows(df, expected):
    assert to_multiset(df) == Counter(expected)


def assert_matches_sql(df, sql, tables_dir):
    """Assert that the columns, types and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _table_to_multiset(actual) == _table_to_multiset(expected)


def get_physical_plan(df):
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
    return max(rows_per_partition.values()) / rows_per_partition.total()


def get_file_mtimes(folder):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }
