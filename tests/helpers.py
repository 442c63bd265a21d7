"""Test helpers for building small DataFrames and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.lookup import BROADCAST_BYTES_SETTING
from panelcast.operators.skew import SLICE_ROWS_SETTING
from panelcast.sources import filesystem

# Trigger skew handling on groups of a few hundred rows and disable lookup table broadcasts.
LARGE_DATA_CONFIG = {SLICE_ROWS_SETTING: 64, BROADCAST_BYTES_SETTING: 0}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def column(df, name, order_by=None):
    """Collect a column's values as a list, optionally sorted by another column."""
    table = df.toArrow()
    return (table.sort_by(order_by) if order_by else table)[name].to_pylist()


def read_stored_table(data_dir, name):
    """Read a Parquet table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_marking(path_part):
    """Inject and expect a failure just before a JSON write to a path containing ``path_part``."""
    write_json = filesystem.write_json
    message = "Stopped by the test"

    def write_or_fail(spark, path, document):
        if path_part in path:
            raise RuntimeError(message)
        write_json(spark, path, document)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=message):
        patch.setattr(filesystem, "write_json", write_or_fail)
        yield


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match within float tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name, actual, expected):
    assert actual.is_null().to_pylist() == expected.is_null().to_pylist(), name
    if pa.types.is_list(actual.type):
        _assert_same_values(name, actual.value_lengths(), expected.value_lengths())
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        arrays = [
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        ]
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-11, err_msg=name)
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def pairwise_auc(labels, scores):
    """Compute a reference AUC from two pandas Series by comparing all positive-negative pairs."""
    diffs = scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    return (diffs > 0).mean() + (diffs == 0).mean() / 2


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
