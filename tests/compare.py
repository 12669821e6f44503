"""Compare results with each other or with reference SQL, ignoring row order and rounding error."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from thermofleet.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement against the tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicate counts."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    expected = expected.select(schema.names).cast(schema)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-8, atol=1e-9
    )


@contextmanager
def rows_written(folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the rows of new Parquet files under ``folder``."""
    existing_files = set(folder.rglob("*.parquet"))
    rows = []
    yield rows
    for file in set(folder.rglob("*.parquet")) - existing_files:
        rows += pq.ParquetFile(file).read().to_pylist()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    non_float_cols = [name for name in table.column_names if name not in float_cols]
    sort_keys = pdf.round(dict.fromkeys(float_cols, 6))
    return pdf.loc[
        sort_keys.sort_values(non_float_cols + float_cols).index
    ].reset_index(drop=True)
