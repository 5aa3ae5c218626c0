"""Helpers for writing input tables and comparing results."""

import io
import math
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from halfstar.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append rows to each named input table as one Parquet file and return the data directory."""
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(data_dir)


def make_zip_archive(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from (name, content) pairs, preserving their order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(name)
    return connection


def frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query on the input tables and return a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(sql).df()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def run_jobs_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable],
    data_dir: str,
    spark_conf: Mapping[str, str],
) -> dict[Callable, Future[pa.Table]]:
    """Run jobs concurrently in separate sessions with `spark_conf` and wait for all to finish.

    Scheduling overhead dominates on tiny tables, so this is several times faster than a serial run.
    """

    def run_job(job: Callable, session: SparkSession) -> pa.Table:
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job, spark.newSession()) for job in jobs}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
        # The status tracker records jobs asynchronously but in order, so wait for a sentinel job.
        sc.setLocalProperty("spark.jobGroup.id", f"after {group_id}")
        spark.range(1).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    while not sc.statusTracker().getJobIdsForGroup(f"after {group_id}"):
        time.sleep(0.01)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()[
            "partition"
        ]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.columns
    assert connection.from_arrow(actual).types == expected.types
    assert_rows_equal([row.values() for row in actual.to_pylist()], expected.fetchall())


def job_name(value: Callable | str) -> str:
    """Return a short pytest ID for a job or SQL query parameter."""
    return value.__name__ if callable(value) else "sql"


def _rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pd.DataFrame):
        rows = rows.astype(object).where(rows.notna(), None).itertuples(index=False)
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list[str]:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_keys + [
        f"{value + 1e-8:.5f}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
