"""Intermediate results, materialized in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import held_setting, is_local
from halfstar.sources.files import ScratchFolder
from halfstar.sources.sizes import TableSize, with_known_size, write_measured

_application_scratch: dict[tuple[str, str], ScratchFolder] = {}
_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    **options: str | int,
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is kept until the application ends.

    This truncates the lineage and enables column pruning, as well as partition pruning on
    ``partition_by``, which becomes the last column. The table's size is recorded during the
    write. It is read back with ``spark``, which defaults to the session of ``rows``. ``options``
    are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)

    def write_parquet(observed_df: DataFrame) -> None:
        observed_df.write.options(**options).parquet(path, partitionBy=partition_by)

    return _read_materialized(
        spark, path, rows.schema, write_measured(rows, write_parquet)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is cleaned up with the materialized tables."""
    return f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit. Intended for long-running sessions.

    Write or collect any results you need before leaving the block.
    """
    folder = ScratchFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build()
        size = write_measured(df, lambda observed_df: observed_df.write.parquet(path))
    return _read_materialized(spark, path, df.schema, size)


class IterationCheckpointer:
    """Checkpoints an iterative algorithm, retaining only the latest iteration's tables.

    An iteration may read the previous iteration's tables, which are deleted once it completes.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _get_scratch_folder(spark).path
        self._latest: ScratchFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope the tables materialized inside the block to the next iteration."""
        folder = ScratchFolder(self._spark, self._parent)
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each query's shuffle files as soon as that query ends.

    Use this for a chain of materialized steps that do not reuse shuffle output. Otherwise the
    files from every step stay on executor disks until they are garbage-collected.
    """
    return held_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients or metrics.

    Converting through Arrow yields a local relation, which has a known size and can be read
    without a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_materialized(
    spark: SparkSession, path: str, schema: StructType, size: TableSize
) -> DataFrame:
    return with_known_size(spark.read.schema(schema).parquet(path), size)


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _application_scratch:
        _application_scratch[app_id, parent] = ScratchFolder(spark, parent)
    return _application_scratch[app_id, parent]
