"""Apply vectorised functions to a DataFrame's text column in chunks of bounded byte size.

Unless the session already configures these settings, Arrow batches are limited to ``BATCH_BYTES``
and Parquet vectored reads are disabled.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm import ragged

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Spark's default batches are up to 64 MB, with several copies held off-heap on the executor.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# On local or mounted disks, vectored reads use a thread pool in which each thread retains an
# off-heap buffer the size of the largest column chunk it has read.
_VECTORED_IO_CONF = "parquet.hadoop.vectored.io.enabled"


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text``, without a shuffle.

    Only the text column is sent to Python workers. Objects captured by ``func`` are broadcast with
    it, so they must be bounded in size.
    """
    _limit_buffers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def derive_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _iter_chunk_slices(texts, chunk_bytes):
                yield to_record_batch(
                    func(texts[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    struct_col = arrow_udf(derive_columns, spark_schema).asNondeterministic()(
        sanitize_utf8()
    )
    return with_struct_fields(docs, struct_col, spark_schema.names)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace each chunk of rows with the output of ``func``. Requires a ``text`` column."""
    _limit_buffers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch["text"], chunk_bytes):
                yield to_record_batch(func(batch[chunk]), arrow_schema)

    return docs.withColumn("text", sanitize_utf8()).mapInArrow(
        transform_batches, spark_schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, like ``map_texts`` but with no text or chunking."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(func(batch), arrow_schema) for batch in batches)

    return df.mapInArrow(transform_batches, spark_schema)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(col(col_name).cast("string"))


def chunks(sizes: pa.Array, limit: int) -> list[slice]:
    """Return row slices whose sizes total at most ``limit`` plus one row. Rows are never split."""
    chunk_ids = ragged.lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting, ordering and casting ``columns`` to match ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Return unused memory to the OS from every Arrow pool, including the one file readers use."""
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()


def _limit_buffers(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    conf_keys = (_VECTORED_IO_CONF, f"spark.hadoop.{_VECTORED_IO_CONF}")
    if all(spark.conf.get(key, None) is None for key in conf_keys):
        spark.conf.set(_VECTORED_IO_CONF, "false")


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    # Python workers are reused across tasks. Sharing one allocator lets Arrow and NumPy reuse each
    # other's freed memory, and allows all of it to be returned to the OS.
    pa.set_memory_pool(pa.system_memory_pool())
    yield from chunks(pc.binary_length(texts), chunk_bytes)
    release_memory()
