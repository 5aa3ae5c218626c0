"""Distributed row numbering that avoids moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from halfstar.functions.columns import literal_array
from halfstar.operators.joins import lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.workspace import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
PARTITION_BIT = 33
_COPIES_PER_CHUNK = 10_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order; tied rows get consecutive numbers.

    Rows are range-partitioned, sorted and numbered per partition, and only the partition sizes are
    collected. Sorting reads the input twice, so materialize an expensive input first.
    """
    # Breaking ties by input partition lets a heavily skewed value span multiple range partitions.
    ordered = df.withColumn("_source", spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    row_id = monotonically_increasing_id().alias("_stamp")
    with_ids = materialize(ordered.select(*df.columns, row_id))

    partition_id = shiftright("_stamp", PARTITION_BIT).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offset = literal_array(list(offsets))[partition_id]
    numbered = with_ids.withColumn(
        output_col, offset + col("_stamp") % (1 << PARTITION_BIT)
    )
    return inherit_size_bound(with_ids, numbered.drop("_stamp"))


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Unlike a window function, this distributes a large group across multiple tasks.
    """
    numbered = with_row_number(df, [group_col, *order_by])
    group_stats = numbered.groupBy(group_col).agg(
        (F.min("position") - 1).alias("_before"), count("*").alias("group_size")
    )
    joined = lookup_join(numbered, materialize(group_stats), group_col)
    return joined.withColumn("position", col("position") - col("_before")).drop(
        "_before"
    )


def repeat_rows(
    df: DataFrame, n_copies: Column, output_col: str = "position"
) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering its copies from 1.

    Copies are split into chunks that are shuffled before being exploded, so a single row can
    expand to billions.
    """
    with_counts = df.withColumn("_last", when(n_copies > 0, n_copies).cast("long"))
    chunk_starts = sequence(lit(1), col("_last"), lit(_COPIES_PER_CHUNK))
    chunks = with_counts.withColumn("_first", explode(chunk_starts))
    # An explicit partition count stops AQE from coalescing partitions just before the explode.
    chunks = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_end = least(col("_first") + _COPIES_PER_CHUNK - 1, col("_last"))
    return chunks.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(output_col)
    )
