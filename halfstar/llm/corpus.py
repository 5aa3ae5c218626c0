"""Text corpus tables and sampling of labelled examples for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from halfstar.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


@dataclass(frozen=True)
class Corpus:
    """A folder that holds each table as ``NAME.parquet``, with at least the ``SCHEMAS`` columns."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without any transformation."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """All documents."""
        return self.table("documents")

    @property
    def training_labels(self) -> DataFrame:
        """The labels for training, excluding the holdout set."""
        return self.table("labels").filter(~is_held_out())


def is_held_out() -> Column:
    """Return true for the fixed third of ids held out for evaluation, and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def row_identity() -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, column: str = "text"
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning ``doc_id``, ``label`` and ``column``.

    Only labels of 0 or 1 are used, and ids with conflicting labels are excluded. Rows that share an
    id are deduplicated by keeping the smallest value of ``column``.
    """
    label = col(label_col).cast("int")
    valid_labels = materialize(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Prefilter to about twice the limit before a single task selects the lowest hashes.
    id_hash = xxhash64("doc_id")
    candidates = valid_labels.filter(
        (id_hash / 2.0**64 + 0.5) * valid_labels.count() <= 2 * limit + 100
    )
    sampled = candidates.orderBy(id_hash, "doc_id").limit(limit)
    labelled_docs = docs.select("doc_id", column).join(broadcast(sampled), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.min(column).alias(column))
