"""Exactly-once streaming ingestion of rating lines and events into append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from halfstar.functions.scale import is_valid_rating
from halfstar.operators.joins import lookup_join
from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, TotalsTable
from halfstar.sources.dataset import (
    RATING_SCHEMA,
    SCHEMAS,
    Dataset,
    select_movie_attributes,
)
from halfstar.sources.lines import parse_valid_ratings, get_rejected_ratings
from halfstar.sources.tables import Store
from halfstar.streaming.runner import (
    process_available_batches,
    deduplicate_events,
    with_materialized_batch,
)

_ACCEPTED_SCHEMA = f"line_id BIGINT, file_name STRING, {RATING_SCHEMA}"
_REJECTED_SCHEMA = f"{SCHEMAS['rating_lines']}, reason STRING"
_FILE_STATS_SCHEMA = (
    "file_name STRING, n_accepted BIGINT, n_rejected BIGINT, rating_sum DOUBLE"
)
_FACTS_SCHEMA = (
    f"event_id BIGINT, {RATING_SCHEMA}, title STRING, genres STRING, release_year INT"
)


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming rating lines, store valid ones, quarantine the rest and update file stats.

    Returns one row of ``file_name, n_accepted, n_rejected, rating_sum`` per file, for
    reconciliation against the upstream source.
    """
    store = Store(spark, output_dir)
    ratings_table = AppendTable(spark, store.path("ingested_ratings"), _ACCEPTED_SCHEMA)
    quarantine_table = AppendTable(
        spark, store.path("quarantine/ingested_lines"), _REJECTED_SCHEMA
    )
    file_stats_table = TotalsTable(
        spark, store.path("file_tallies"), _FILE_STATS_SCHEMA, ["file_name"]
    )

    def ingest_batch(batch_id: int, batch_df: DataFrame) -> None:
        accepted_df, rejected_df = run_concurrently(
            spark,
            lambda: ratings_table.write(
                batch_id, parse_valid_ratings(batch_df, "line_id", "file_name")
            ),
            lambda: quarantine_table.write(batch_id, get_rejected_ratings(batch_df)),
        )
        by_file = accepted_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).groupBy("file_name")
        file_stats_df = by_file.agg(
            count("rating").alias("n_accepted"),
            count("reason").alias("n_rejected"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
        )
        file_stats_table.write(batch_id, file_stats_df)

    lines_df = Dataset(spark, data_dir).stream("rating_lines", files_per_batch)
    process_available_batches(lines_df, store, "ingest_lines", ingest_batch)
    return file_stats_table.read()


def stream_enrich_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich valid events with movie title, genres and year, and append them to a fact table.

    Returns the fact table. Events are deduplicated by id and invalid events are quarantined.
    Distinct events for the same user and movie are all kept.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    fact_table = AppendTable(spark, store.path("event_facts"), _FACTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, store.path("quarantine/events"), SCHEMAS["rating_events"]
    )
    movies_df = select_movie_attributes(dataset.movies, "title")

    def enrich_batch(batch_id: int, batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: fact_table.write(
                batch_id,
                lookup_join(batch_df.filter(is_valid_rating()), movies_df, "item_id"),
            ),
            lambda: quarantine_table.write(
                batch_id, batch_df.filter(~is_valid_rating())
            ),
        )

    events_df = deduplicate_events(dataset.stream("rating_events", files_per_batch))
    process_available_batches(
        events_df, store, "enrich_ratings", with_materialized_batch(spark, enrich_batch)
    )
    return fact_table.read()
