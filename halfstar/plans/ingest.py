"""Jobs that ingest source archives and raw text lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid_rating
from halfstar.operators.joins import lookup_join
from halfstar.operators.merging import deduplicate_catalogue
from halfstar.session import run_concurrently
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, UnpackedArchives
from halfstar.sources.dataset import Dataset
from halfstar.sources.lines import (
    parse_valid_ratings,
    classify_ratings,
    parse_items,
    get_rejected_ratings,
)
from halfstar.sources.sizes import inherit_size_bound
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize


def read_zip_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the ratings and catalogue files in each archive as numbered lines.

    Missing or corrupt archives produce no lines and are recorded in the quarantine table.
    """
    archives = Dataset(spark, data_dir).archives()
    Store(spark, output_dir).quarantine("archives", archives.unreadable())
    return archives.lines()


def read_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rating lines, write them to a typed table and quarantine malformed lines.

    Returns one row of ``user_id, item_id, rating, ts`` per accepted line, including duplicates.
    Malformed lines never become all-null rows, so the accepted and quarantined counts sum to the
    input count. A line with an unparseable timestamp is accepted with a null ``ts``.
    """
    lines = Dataset(spark, data_dir).table("rating_lines")
    store = Store(spark, output_dir)
    ratings, _ = run_concurrently(
        spark,
        lambda: store.table("parsed_ratings").write(parse_valid_ratings(lines)),
        lambda: store.quarantine("rating_lines", get_rejected_ratings(lines)),
    )
    return ratings


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed rating lines with their source and first failed validation rule.

    The data provider can use this to fix the source file. ``reason`` is 'blank', 'field_count',
    'bad_user', 'bad_item', 'bad_rating' or 'off_scale'.
    """
    lines = Dataset(spark, data_dir).table("rating_lines")
    return Store(spark, output_dir).quarantine(
        "rating_lines", get_rejected_ratings(lines)
    )


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalogue lines into ID, title and genres, keeping lines with an invalid ID.

    Returns one row of ``line_id, item_id, title, genres`` per line. Duplicate movies are retained
    so that a downstream step can choose which record to keep.
    """
    return parse_items(Dataset(spark, data_dir).table("movie_lines")).drop("raw_line")


def join_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table of valid ratings with title and genres, and quarantine invalid ones.

    Returns one row per valid rating. Title and genres are null for movies not in the catalogue.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    facts, _ = run_concurrently(
        spark,
        lambda: store.table("facts").write(
            lookup_join(data.history, data.movies, "item_id")
        ),
        lambda: store.quarantine(
            "ratings", data.table("ratings").filter(~is_valid_rating())
        ),
    )
    return facts


def parse_archives(
    archives: UnpackedArchives, store: Store, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the archives into ratings and a catalogue, quarantining invalid input.

    Movies are deduplicated by keeping the last line in arrival order. ``passthrough_cols`` are
    copied from the raw lines as the leading columns of the ratings.
    """
    lines = archives.lines(RATINGS_MEMBER)
    items = parse_items(archives.lines(MOVIES_MEMBER))

    def parse_and_quarantine_ratings() -> DataFrame:
        classified = materialize(classify_ratings(lines, *passthrough_cols))
        rejected_lines = classified.filter("rejected IS NOT NULL").select("rejected.*")
        store.quarantine("archive_rating_lines", get_rejected_ratings(rejected_lines))
        return inherit_size_bound(
            classified, classified.filter("rating IS NOT NULL").drop("rejected")
        )

    ratings, catalogue, *_ = run_concurrently(
        store.spark,
        parse_and_quarantine_ratings,
        lambda: materialize(
            deduplicate_catalogue(items, ["archive_id", "member", "line_no"])
        ),
        lambda: store.quarantine("archives", archives.unreadable()),
        lambda: store.quarantine(
            "archive_movie_lines", items.filter("item_id IS NULL")
        ),
    )
    return ratings, catalogue
