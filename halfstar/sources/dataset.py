"""The input tables of a rating service, read with explicit schemas."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.films import release_year
from halfstar.functions.scale import is_valid_rating
from halfstar.sources.archives import UnpackedArchives, unpack
from halfstar.sources.files import Folder

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "rating_events": f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT",
    "rating_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "movie_lines": "line_id BIGINT, raw_line STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
    "archive_blocks": (
        "archive_id BIGINT, file_name STRING, problem STRING, "
        "member STRING, first_line_no BIGINT, text STRING"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """A folder of tables, each stored as a ``NAME.parquet`` file or folder of part files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def create(self, name: str, df: DataFrame) -> None:
        """Write a table to a staging path, then publish it. The table must not already exist."""
        folder = Folder(self.spark, self.folder)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        if folder.contains(f"{name}.parquet"):
            raise FileExistsError(f"{self.folder} already has the table {name}")
        df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
            f"{self.folder}/{staging_name}"
        )
        folder.publish(staging_name, f"{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file but accepts a glob matching it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def archives(self) -> UnpackedArchives:
        """Unpack ``rating_archives``, falling back to the blocks imported from archive files."""
        if Folder(self.spark, self.folder).contains("rating_archives.parquet"):
            return unpack(self.table("rating_archives"))
        return UnpackedArchives(self.table("archive_blocks"))

    @property
    def history(self) -> DataFrame:
        """The valid rows of ``ratings``, without deduplication."""
        return self.table("ratings").filter(is_valid_rating())

    @property
    def probe(self) -> DataFrame:
        """The valid rows of ``probe_ratings``, used for model evaluation."""
        return self.table("probe_ratings").filter(is_valid_rating())

    @property
    def movies(self) -> DataFrame:
        """The catalogue: one row per movie with its title and genre string."""
        return self.table("movies")

    @property
    def films(self) -> DataFrame:
        """The movie attributes used by the models: ``item_id, genres, release_year``."""
        return select_movie_attributes(self.movies)


def select_movie_attributes(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``item_id``, ``extra_cols``, ``genres`` and ``release_year`` from the catalogue.

    The year is extracted here so it is parsed once per movie rather than once per rating.
    """
    return movies.select(
        "item_id", *extra_cols, "genres", release_year().alias("release_year")
    )
