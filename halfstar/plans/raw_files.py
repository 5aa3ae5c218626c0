"""Ingestion of raw zip archives and text files into a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft

from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import PARTITION_BIT, with_row_number
from halfstar.plans.ingest import parse_archives
from halfstar.sources.archives import unpack_files
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store


def import_files(
    spark: SparkSession,
    target_dir: str,
    *,
    archives: str | None = None,
    rating_lines: str | None = None,
    movie_lines: str | None = None,
) -> None:
    """Create input tables from raw files. Each source is a path or a glob pattern.

    Text extracted from archives is stored in ``archive_blocks`` and parsed into ``ratings`` and
    ``movies``. Text files are loaded into ``rating_lines`` and ``movie_lines``. Source files can be
    any size and are not needed after the import. Fails if a target table already exists.
    """
    dataset = Dataset(spark, target_dir)
    if archives:
        unpacked = unpack_files(spark, archives)
        dataset.create("archive_blocks", unpacked.blocks)
        ratings, movies = parse_archives(unpacked, Store(spark, target_dir))
        dataset.create("ratings", ratings)
        dataset.create("movies", movies)
    if rating_lines:
        dataset.create("rating_lines", read_text_lines(spark, rating_lines))
    if movie_lines:
        dataset.create("movie_lines", read_text_lines(spark, movie_lines))


def import_archive(
    spark: SparkSession, archive_path: str, output_dir: str | None = None
) -> DataFrame:
    """Import the ratings from one zip file of any size, joined with film titles and genres.

    One row per valid rating line, starting with its ``line_no`` in the archive member. Rejected
    lines are quarantined with their member and line number. A rerun overwrites the table. A corrupt
    archive raises an error so that it cannot overwrite a good import with an empty one.
    """
    store = Store(spark, output_dir)
    unpacked = unpack_files(spark, archive_path)
    if corrupt_file := unpacked.unreadable().first():
        raise ValueError(f"{corrupt_file.file_name} is damaged: {corrupt_file.problem}")
    ratings, movies = parse_archives(unpacked, store, "line_no")
    return store.table("imported_ratings").write(
        lookup_join(ratings, movies, "item_id")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, file_name, raw_line`` rows.

    Ids increase in read order but are not consecutive. Only Spark's file splits are sorted and
    numbered, not the individual lines.
    """
    block_cols = [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
    ]
    raw_text = spark.read.text(path)
    block_numbers = with_row_number(
        raw_text.select(*block_cols).distinct(), ["file_name", "start"], "block"
    )
    index_in_partition = monotonically_increasing_id() % (1 << PARTITION_BIT)
    lines = raw_text.select(
        *block_cols, index_in_partition.alias("index"), col("value").alias("raw_line")
    )
    line_id = (shiftleft("block", PARTITION_BIT) + col("index")).alias("line_id")
    return lookup_join(lines, block_numbers, ["file_name", "start"]).select(
        line_id, "file_name", "raw_line"
    )
