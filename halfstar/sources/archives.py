"""Read text members of zip archives as numbered lines.

Python only handles decompression. It passes blocks of complete lines to Spark, which distributes
and splits them. An unusually large member therefore occupies a single task only while it is being
decompressed, and is never fully loaded into memory.

``unpack_files`` reads archives of any size directly from storage. ``unpack`` reads small archives
from a binary column. Both produce the same lines and reject the same archives.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    posexplode,
    split,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import with_row_number
from halfstar.sources.sizes import size_of
from halfstar.sources.storage import open_seekable
from halfstar.sources.workspace import materialize, create_local_dataframe

# Names of the archive members containing the ratings and the movie catalogue.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)

BLOCK_CHARACTERS = 1 << 18
# Maximum amount of text buffered in memory per archive while its checksums are verified.
MAX_BUFFERED_BYTES = 16 << 20
# Target split size. Members this large get their own task; smaller ones are packed up to this size.
TASK_BYTES = 64 << 20

# Small row groups let one task's decompressed output be parsed in parallel.
_ROW_GROUP_BYTES = 8 << 20
_BLOCKS_PER_BATCH = 32
_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("problem", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)
# A split covers the entries ``[start, stop)`` of an archive's central directory.
_SPLIT_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("problem", pa.string()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
        ("n_bytes", pa.float64()),
    ]
)
# Exceptions that zipfile can raise on unreadable input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class UnpackedArchives:
    """Selected archive members, decompressed once and stored as text blocks."""

    blocks: DataFrame

    def lines(self, member_name: str | None = None) -> DataFrame:
        """Return ``archive_id, member, line_no, raw_line``, optionally filtered by member name."""
        blocks = self.blocks.where(col("problem").isNull())
        if member_name is not None:
            blocks = blocks.where(substring_index("member", "/", -1) == member_name)
        lines = blocks.select(
            "*", posexplode(split("text", "\n")).alias("offset", "raw_line")
        )
        line_no = (col("first_line_no") + col("offset")).alias("line_no")
        return lines.select("archive_id", "member", line_no, "raw_line")

    def unreadable(self) -> DataFrame:
        """Return ``archive_id, file_name, problem`` for missing or corrupt archives."""
        errors = self.blocks.where(col("problem").isNotNull())
        return errors.select("archive_id", "file_name", "problem")


def unpack(
    archives: DataFrame, member_names: Collection[str] = MEMBERS
) -> UnpackedArchives:
    """Decompress the members matching ``member_names``, at any depth, from each archive.

    ``archives`` must have ``archive_id, file_name, zip_bytes``. An archive with any corruption
    yields no lines. Text is decoded as UTF-8 with invalid bytes replaced, and LF, CRLF and CR are
    all treated as line endings.
    """
    df = archives.select("archive_id", "file_name", "zip_bytes")
    n_cores = archives.sparkSession.sparkContext.defaultParallelism
    if len(archives.inputFiles()) < n_cores:
        df = df.repartition(n_cores, "archive_id")
    blocks = _flat_map_archives(
        df, partial(_read_in_memory_blocks, member_names), _BLOCK_SCHEMA
    )
    repartitioned = blocks.repartition("archive_id", "member", "first_line_no")
    return UnpackedArchives(materialize(repartitioned))


def unpack_files(
    spark: SparkSession, path: str, member_names: Collection[str] = MEMBERS
) -> UnpackedArchives:
    """Like ``unpack``, but read files from a path or glob, assigning 1-based IDs in path order.

    One job reads the central directories, and a second decompresses the members in parallel,
    largest first. Each task seeks to its members and streams them to shared storage, so member size
    is not limited by memory or local disk. A checksum can only be verified once a member is fully
    read, so blocks from corrupt archives are filtered out afterwards.
    """
    # Use Spark's file listing because a scan would skip empty files.
    paths = sorted(
        map(unquote, spark.read.format("binaryFile").load(path).inputFiles())
    )
    n_cores = spark.sparkContext.defaultParallelism
    files = create_local_dataframe(
        spark, enumerate(paths, start=1), "archive_id BIGINT, file_name STRING"
    )
    splits = materialize(
        _flat_map_archives(files, partial(_shares, TASK_BYTES), _SPLIT_SCHEMA)
    )
    # Cap each split at one task, which also guards against forged sizes in the central directory.
    task_load = splits.agg(F.sum(least(col("n_bytes") / TASK_BYTES, lit(1.0)))).first()[
        0
    ]
    n_tasks = max(min(size_of(splits).n_rows, n_cores + int(task_load or 0)), 1)
    partition_id = (col("position") - 1) % n_tasks
    assigned = with_row_number(splits, [desc("n_bytes")]).repartitionById(
        n_tasks, partition_id.cast("int")
    )
    blocks = _flat_map_archives(
        assigned, partial(_read_split_blocks, member_names), _BLOCK_SCHEMA
    )
    blocks = materialize(blocks, **{"parquet.block.size": _ROW_GROUP_BYTES})

    errors = blocks.where(col("problem").isNotNull()).groupBy("archive_id", "file_name")
    corrupt_archives = materialize(errors.agg(F.min("problem").alias("problem")))
    if not size_of(corrupt_archives).n_rows:
        return UnpackedArchives(blocks)
    valid_blocks = lookup_join(blocks, corrupt_archives, "archive_id", "left_anti")
    return UnpackedArchives(
        valid_blocks.unionByName(corrupt_archives, allowMissingColumns=True)
    )


def _flat_map_archives(
    rows: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over archive rows. If a read fails, the row's last record has the error."""

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            metadata = {"archive_id": row["archive_id"], "file_name": row["file_name"]}
            try:
                yield from (metadata | record for record in func(row))
            except _CORRUPT_ARCHIVE_ERRORS as error:
                yield metadata | {"problem": f"{type(error).__name__}: {error}"}

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_records(batches), _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _read_in_memory_blocks(member_names: Collection[str], row: dict) -> Iterable[dict]:
    """Verify all checksums, then return blocks. Text too large to buffer is decompressed twice."""
    if row["zip_bytes"] is None:
        return [{"problem": "no content"}]
    archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
    selected = _find_matching_entries(archive, member_names)
    verified = set()
    blocks = (
        block
        for entry in selected
        for block in _read_member_blocks(archive, entry.filename)
    )
    if sum(entry.file_size for entry in selected) <= MAX_BUFFERED_BYTES:
        blocks, verified = list(blocks), set(selected)
    for entry in archive.infolist():
        if entry not in verified:
            _verify_checksum(archive, entry)
    return blocks


def _shares(task_bytes: int, row: dict) -> Iterator[dict]:
    """Yield an archive's splits, each covering one large member or consecutive small ones."""
    with open_seekable(row["file_name"]) as file:
        sizes = [entry.file_size for entry in zipfile.ZipFile(file).infolist()]
    start, n_bytes = 0, 0.0
    for index, size in enumerate(sizes):
        if index > start and n_bytes + size > task_bytes:
            yield {"start": start, "stop": index, "n_bytes": n_bytes}
            start, n_bytes = index, 0.0
        n_bytes += size
    yield {"start": start, "stop": len(sizes), "n_bytes": n_bytes}


def _read_split_blocks(member_names: Collection[str], share: dict) -> Iterator[dict]:
    if share["problem"] is not None:
        yield {"problem": share["problem"]}
        return
    with open_seekable(share["file_name"]) as file:
        archive = zipfile.ZipFile(file)
        selected = set(_find_matching_entries(archive, member_names))
        for entry in archive.infolist()[share["start"] : share["stop"]]:
            if entry in selected:
                yield from _read_member_blocks(archive, entry.filename)
            else:
                _verify_checksum(archive, entry)


def _find_matching_entries(
    archive: zipfile.ZipFile, names: Collection[str]
) -> list[zipfile.ZipInfo]:
    """Return the entries whose basename is in ``names``, keeping the last entry for each path."""
    by_path = {entry.filename: entry for entry in archive.infolist()}
    return [
        entry for path, entry in by_path.items() if path.rpartition("/")[2] in names
    ]


def _verify_checksum(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with archive.open(entry) as member:
        while member.read(BLOCK_CHARACTERS):
            pass


def _read_member_blocks(archive: zipfile.ZipFile, path: str) -> Iterator[dict]:
    with io.TextIOWrapper(
        archive.open(path), encoding="utf-8", errors="replace"
    ) as member:
        line_no = 1
        while text := member.read(BLOCK_CHARACTERS) + member.readline():
            yield {
                "member": path,
                "first_line_no": line_no,
                "text": text.removesuffix("\n"),
            }
            line_no += text.count("\n")
