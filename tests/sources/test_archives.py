import io
import tracemalloc
import zipfile

import numpy as np
import pytest

from halfstar.sources import archives, storage
from halfstar.sources.archives import (
    BLOCK_CHARACTERS,
    MAX_BUFFERED_BYTES,
    unpack,
    unpack_files,
)
from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_rows_equal, make_zip_archive


@pytest.fixture(params=["cells", "files"])
def unpacked(request, tmp_path):
    """Return a function that unpacks archives, numbered from 1, from a binary column or from files."""

    def unpack_from_column(spark, *contents):
        rows = [
            (archive_id, "upload.zip", content)
            for archive_id, content in enumerate(contents, 1)
        ]
        return unpack(create_local_dataframe(spark, rows, SCHEMAS["rating_archives"]))

    def unpack_from_files(spark, *contents):
        for index, content in enumerate(contents):
            (tmp_path / f"100% of upload {index:04}.zip").write_bytes(content or b"")
        return unpack_files(spark, str(tmp_path))

    return unpack_from_column if request.param == "cells" else unpack_from_files


def test_only_lf_crlf_and_cr_are_line_terminators(spark, unpacked):
    text = "﻿a\r\n\rb \x0b c\n\n".encode() + b"caf\xe9\r"
    lines = unpacked(
        spark, make_zip_archive([("x/movies.dat", text), ("ratings.dat", "")])
    ).lines()
    expected = ["﻿a", "", "b \x0b c", "", "caf�"]
    assert_rows_equal(
        lines,
        [(1, "x/movies.dat", n, line) for n, line in enumerate(expected, start=1)],
    )


def test_reads_last_duplicate_member_and_ignores_unmatched_names(spark, unpacked):
    members = [("ratings.dat", "old"), ("ratings.dat", "new"), ("old_ratings.dat", "x")]
    with pytest.warns(UserWarning, match="Duplicate name"):
        archive = make_zip_archive(
            [*members, ("RATINGS.DAT", "x"), ("ratings.dat/note", "x")]
        )
    assert_rows_equal(unpacked(spark, archive).lines(), [(1, "ratings.dat", 1, "new")])


def test_line_numbers_are_consecutive_across_blocks(spark, unpacked):
    lines = ["" if line_no % 7 == 0 else str(line_no) for line_no in range(1, 150_000)]
    lines[1000] = "x" * 3 * BLOCK_CHARACTERS
    result = (
        unpacked(spark, make_zip_archive([("ratings.dat", "\r\n".join(lines))]))
        .lines()
        .toArrow()
    )
    assert result.sort_by("line_no")["raw_line"].to_pylist() == lines
    assert sorted(result["line_no"].to_pylist()) == list(range(1, 150_000))


def test_any_corruption_marks_entire_archive_unreadable(spark, unpacked):
    valid = make_zip_archive(
        [("ratings.dat", "1::2::3::4"), ("README.txt", "hello")], zipfile.ZIP_STORED
    )
    # These archives are intentionally corrupt.
    corrupt = [
        None,
        b"",
        valid.replace(b"hello", b"jello"),
        *(valid[:n] for n in range(len(valid))),
    ]
    result = unpacked(spark, valid, *corrupt)
    assert_rows_equal(result.lines(), [(1, "ratings.dat", 1, "1::2::3::4")])
    assert result.unreadable().count() == len(corrupt)


def test_member_exceeding_buffer_limit_is_read_and_validated(spark, unpacked):
    n_lines = MAX_BUFFERED_BYTES // 1000 + 1
    valid = make_zip_archive(
        [("ratings.dat", ("x" * 999 + "\n") * n_lines + "last")], zipfile.ZIP_STORED
    )
    # The second archive is intentionally corrupt in its last line.
    result = unpacked(spark, valid, valid.replace(b"last", b"lost"))
    assert_rows_equal(result.lines().groupBy("archive_id").count(), [(1, n_lines + 1)])
    assert_rows_equal(result.unreadable().select("archive_id"), [(2,)])


def test_single_byte_corruption_never_fails_job_or_alters_lines(spark, unpacked):
    valid = make_zip_archive([("ratings.dat", "1::2::3::4\n" * 9)])
    # Each archive has one byte intentionally inverted.
    corrupt = [
        valid[:n] + bytes([valid[n] ^ 0xFF]) + valid[n + 1 :] for n in range(len(valid))
    ]
    lines = unpacked(spark, *corrupt).lines().groupBy("archive_id", "raw_line").count()
    assert_rows_equal(lines.drop("archive_id").distinct(), [("1::2::3::4", 9)])


def test_large_members_are_decompressed_in_separate_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 1000)
    members = [(f"{year}/ratings.dat", f"{year}\n" * 400) for year in range(2001, 2006)]
    content = make_zip_archive(
        [*members, ("README.txt", "hello" * 400)], zipfile.ZIP_STORED
    )
    (tmp_path / "a.zip").write_bytes(content)
    # This copy is intentionally corrupt in a member that a different task validates.
    (tmp_path / "b.zip").write_bytes(content.replace(b"hello", b"jello", 1))
    result = unpack_files(spark, f"{tmp_path}/*.zip")
    expected = [(1, name, 400) for name, _ in members]
    assert_rows_equal(result.lines().groupBy("archive_id", "member").count(), expected)
    assert_rows_equal(result.unreadable().select("archive_id"), [(2,)])
    valid_blocks = unpack_files(spark, f"{tmp_path}/a.zip").blocks
    assert valid_blocks.selectExpr("input_file_name()").distinct().count() == len(
        members
    )


def test_reads_members_at_offsets_beyond_four_gigabytes(spark, tmp_path):
    with open(tmp_path / "a.zip", "wb") as file, zipfile.ZipFile(file, "w") as archive:
        archive.writestr("movies.dat", "near")
        # A sparse region simulates members that are never read, without using disk space.
        archive.start_dir = file.seek(5 << 30)
        archive.writestr("ratings.dat", "far")
    lines = unpack_files(spark, f"{tmp_path}/a.zip").lines()
    assert_rows_equal(
        lines, [(1, "movies.dat", 1, "near"), (1, "ratings.dat", 1, "far")]
    )


def test_task_does_not_load_entire_archive_or_member_into_memory(tmp_path):
    text = np.random.default_rng(0).bytes(24 << 20).hex("\n", 20)
    (tmp_path / "a.zip").write_bytes(
        make_zip_archive([("ratings.dat", text)], zipfile.ZIP_STORED)
    )
    input_split = {
        "file_name": f"file:{tmp_path}/a.zip",
        "problem": None,
        "start": 0,
        "stop": 1,
    }
    tracemalloc.start()
    n_read = sum(
        len(block["text"]) + 1
        for block in archives._read_split_blocks(["ratings.dat"], input_split)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_read == len(text) + 1 and peak_bytes < len(text) / 4


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    class UnreachableFile(io.BytesIO):
        def size(self) -> int:
            return 100

        def read_at(self, n_bytes: int, offset: int) -> bytes:
            raise OSError("timed out")

    with pytest.raises(storage.StorageError, match="timed out"):
        zipfile.ZipFile(io.BufferedReader(storage._RangeReader(UnreachableFile())))
    with pytest.raises(storage.StorageError, match="cannot open"):
        storage.open_seekable(f"file:{tmp_path}/gone.zip")
    assert not issubclass(storage.StorageError, archives._CORRUPT_ARCHIVE_ERRORS)
