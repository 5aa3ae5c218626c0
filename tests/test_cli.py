import pytest

from halfstar import cli
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from tests.support import assert_rows_equal, setting, make_zip_archive


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())


def test_applies_options_and_writes_result_to_table_named_after_job(
    spark, sample_dir, tmp_path
):
    cli.main(
        ["rating_concentration", sample_dir, str(tmp_path), "--percents", "25", "100"]
    )
    result_df = Store(spark, tmp_path).table("rating_concentration").read()
    expected = [
        (entity, pct, pct == 100) for entity in ("item", "user") for pct in (25, 100)
    ]
    assert_rows_equal(
        result_df.selectExpr("entity", "pct", "n_needed = n_entities"), expected
    )


def test_passes_output_dir_to_job_that_writes_tables(spark, sample_dir, tmp_path):
    cli.main(["read_ratings", sample_dir, str(tmp_path)])
    assert Store(spark, tmp_path).table("parsed_ratings").exists()


def test_imports_zip_files_as_input_tables(spark, tmp_path):
    members = [
        ("x/ratings.dat", "1::2::3::4\nbad"),
        ("x/movies.dat", "2::Old (1990)::Drama"),
    ]
    (tmp_path / "a.zip").write_bytes(make_zip_archive(members))
    (tmp_path / "b.zip").write_bytes(
        make_zip_archive([("movies.dat", "2::New (1991)::Drama")])
    )
    cli.main(["import_files", f"{tmp_path}/data", "--archives", f"{tmp_path}/*.zip"])

    dataset = Dataset(spark, f"{tmp_path}/data")
    assert_rows_equal(
        dataset.archives().lines().groupBy("archive_id").count(), [(1, 3), (2, 1)]
    )
    assert_rows_equal(dataset.history, [(1, 2, 3.0, 4)])
    assert_rows_equal(dataset.movies, [(2, "New (1991)", "Drama")])


def test_import_archive_overwrites_tables_unless_archive_is_corrupt(spark, tmp_path):
    def run_import(ratings: str, n_truncated_bytes: int = 0) -> None:
        content = make_zip_archive(
            [("x/ratings.dat", ratings), ("x/movies.dat", "2::Old::A\n2::New::B")]
        )
        (tmp_path / "a.zip").write_bytes(content[: len(content) - n_truncated_bytes])
        cli.main(["import_archive", f"{tmp_path}/a.zip", f"{tmp_path}/out"])

    store = Store(spark, f"{tmp_path}/out")
    run_import("9::9::1::9")
    run_import("bad\n1::2::3::4\r1::2::3::4\n\n5::6::0.5::\n")
    with pytest.raises(ValueError, match="is damaged"):
        run_import("9::9::1::9", n_truncated_bytes=5)
    duplicate_rows = [(line_no, 1, 2, 3.0, 4, "New", "B") for line_no in (2, 3)]
    unmatched_row = (5, 5, 6, 0.5, None, None, None)
    assert_rows_equal(
        store.table("imported_ratings").read(), [*duplicate_rows, unmatched_row]
    )
    rejected_df = store.table("quarantine/archive_rating_lines").read()
    expected = [("x/ratings.dat", 1, "field_count"), ("x/ratings.dat", 4, "blank")]
    assert_rows_equal(rejected_df.select("member", "line_no", "reason"), expected)


def test_create_table_is_atomic_and_does_not_overwrite(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    lines_df = spark.range(3).selectExpr("id AS line_id", "'1::A::B' AS raw_line")
    with pytest.raises(Exception, match="stopped"):
        dataset.create(
            "movie_lines",
            lines_df.filter("assert_true(line_id < 2, 'stopped') IS NULL"),
        )
    dataset.create("movie_lines", lines_df)
    with pytest.raises(FileExistsError):
        dataset.create("movie_lines", lines_df)


def test_text_import_preserves_line_order_across_file_splits(spark, tmp_path):
    lines = [f"{movie_id}::Film::Drama" for movie_id in range(900)]
    (tmp_path / "a.dat").write_text("\n".join(lines[:100]))
    (tmp_path / "b.dat").write_text("\r\n".join(lines[100:]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        cli.main(
            ["import_files", f"{tmp_path}/data", "--movie-lines", f"{tmp_path}/*.dat"]
        )

    imported_rows = (
        Dataset(spark, f"{tmp_path}/data")
        .table("movie_lines")
        .orderBy("line_id")
        .collect()
    )
    assert [row.raw_line for row in imported_rows] == lines
    assert len({row.line_id for row in imported_rows}) == len(lines)
