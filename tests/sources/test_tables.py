from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, TotalsTable, UpsertTable
from halfstar.sources.tables import Store
from halfstar.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    create_local_dataframe,
)
from tests.support import assert_rows_equal

SCHEMA = "key STRING, n BIGINT"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path)


def make_failing_df(spark):
    """Return a DataFrame that fails partway through a write."""
    return spark.range(100).filter(assert_true(col("id") < 99, "stopped").isNull())


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, store):
    table = store.table("numbers")
    table.write(table.write(spark.range(3)).selectExpr("id * 2 AS id"))
    assert_rows_equal(table.read(), [(0,), (2,), (4,)])


def test_failed_write_preserves_previous_state(spark, store):
    table = store.table("numbers")
    with pytest.raises(Exception, match="stopped"):
        table.write(make_failing_df(spark))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.write(make_failing_df(spark))
    assert_rows_equal(table.read(), [(0,)])


@pytest.mark.parametrize("rows", [[("007", 1), (None, 2)], []])
def test_partitioned_table_preserves_schema(spark, store, rows):
    store.table("parts").write(
        create_local_dataframe(spark, rows, SCHEMA), partition_by="key"
    )
    assert store.table("parts").read().dtypes == [("key", "string"), ("n", "bigint")]
    assert_rows_equal(store.table("parts").read(), rows)


def test_table_set_is_overwritten_atomically(spark, store):
    tables = store.table_set("pair")
    tables.write({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="stopped"):
        tables.write({"a": spark.range(5), "b": make_failing_df(spark)})
    assert {name: df.count() for name, df in tables.read().items()} == {"a": 1, "b": 2}


def test_batch_writes_are_idempotent(spark, store):
    table = AppendTable(spark, store.path("log"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.write(batch_id, create_local_dataframe(spark, [("a", batch_id)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize(
    ("kind", "earlier", "final"),
    [
        (UpsertTable, [(None, 2), ("0", 2), ("1", 1)], [(None, 4), ("0", 4), ("1", 3)]),
        (
            TotalsTable,
            [(None, 3), ("0", 2), ("1", 1)],
            [(None, 10), ("0", 6), ("1", 4)],
        ),
    ],
)
def test_keyed_tables_merge_batches_across_snapshots(
    spark, store, kind, earlier, final
):
    table = kind(spark, store.path("keyed"), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.write(
            batch_id,
            create_local_dataframe(
                spark, [(None, batch_id), (str(batch_id % 2), batch_id)], SCHEMA
            ),
        )
    assert_rows_equal(table.read(), final)
    assert_rows_equal(table.read(before=3), earlier)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark, store):
    existing_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(existing_df))
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        stored_df = store.table("kept").write(scoped_df)
    assert files and not any(file.exists() for file in files)
    assert existing_df.count() == stored_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
