"""Jobs that create, save and reuse holdout splits."""

import hashlib
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    isnull,
    lit,
    size,
    zeroifnull,
)

from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.splitting import (
    HOLDOUT_SHARE,
    VALIDATION_SEED,
    assign_three_way_split,
    assign_holdout_split,
    is_holdout_by_hash,
    require_known_ids,
    stratified_sample,
)
from halfstar.operators.tallies import (
    distinct_count,
    rollup_agg_exprs,
    rating_agg_exprs,
    tally,
    with_mean_and_sd,
)
from halfstar.plans.ingest import parse_archives
from halfstar.plans.profile import compute_quick_facts
from halfstar.sources.buckets import BucketLayout, transform_per_key
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store, Table, TableSet

HOLDOUT_SPLITS = ("dev", "validation")
HOLDOUT_TABLES = "holdout"


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = HOLDOUT_SHARE,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Flag an exact fraction of each rating quartile as holdout.

    Stratification preserves the rating distribution in the holdout. Returns one row per rating with
    ``stratum`` and ``held`` columns. The sample is deterministic for a given input and seed.
    """
    return stratified_sample(Dataset(spark, data_dir).history, share, seed)


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = HOLDOUT_SHARE,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Flag roughly ``share`` of each rating value as holdout, in one pass without a shuffle.

    Use this when exact split sizes do not matter. All ratings for a user-item pair go to the same
    split, and assignments remain stable as the history grows.
    """
    return Dataset(spark, data_dir).history.withColumn(
        "held", is_holdout_by_hash(share, seed)
    )


def holdout_with_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = HOLDOUT_SHARE,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Split off a validation set whose users and movies all appear in the dev set.

    This lets a model trained on dev score every validation row. Returns one row per rating with its
    ``split`` and a ``returned`` flag for sampled rows that were reassigned to dev.
    """
    return assign_holdout_split(Dataset(spark, data_dir).history, share, seed)


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign ratings to train, test or validation and write them partitioned by split.

    Validation is split off as in ``holdout_with_repair`` and reserved for final evaluation. A tenth
    of the remainder becomes the test set, used for model selection.
    """
    splits = assign_three_way_split(Dataset(spark, data_dir).history)
    return Store(spark, output_dir).table("splits").write(splits, partition_by="split")


def prepare_holdout_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest zip archives into dev and validation tables enriched with title and genres.

    Unreadable archives and lines are quarantined. A rerun replaces both tables together. The tables
    are bucketed by user so downstream per-user aggregations avoid a shuffle.
    """
    store = Store(spark, output_dir)
    ratings, movies = parse_archives(Dataset(spark, data_dir).archives(), store)
    tables = _build_holdout_tables(ratings, movies)
    saved = store.table_set(HOLDOUT_TABLES).write(tables, _user_bucket_spec(ratings))
    dev, validation = (
        saved[split].withColumn("split", lit(split)) for split in HOLDOUT_SPLITS
    )
    return dev.union(validation)


def load_or_prepare_holdout(dataset: Dataset, store: Store) -> TableSet:
    """Return the saved dev and validation tables, building them from the archives if missing."""
    tables = store.table_set(HOLDOUT_TABLES)
    if not tables.exists():
        prepare_holdout_tables(dataset.spark, dataset.folder, store.folder)
    return tables


def obtain_holdout_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or build the history's dev and validation tables and return summary statistics for each.

    ``origin`` is 'session' (existing view), 'saved' (written by an earlier run) or 'built'. Both
    tables are registered as temporary views, named by ``session_view_name``.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    write_split = _make_history_split_writer(dataset)

    def summarize_split(split: str) -> DataFrame:
        df, origin = get_or_build_table(store, split, partial(write_split, split))
        return df.agg(
            count("*").alias("n_rows"), F.sum("rating").alias("total")
        ).select(
            lit(split).alias("split"),
            lit(origin).alias("origin"),
            "n_rows",
            distinct_count(df, "user_id").alias("n_users"),
            distinct_count(df.dropna(subset="title"), "title").alias("n_titles"),
            zeroifnull("total").alias("rating_sum"),
        )

    return summarize_split("dev").union(summarize_split("validation"))


def dev_quick_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a single row of summary statistics for the history's saved dev table.

    Computes the same metrics as ``quick_facts`` using the saved titles and genres. Validation
    ratings are excluded. The table is built only if it is missing from ``output_dir``.
    """
    dev = _get_dev_table(spark, data_dir, output_dir).read()
    return compute_quick_facts(dev, dev.select("item_id", "title", "genres").distinct())


def dev_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-user statistics from the history's saved dev table.

    Returns each user's rating, movie and genre string counts, and rating mean and standard
    deviation. The table is built only if it is missing from ``output_dir``. It is bucketed by user,
    so every run aggregates without a shuffle, except for hot keys.
    """

    def aggregate_bucketed(dev: DataFrame) -> DataFrame:
        """Collect sets one user at a time, so a task never holds all its users' movies."""
        n_items = size(collect_set("item_id")).cast("long")
        n_genres = size(collect_set("genres")) + F.max(isnull("genres").cast("long"))
        counts = n_items.alias("n_items"), n_genres.alias("n_genres")
        return with_mean_and_sd(
            dev.groupBy("user_id").agg(*rating_agg_exprs(), *counts)
        )

    def aggregate_hot_keys(dev: DataFrame) -> DataFrame:
        """Aggregate in stages to spread users too large for one bucket across tasks."""
        by_user_genre = tally(dev, "user_id", "genres", "item_id").groupBy(
            "user_id", "genres"
        )
        by_user = by_user_genre.agg(
            *rollup_agg_exprs(), count("*").alias("n_items")
        ).groupBy("user_id")
        counts = F.sum("n_items").alias("n_items"), count("*").alias("n_genres")
        return with_mean_and_sd(by_user.agg(*rollup_agg_exprs(), *counts))

    bucketed, *hot_key_parts = _get_dev_table(spark, data_dir, output_dir).parts()
    return reduce(
        DataFrame.union,
        map(aggregate_hot_keys, hot_key_parts),
        aggregate_bucketed(bucketed),
    )


def dev_user_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    user_id: int | None = None,
) -> DataFrame:
    """Read one user's rows from the history's saved dev table using bucket pruning.

    ``user_id`` defaults to the user with the most rows, with ties broken by lowest ID.
    """
    table = _get_dev_table(spark, data_dir, output_dir)
    if user_id is None:
        user_counts = transform_per_key(
            table.parts(), lambda dev: dev.groupBy("user_id").count()
        )
        user_id, _ = user_counts.orderBy(desc("count"), "user_id").first() or (None, 0)
    return table.read().filter(col("user_id") == lit(user_id))


def get_or_build_table(
    store: Store, name: str, build: Callable[[Table], DataFrame]
) -> tuple[DataFrame, str]:
    """Return a table and its origin, trying the session view, then the store, then ``build``."""
    view_name = session_view_name(store, name)
    table = store.table(name)
    if store.spark.catalog.tableExists(view_name):
        return store.spark.table(view_name), "session"
    df, origin = (table.read(), "saved") if table.exists() else (build(table), "built")
    df.createTempView(view_name)
    return df, origin


def session_view_name(store: Store, name: str) -> str:
    """Return a table's temporary view name, with a path hash to avoid collisions across folders."""
    return f"{name}_{hashlib.sha256(store.path(name).encode()).hexdigest()[:16]}"


def _get_dev_table(spark: SparkSession, data_dir: str, output_dir: str | None) -> Table:
    table = Store(spark, output_dir).table("dev")
    if not table.exists():
        _make_history_split_writer(Dataset(spark, data_dir))("dev", table)
    return table


def _make_history_split_writer(dataset: Dataset) -> Callable[[str, Table], DataFrame]:
    """Return a function that writes one split of the history, sampling the holdout at most once."""
    get_tables = cache(lambda: _build_holdout_tables(dataset.history, dataset.movies))
    get_bucket_spec = cache(lambda: _user_bucket_spec(dataset.history))
    return lambda split, table: table.write(
        get_tables()[split], buckets=get_bucket_spec()
    )


def _build_holdout_tables(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    splits = assign_holdout_split(ratings)
    require_known_ids(splits)
    split_dfs = {name: splits.filter(col("split") == name) for name in HOLDOUT_SPLITS}
    # Detect hot keys on the unsplit ratings; profiling a split would hash every rating again.
    key_profile = KeyProfile(ratings, "item_id")
    return {
        name: lookup_join(
            df.select(*ratings.columns), movies, "item_id", profile=key_profile
        )
        for name, df in split_dfs.items()
    }


def _user_bucket_spec(ratings: DataFrame) -> BucketLayout:
    return BucketLayout.for_rows(ratings, ["user_id"], then_by=["item_id"])
