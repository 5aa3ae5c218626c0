"""Jobs on the persisted dev split, built from the zip archives, with validation held out."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    stddev,
    struct,
    when,
)

from halfstar.functions.columns import rmse, unpivot_values
from halfstar.functions.films import MAIN_GENRES, release_year
from halfstar.functions.times import calendar_periods, rating_day
from halfstar.operators.evaluation import (
    BLEND_PERCENTS,
    compute_box_plot_stats,
    evaluate_with_blends,
)
from halfstar.operators.features import FEATURES
from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.operators.predictor import RatingPredictor
from halfstar.operators.ranking import CountRanks
from halfstar.operators.regression import INTERCEPT
from halfstar.operators.tallies import (
    rollup_agg_exprs,
    tally,
    with_mean,
    with_mean_and_sd,
)
from halfstar.plans.popularity import TITLE_HEAD_SIZES, USER_HEADS
from halfstar.plans.profile import PREVIEW_ROWS
from halfstar.plans.splits import load_or_prepare_holdout
from halfstar.plans.study import load_or_fit_study
from halfstar.session import run_concurrently
from halfstar.sources.buckets import transform_per_key
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize, create_local_dataframe

_KEY = ("section", "label")


def explore_dev_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the saved dev table, building it from the archives if missing from ``output_dir``.

    Returns one row per ``section`` and ``label`` that has ratings, with the rating count, exact
    distinct user and movie counts, mean and standard deviation. Sections are those of
    ``exploration_report``, plus 'tag' (see ``genre_tag_stats``) and 'title_cohort' and
    'user_cohort' (see ``title_head_tail``). A cohort's mean and standard deviation are computed
    over its members' mean ratings. The output table is partitioned by section.
    """
    store = Store(spark, output_dir)
    parts = load_or_prepare_holdout(Dataset(spark, data_dir), store).parts("dev")
    dev, by_user = reduce(DataFrame.union, parts), transform_per_key(
        parts, lambda df: tally(df, "user_id")
    )
    titles, users, _ = run_concurrently(
        spark,
        lambda: _assign_cohorts(
            tally(dev, "title"), "title", "title_cohort", TITLE_HEAD_SIZES
        ),
        lambda: _assign_cohorts(by_user, "user_id", "user_cohort", USER_HEADS),
        lambda: store.table("dev_preview").write(
            dev.orderBy(*RATING_COLUMNS).limit(PREVIEW_ROWS)
        ),
    )
    joined = lookup_join(
        dev, titles.select("title", col("cohorts").alias("of_title")), "title"
    )
    joined = lookup_join(
        joined, users.drop("mean_rating"), "user_id", profile=KeyProfile(dev, "user_id")
    )
    tags = _conditional_labels(
        "tag", {tag: col("genres").contains(tag) for tag in MAIN_GENRES}
    )
    labels = concat(_single_value_labels(), tags, "of_title", "cohorts")
    labelled = joined.select(inline(labels), "user_id", "item_id", "rating")

    # Replace two distinct counts with separate aggregations that each combine map-side.
    by_item = tally(labelled, *_KEY, "item_id").groupBy(*_KEY)
    by_user = labelled.select(*_KEY, "user_id").distinct().groupBy(*_KEY)
    members = [df.select(inline("cohorts"), "mean_rating") for df in (titles, users)]
    by_member = reduce(DataFrame.union, members).groupBy(*_KEY)
    parts = [
        with_mean_and_sd(by_item.agg(*rollup_agg_exprs(), count("*").alias("n_items"))),
        by_user.agg(count("*").alias("n_users")),
        by_member.agg(
            avg("mean_rating").alias("mean"), stddev("mean_rating").alias("sd")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    is_cohort = F.max("mean").isNotNull()
    report = combined.groupBy(*_KEY).agg(
        *[F.max(name).alias(name) for name in ("n_ratings", "n_users", "n_items")],
        when(is_cohort, F.max("mean"))
        .otherwise(F.max("mean_rating"))
        .alias("mean_rating"),
        when(is_cohort, F.max("sd")).otherwise(F.max("sd_rating")).alias("sd_rating"),
    )
    return store.table("dev_report").write(report, partition_by="section")


def diagnose_study_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute diagnostics for the model saved by ``train_and_validate`` on its saved test split.

    The splits and model are built from the archives only if missing from ``output_dir``. Returns
    one row per ``section``, ``label`` and ``measure``: 'blend' has each blend's RMSE; 'term' has
    each coefficient's significance test and contribution to the mean prediction; 'rating' has box
    plot statistics and residuals of the unclamped predictions per actual rating. Also writes the
    scored rows.
    """
    store = Store(spark, output_dir)
    tables = load_or_fit_study(Dataset(spark, data_dir), store)
    terms, test = tables.read("terms", "test").values()
    predictions = materialize(RatingPredictor.load(tables).score(test))
    residual = (col("rating") - col("prediction")).alias("residual")
    scored = predictions.dropna(subset="prediction")
    scored = scored.select(*RATING_COLUMNS, *FEATURES, "prediction", residual)
    blends, box_stats, feature_means, _ = run_concurrently(
        spark,
        lambda: evaluate_with_blends(predictions, {}),
        lambda: compute_box_plot_stats(
            scored, "rating", "prediction"
        ).withColumnRenamed("n_rows", "n_scored"),
        scored.agg(*[avg(name).alias(name) for name in FEATURES]).first,
        lambda: store.table("test_predictions").write(scored),
    )

    blend_rmses = [(pct, blends[pct].rmse) for pct in BLEND_PERCENTS]
    term_means = {INTERCEPT: 1.0, **feature_means.asDict()}
    term_mean = coalesce(
        *[when(col("term") == term, mean) for term, mean in term_means.items()]
    )
    errors = scored.groupBy("rating").agg(
        avg("residual").alias("mean_residual"), rmse(col("prediction")).alias("rmse")
    )
    sections = {
        "blend": create_local_dataframe(
            spark, blend_rmses, "beta_pct INT, rmse DOUBLE"
        ),
        "term": terms.drop("n_rows").withColumn(
            "contribution", col("estimate") * term_mean
        ),
        "rating": box_stats.join(errors, "rating"),
    }
    metrics = reduce(
        DataFrame.union, (_unpivot_metrics(*section) for section in sections.items())
    )
    return store.table("diagnostics").write(metrics)


def _assign_cohorts(
    tallies: DataFrame, key: str, section: str, heads: Sequence[int]
) -> DataFrame:
    """Return the ``mean_rating`` and array of ``cohorts`` labels for each title or user."""
    members = materialize(with_mean(tallies))
    cohorts = _conditional_labels(section, CountRanks.of(members).cohorts(heads))
    return members.select(key, "mean_rating", cohorts.alias("cohorts"))


def _single_value_labels() -> Column:
    """Build an array of labels for the sections that have exactly one label per rating."""
    labels = {
        "overall": lit("all"),
        "rating": col("rating"),
        "title": col("title"),
        "user": col("user_id"),
        "genres": col("genres"),
        "release_year": release_year(),
    } | {
        f"rating_{unit}": period
        for unit, period in calendar_periods(rating_day()).items()
    }
    return array(*[_label_struct(section, label) for section, label in labels.items()])


def _conditional_labels(section: str, conditions: Mapping[str, Column]) -> Column:
    labels = [
        when(cond, _label_struct(section, lit(label)))
        for label, cond in conditions.items()
    ]
    return array_compact(array(*labels))


def _label_struct(section: str, label: Column) -> Column:
    return struct(lit(section).alias("section"), label.cast("string").alias("label"))


def _unpivot_metrics(section: str, metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per label and metric, using the first column as the label."""
    label, *metric_cols = metrics.columns
    values = unpivot_values(
        {name: col(name).cast("double") for name in metric_cols}, "measure", "value"
    )
    labelled = metrics.select(_label_struct(section, col(label)).alias("key"), values)
    return labelled.select("key.*", "measure", "value")
