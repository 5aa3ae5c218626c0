"""Single-pass evaluation of multiple predictors, and error distribution statistics."""

import math
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.columns import literal_array, rmse
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import with_row_number, with_group_row_number
from halfstar.operators.tallies import distinct_count
from halfstar.sources.workspace import materialize

# Candidate blend weights for the item mean, in percent.
BLEND_PERCENTS = tuple(range(10, 101, 5))
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Distance of the outlier bounds (Tukey fences) from Q1 and Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


class Score(NamedTuple):
    """A predictor's scored row count and RMSE (None if no rows were scored)."""

    n_scored: int
    rmse: float | None


def evaluate(
    df: DataFrame, predictions: Mapping[Hashable, Column]
) -> dict[Hashable, Score]:
    """Score each prediction column against ``rating``, ignoring null predictions."""
    scores = df.agg(*[struct(count(p), rmse(p)) for p in predictions.values()]).first()
    return {key: Score(*score) for key, score in zip(predictions, scores, strict=True)}


def evaluate_with_blends(
    df: DataFrame, predictions: Mapping[Hashable, Column]
) -> dict[Hashable, Score]:
    """Score ``predictions``, the 'user_mean' and 'item_mean' baselines, and blends of the two.

    Blends are keyed by the item mean's weight in percent. A blend's MSE is quadratic in that
    weight, so all blend scores are interpolated from three evaluated points.
    """
    user_mean = col("user_mean")
    item_mean = col("item_mean")
    baselines = {
        "user_mean": user_mean,
        50: (user_mean + item_mean) / 2,
        "item_mean": item_mean,
    }
    scores = evaluate(df, {**predictions, **baselines})
    user_mse, midpoint_mse, item_mse = (
        (scores[key].rmse or 0.0) ** 2 for key in baselines
    )
    n_scored = scores[50].n_scored
    quadratic_coef = 2 * (user_mse + item_mse - 2 * midpoint_mse)

    def score_blend(weight: float) -> Score:
        mse = (
            (1 - weight) * user_mse
            + weight * item_mse
            - weight * (1 - weight) * quadratic_coef
        )
        return Score(n_scored, math.sqrt(max(mse, 0.0)) if n_scored else None)

    return scores | {pct: score_blend(pct / 100) for pct in BLEND_PERCENTS}


def select_best_blend(scores: Mapping[Hashable, Score]) -> int:
    """Return the blend percentage with the lowest RMSE, breaking ties by lowest percentage."""
    return min(BLEND_PERCENTS, key=lambda pct: scores[pct].rmse or 0.0)


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Evaluate top-``k`` recommendations against distinct ``relevant`` user-item pairs.

    ``recommendations`` has ``user_id, place, item_id``. Returns one row with the number of users
    who have relevant items, their total hits, their mean precision, recall and NDCG, and the
    number of distinct items recommended to any user.
    """
    ideal_dcg = literal_array(
        list(accumulate(1 / math.log2(index + 2) for index in range(k)))
    )
    by_user = relevant.join(recommendations, ["user_id", "item_id"], "left").groupBy(
        "user_id"
    )
    by_user = by_user.agg(
        count("*").alias("n_liked"),
        count("place").alias("n_hits"),
        zeroifnull(F.sum(1 / log2(col("place") + 1))).alias("gain"),
    )
    return by_user.agg(
        count("*").alias("n_users"),
        zeroifnull(F.sum("n_hits")).alias("n_hits"),
        avg(col("n_hits") / k).alias("mean_precision"),
        avg(col("n_hits") / col("n_liked")).alias("mean_recall"),
        avg(col("gain") / ideal_dcg[least("n_liked", lit(k)) - 1]).alias("mean_ndcg"),
    ).withColumn("n_items", distinct_count(recommendations, "item_id"))


def compute_box_plot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact box plot statistics of a non-null column for groups of any size.

    Returns ``n_rows``, the linearly interpolated ``q1``, ``median`` and ``q3``, the extreme values
    on or within the outlier bounds as ``whisker_lo`` and ``whisker_hi``, and ``n_outliers``.
    """
    ranked = with_group_row_number(
        materialize(df.select(group_col, value_col)), group_col, [value_col]
    )
    in_bounds = col(value_col).between(*_outlier_bounds())
    return (
        lookup_join(ranked, _compute_quartiles(ranked, group_col, value_col), group_col)
        .groupBy(group_col, col("group_size").alias("n_rows"), *QUARTILES)
        .agg(
            F.min(when(in_bounds, col(value_col))).alias("whisker_lo"),
            F.max(when(in_bounds, col(value_col))).alias("whisker_hi"),
            count_if(~in_bounds).alias("n_outliers"),
        )
    )


def find_outliers(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the rows that ``compute_box_plot_stats`` counts as outliers.

    Adds ``fence``, the bound each row violates. Only the group and value columns are sorted.
    """
    df, (lower, upper) = materialize(df), _outlier_bounds()
    ranked = with_group_row_number(
        df.select(group_col, value_col), group_col, [value_col]
    )
    fence = when(col(value_col) < lower, lower).when(col(value_col) > upper, upper)
    with_quartiles = lookup_join(
        df, _compute_quartiles(ranked, group_col, value_col), group_col
    )
    return with_quartiles.filter(fence.isNotNull()).select(
        *df.columns, fence.alias("fence")
    )


def compute_top_shares(
    df: DataFrame, value_col: Column, percents: Sequence[int]
) -> DataFrame:
    """Compute the share of a non-null column's total contributed by its top ``pct`` percent of rows.

    Returns ``pct``, ``n_rows`` (rounded up), ``share`` and ``cutoff``, the smallest value included.
    """
    values = materialize(df.select(value_col.alias("value")))
    n_values = values.count()

    def aggregate_top_percent(pct: int) -> Column:
        n_rows = -(-n_values * pct // 100)
        top_value = when(col("position") <= n_rows, col("value"))
        return struct(
            lit(pct).alias("pct"),
            lit(n_rows).cast("long").alias("n_rows"),
            try_divide(F.sum(top_value), F.sum("value")).alias("share"),
            F.min(top_value).alias("cutoff"),
        )

    return with_row_number(values, [desc("value")]).agg(
        inline(array(*map(aggregate_top_percent, percents)))
    )


def _compute_quartiles(ranked: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute per-group quartiles from the output of ``with_group_row_number``."""

    def interpolate_quantile(q: float) -> Column:
        position = 1 + (col("group_size") - 1) * q
        lower = F.max(when(col("position") == floor(position), col(value_col)))
        upper = F.max(when(col("position") == ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position % 1)

    quartiles = [interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()]
    return materialize(ranked.groupBy(group_col).agg(*quartiles))


def _outlier_bounds() -> tuple[Column, Column]:
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return col("q1") - margin, col("q3") + margin
