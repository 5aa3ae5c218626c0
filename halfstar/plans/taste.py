"""PCA of the critical cohort's preferences, using user-genre and user-item matrices.

Both matrices have one row per cohort user. Each cell holds the user's mean rating, with missing
values imputed with the global mean. The matrices are centred by row and then by column.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
)

from halfstar.operators.cohort import MAX_MEAN, MIN_RANK_SHARE, Cohort
from halfstar.operators.evaluation import evaluate
from halfstar.operators.features import FEATURES, FeatureMeans
from halfstar.operators.joins import (
    KeyProfile,
    lookup_join,
    join_user_and_item,
    join_catalogue,
)
from halfstar.operators.matrices import SparseMatrix
from halfstar.operators.ordering import repeat_rows, with_row_number
from halfstar.operators.pca import Components, variances_above
from halfstar.operators.predictor import CENTRING_OFFSETS
from halfstar.operators.regression import Moments
from halfstar.operators.splitting import stratified_sample
from halfstar.session import run_concurrently
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize, create_local_dataframe

N_FACTORS = 13
FACTOR_TABLE = "user_factors"
# Typical loading ranges for the first two genre components; values outside them are extreme.
TYPICAL_LOADING_RANGES = {1: (-0.05, 0.075), 2: (-0.075, 0.05)}
# Components with an explained variance ratio at or below this threshold are omitted.
MIN_VARIANCE_SHARE = 1e-6

_COLUMNS_PER_TILE = 256
_VARIANCE_SCHEMA = (
    "component INT, sdev DOUBLE, variance_share DOUBLE, cumulative_share DOUBLE"
)


def critical_user_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    max_mean: float = MAX_MEAN,
    min_rank_share: float = MIN_RANK_SHARE,
) -> DataFrame:
    """Return the ratings of highly active, low-rating users, with each user's mean and rank.

    These users have the largest regression errors. Their mean rating is below ``max_mean``, and
    their rank by rating count exceeds ``min_rank_share`` times the maximum rank.
    """
    return Cohort.select(
        Dataset(spark, data_dir).history, max_mean, min_rank_share
    ).ratings


def user_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's dense user-genre matrix, imputed and row-centred, in long format.

    This exposes the genre PCA input for inspection or external tools, with one row per user and
    genre string rated by anyone in the cohort. ``observed`` is false for imputed cells.
    """
    data = Dataset(spark, data_dir)
    cohort = Cohort.select(data.history)
    cells, columns, n_columns = _index_columns(
        cohort.genre_cells(data.movies), "genres"
    )
    tile = ceil(col("position") / _COLUMNS_PER_TILE).alias("tile")
    labels = columns.groupBy(tile).agg(
        collect_list(struct(*columns.columns)).alias("columns")
    )
    rated = lookup_join(cells, columns, "genres").groupBy("user_id", tile)
    rated = rated.agg(
        map_from_entries(collect_list(struct("position", "cell"))).alias("own")
    )

    # Shuffle sparse tiles containing only the observed cells, and densify in the last step.
    users = cells.groupBy("user_id").agg(_row_mean(cohort, n_columns))
    tiles = repeat_rows(users, lit(math.ceil(n_columns / _COLUMNS_PER_TILE)), "tile")
    sparse = tiles.join(rated, ["user_id", "tile"], "left")
    labelled = lookup_join(
        sparse, materialize(labels), "tile", profile=KeyProfile(tiles, "tile")
    )
    dense = labelled.select("*", inline("columns"))
    imputed_cell = coalesce("cell", lit(cohort.overall_mean))
    return dense.withColumn("cell", try_element_at("own", "position")).select(
        "user_id",
        "genres",
        col("cell").isNotNull().alias("observed"),
        imputed_cell.alias("cell"),
        (imputed_cell - col("row_mean")).alias("centered"),
    )


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's user-item matrix as one sparse row per user, with movie titles.

    Column indices are 0-based and ordered by item ID. ``row_mean`` includes imputed cells. Each
    user's row must fit in a single task; ``user_item_cells`` avoids this limit.
    """
    data = Dataset(spark, data_dir)
    cohort = Cohort.select(data.history)
    cells, columns, n_columns = _index_columns(cohort.item_cells(), "item_id")
    labels = materialize(
        join_catalogue(columns, data.movies.select("item_id", "title"))
    )
    entry = struct((col("position") - 1).alias("position"), "cell", "title")
    cells_by_user = lookup_join(cells, labels, "item_id").groupBy("user_id")
    entries = sort_array(collect_list(entry)).alias("entries")
    return cells_by_user.agg(entries, _row_mean(cohort, n_columns)).select(
        "user_id",
        lit(n_columns).cast("long").alias("n_columns"),
        col("entries.position").alias("positions"),
        col("entries.cell").alias("cells"),
        col("entries.title").alias("titles"),
        "row_mean",
    )


def user_item_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``user_item_matrix`` as one row per observed cell, with no limit on cells per user.

    The output columns are ``user_id, position, item_id, title, cell, row_mean``.
    """
    data = Dataset(spark, data_dir)
    cohort = Cohort.select(data.history)
    cells, columns, n_columns = _index_columns(cohort.item_cells(), "item_id")
    users = materialize(cells.groupBy("user_id").agg(_row_mean(cohort, n_columns)))
    labels = materialize(
        join_catalogue(columns, data.movies.select("item_id", "title"))
    )
    position = (col("position") - 1).alias("position")
    labelled = join_user_and_item(cells, users, labels)
    return labelled.select("user_id", position, "item_id", "title", "cell", "row_mean")


def pca_genre_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by each principal component of the user-genre matrix.

    Each ``component`` has one row with its score standard deviation, explained variance ratio and
    cumulative ratio. If the leading ratios are low, a few factors cannot describe a user.
    """
    variances = variances_above(
        _build_genre_matrix(spark, data_dir), MIN_VARIANCE_SHARE
    )
    return create_local_dataframe(spark, variances, _VARIANCE_SCHEMA)


def pca_user_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_FACTORS,
) -> DataFrame:
    """Compute and save each cohort user's scores on the first ``k`` genre components.

    Returns one row per user with ``pc1`` to ``pc{k}``, used as features by ``ols_with_factors``.
    """
    scores = Components.of(_build_genre_matrix(spark, data_dir), k).scores()
    return Store(spark, output_dir).table(FACTOR_TABLE).write(scores)


def pca_genre_loadings(spark: SparkSession, data_dir: str, *, k: int = 2) -> DataFrame:
    """Return loadings on the first ``k`` components for each genre string the cohort rated.

    Genre strings with similar loadings are liked by the same users.
    """
    return Components.of(_build_genre_matrix(spark, data_dir), k).loadings()


def pca_extreme_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre strings with extreme loadings on the first two components.

    These help interpret the components. Returns one row per ``component`` and genre string whose
    loading falls outside ``TYPICAL_LOADING_RANGES``.
    """
    entries = [
        struct(
            lit(component).alias("component"),
            col(f"pc{component}").alias("loading"),
            col(f"pc{component}").between(lower, upper).alias("ordinary"),
        )
        for component, (lower, upper) in TYPICAL_LOADING_RANGES.items()
    ]
    loadings = pca_genre_loadings(spark, data_dir).select(
        "genres", inline(array(*entries))
    )
    return loadings.filter(~col("ordinary")).select("component", "genres", "loading")


def pca_item_variance(
    spark: SparkSession, data_dir: str, *, k: int = N_FACTORS
) -> DataFrame:
    """Return the variance explained by the first ``k`` components of the user-item matrix.

    The schema matches ``pca_genre_variance``. Ratios are relative to the total variance across all
    movies, regardless of how many there are.
    """
    components = Components.of(_build_item_matrix(spark, data_dir), k)
    return create_local_dataframe(spark, components.variances(), _VARIANCE_SCHEMA)


def pca_item_loadings(spark: SparkSession, data_dir: str, *, k: int = 2) -> DataFrame:
    """Return loadings on the first ``k`` item components for each movie the cohort rated.

    Each movie has one row with its title. Movies with similar loadings are liked by the same users.
    """
    loadings = Components.of(_build_item_matrix(spark, data_dir), k).loadings()
    titles = Dataset(spark, data_dir).movies.select("item_id", "title")
    return join_catalogue(loadings, titles).select(
        *titles.columns, *loadings.columns[1:]
    )


def pca_item_scores(spark: SparkSession, data_dir: str, *, k: int = 2) -> DataFrame:
    """Return each cohort user's scores on the first ``k`` components of the user-item matrix."""
    return Components.of(_build_item_matrix(spark, data_dir), k).scores()


def ols_with_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_factors: int = 4,
    share: float = 0.2,
    seed: int = 3,
) -> DataFrame:
    """Compare the regression with and without user genre factors on a new holdout set.

    Reuses the factors saved in ``output_dir`` if enough are available. Factors default to 0 for
    users outside the cohort. Features and factors are computed before the train/test split.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    factor_table = store.table(FACTOR_TABLE)
    pc_cols = [f"pc{i + 1}" for i in range(n_factors)]

    def load_or_compute_factors() -> DataFrame:
        if not (
            factor_table.exists() and set(pc_cols) <= set(factor_table.read().columns)
        ):
            pca_user_factors(spark, data_dir, store.folder, k=max(n_factors, N_FACTORS))
        return factor_table.read().select("user_id", *pc_cols)

    factors, feature_means, split_df = run_concurrently(
        spark,
        load_or_compute_factors,
        lambda: FeatureMeans.learn(data.history, data.films),
        lambda: stratified_sample(data.history, share, seed),
    )

    def featurize(holdout: bool) -> DataFrame:
        df = lookup_join(split_df.filter(col("held") == holdout), factors, "user_id")
        return feature_means.apply(df.fillna(0.0, pc_cols))

    moments = Moments.of(
        featurize(holdout=False), CENTRING_OFFSETS | dict.fromkeys(pc_cols, 0.0)
    )
    feature_sets = {"Linear regression": FEATURES, "LM+PCA": (*FEATURES, *pc_cols)}
    models = {
        name: moments.fit(features, strict=False)
        for name, features in feature_sets.items()
    }
    scores = evaluate(
        featurize(holdout=True), {name: m.predict() for name, m in models.items()}
    )
    rows = [(name, moments.n_rows, *score) for name, score in scores.items()]
    schema = "method STRING, n_train BIGINT, n_scored BIGINT, rmse DOUBLE"
    return store.table("factor_results").write_figures(
        create_local_dataframe(spark, rows, schema)
    )


def _index_columns(cells: DataFrame, column: str) -> tuple[DataFrame, DataFrame, int]:
    """Return materialized cells, matrix columns with a 1-based ``position``, and column count."""
    materialized_cells = materialize(cells)
    columns = with_row_number(materialized_cells.select(column).distinct(), [column])
    return materialized_cells, columns, columns.count()


def _row_mean(cohort: Cohort, n_columns: int) -> Column:
    """Return an aggregate expression for a user's row mean, including imputed cells."""
    mean_deviation = try_divide(
        F.sum(col("cell") - cohort.overall_mean), lit(n_columns)
    )
    return (mean_deviation + cohort.overall_mean).alias("row_mean")


def _build_genre_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    data = Dataset(spark, data_dir)
    cohort = Cohort.select(data.history)
    return cohort.filled_matrix(cohort.genre_cells(data.movies), "genres")


def _build_item_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    cohort = Cohort.select(Dataset(spark, data_dir).history)
    return cohort.filled_matrix(cohort.item_cells(), "item_id")
