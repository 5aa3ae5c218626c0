"""Model serving jobs: batch scoring, recommendations and retraining."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.scale import is_valid_rating
from halfstar.operators.evaluation import Score, evaluate, compute_ranking_metrics
from halfstar.operators.joins import lookup_join
from halfstar.operators.merging import merge_ratings
from halfstar.operators.predictor import RatingPredictor
from halfstar.operators.recommend import recommend, recommend_popular
from halfstar.operators.similarity import find_similar_items
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.tables import Store, TableSet
from halfstar.sources.workspace import materialize, create_local_dataframe

# Name of the table set that all scoring jobs load the predictor from.
SERVING_MODEL_NAME = "predictor"


def score_requested_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refit: bool = False
) -> DataFrame:
    """Score each requested user-item pair with the saved predictor and write the predictions.

    If no predictor is saved or ``refit`` is set, one is first fitted on the history and saved.
    Movies without a release year get a null prediction; anonymous users are treated as unseen.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    requests = dataset.table("score_requests")
    predictions = (
        load_or_fit_predictor(dataset, store, refit)
        .score(requests)
        .select(
            *requests.columns,
            col("clamped").alias("prediction"),
            (col("user_ratings") > 0).alias("known_user"),
            (col("item_ratings") > 0).alias("known_item"),
        )
    )
    return store.table("predictions").write(predictions)


def top_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_item_ratings: int = 4
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by predicted rating.

    Returns one ``user_id, place, item_id, score`` row per recommendation. Scores are unclamped to
    avoid ties at five stars. Candidates need a release year and ``min_item_ratings`` ratings.
    """
    dataset = Dataset(spark, data_dir)
    predictor = RatingPredictor.fit(dataset.history, dataset.films, strict=False)
    return recommend(predictor, dataset.history, k, min_item_ratings)


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_liked_rating: float = 4.0
) -> DataFrame:
    """Evaluate recommendations on the probe set against a popularity baseline.

    A movie is relevant if the user rated it at least ``min_liked_rating`` in the probe set and
    never rated it in the history. Returns one row for 'regression' (``top_recommendations``) and
    one for 'popular', with ``compute_ranking_metrics`` over known users who have a relevant movie.
    """
    dataset = Dataset(spark, data_dir)
    join_keys = ["user_id", "item_id"]
    predictor = RatingPredictor.fit(dataset.history, dataset.films, strict=False)
    liked_pairs = (
        dataset.probe.filter(col("rating") >= min_liked_rating)
        .select(join_keys)
        .distinct()
    )
    unseen_pairs = liked_pairs.join(
        dataset.history.select(join_keys).distinct(), join_keys, "left_anti"
    )
    relevant_pairs, regression_recs, popular_recs = run_concurrently(
        spark,
        lambda: materialize(
            unseen_pairs.join(predictor.means.users, "user_id", "left_semi")
        ),
        lambda: materialize(recommend(predictor, dataset.history, k)),
        lambda: materialize(recommend_popular(predictor.means, dataset.history, k)),
    )

    def evaluate_method(method: str, recs: DataFrame) -> DataFrame:
        return compute_ranking_metrics(recs, relevant_pairs, k).select(
            lit(method).alias("method"), "*"
        )

    return evaluate_method("regression", regression_recs).union(
        evaluate_method("popular", popular_recs)
    )


def similar_films(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_common: int = 4
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by adjusted cosine similarity.

    Provides item-to-item recommendations for cold-start users. ``similarity`` is the cosine of the
    two movies' user-mean-centred ratings over all users, and ``n_common`` counts users who rated
    both. Only pairs with positive similarity and at least ``min_common`` such users are returned.
    """
    dataset = Dataset(spark, data_dir)
    neighbours = materialize(find_similar_items(dataset.history, k, min_common))
    titles = dataset.movies.select("item_id", "title").toDF(
        "similar_id", "similar_title"
    )
    columns = ("item_id", "place", *titles.columns, "n_common", "similarity")
    return lookup_join(neighbours, titles, "similar_id").select(*columns)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_gain: float = 1e-9
) -> DataFrame:
    """Retrain on the history merged with rating events and promote the model if RMSE improves.

    'current' is the serving model, fitted on the history if ``output_dir`` has none. 'candidate' is
    trained on the latest rating per user-item pair. Both are saved, reloaded and evaluated on probe
    pairs absent from both sources. The candidate is promoted (``in_service``) if it reduces the
    clamped RMSE by more than ``min_gain``.

    The serving model is replaced atomically, so an interruption or failed fit leaves a complete
    model. Raises an error naming the feature if features are collinear.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    join_keys = ["user_id", "item_id"]
    serving_tables = store.table_set(SERVING_MODEL_NAME)
    candidate_tables = store.table_set("candidate_predictor")
    history = dataset.history.withColumn("event_id", lit(None).cast("long"))
    events = dataset.table("rating_events").filter(is_valid_rating())
    merged = materialize(merge_ratings(history, events).select(*RATING_COLUMNS))

    def fit_and_save(tables: TableSet, ratings: DataFrame) -> RatingPredictor:
        RatingPredictor.fit(ratings, dataset.films).save(tables)
        return RatingPredictor.load(tables)

    def evaluate_model(predictor: RatingPredictor) -> Score:
        return evaluate(predictor.score(unseen_ratings), {"clamped": col("clamped")})[
            "clamped"
        ]

    current, candidate, unseen_ratings = run_concurrently(
        spark,
        lambda: (
            RatingPredictor.load(serving_tables)
            if serving_tables.exists()
            else fit_and_save(serving_tables, history)
        ),
        lambda: fit_and_save(candidate_tables, merged),
        lambda: materialize(lookup_join(dataset.probe, merged, join_keys, "left_anti")),
    )
    old_score, new_score = run_concurrently(
        spark, partial(evaluate_model, current), partial(evaluate_model, candidate)
    )
    promoted = (
        None not in (old_score.rmse, new_score.rmse)
        and old_score.rmse - new_score.rmse > min_gain
    )
    if promoted:
        candidate.save(serving_tables)
    rows = [
        ("current", current.n_train, *old_score, not promoted),
        ("candidate", candidate.n_train, *new_score, promoted),
    ]
    schema = (
        "model STRING, n_train BIGINT, n_scored BIGINT, rmse DOUBLE, in_service BOOLEAN"
    )
    return store.table("promotion").write_figures(
        create_local_dataframe(spark, rows, schema)
    )


def load_or_fit_predictor(
    dataset: Dataset, store: Store, refit: bool = False
) -> RatingPredictor:
    """Load the saved predictor, fitting and saving it first if missing or ``refit`` is set."""
    tables = store.table_set(SERVING_MODEL_NAME)
    if refit or not tables.exists():
        RatingPredictor.fit(dataset.history, dataset.films, strict=False).save(tables)
    return RatingPredictor.load(tables)
