"""User segmentation based on rating counts per main genre."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, log1p, transform

from halfstar.functions.films import MAIN_GENRES
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import with_row_number
from halfstar.sources.workspace import materialize


def count_user_genres(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Count each user's ratings in total and per genre, as ``user_id, n_ratings, counts``."""
    flags = {
        f"has_{index}": col("genres").contains(genre)
        for index, genre in enumerate(genres)
    }
    flagged = lookup_join(
        ratings, movies.withColumns(flags).select("item_id", *flags), "item_id"
    )
    counts = array(*map(count_if, flags)).alias("counts")
    return flagged.groupBy("user_id").agg(F.count("*").alias("n_ratings"), counts)


def with_segment(users: DataFrame, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Add a 0-based ``segment`` column using k-means on ``ln(1 + counts)``.

    Most users share a small number of genre count profiles, so the model is fitted on the
    distinct profiles, weighted by user count.
    """
    users = materialize(users)
    profiles = materialize(users.groupBy("counts").count())
    if profiles.count() <= n_segments:
        segment = (col("position") - 1).cast("int").alias("segment")
        segment_lookup = with_row_number(profiles, ["counts"]).select("counts", segment)
        return lookup_join(users, segment_lookup, "counts")
    features = array_to_vector(transform("counts", lambda count: log1p(count)))
    # Each initialization step finds at least one centroid, and KMeans fails with fewer than k.
    k_means = KMeans(
        k=n_segments, initSteps=n_segments, maxIter=50, tol=0.01, seed=seed
    )
    k_means.setWeightCol("count").setPredictionCol("segment")
    model = k_means.fit(profiles.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")
