"""Data profiling for the rating history: size, cardinalities and value distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.columns import ceil_div, unpivot_values
from halfstar.functions.films import release_year
from halfstar.functions.times import calendar_periods, is_plausible_ts, rating_day
from halfstar.operators.id_sets import bitmap_cardinality
from halfstar.operators.joins import lookup_join, join_catalogue
from halfstar.operators.tallies import (
    AGGREGATE_COLUMNS,
    MarginalCounts,
    aggregate_by_item,
    mean_rating,
    roll_up,
    sd_rating,
    tally,
    aggregate_with_cardinalities,
    with_genres,
    with_mean,
    with_mean_and_sd,
)
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import create_local_dataframe

# Genres whose rating counts are reported by quick_facts.
COUNTED_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
PREVIEW_ROWS = 6

# Sketches keep 2 ** 14 hashes: exact up to about that many ids, 0.8% standard error beyond.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 64


def quick_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the ratings table, including invalid rows.

    Reports the table's size, the counts of 0 and 3 ratings, distinct film and user counts, the
    rating count for each of ``COUNTED_GENRES``, the most rated title and the five most frequent
    rating values. The ratings are scanned once.
    """
    dataset = Dataset(spark, data_dir)
    return compute_quick_facts(dataset.table("ratings"), dataset.movies)


def compute_quick_facts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the ``quick_facts`` summary for the given ratings and catalogue."""
    marginals = MarginalCounts.of(ratings)
    rating = col("rating")
    n_rows = col("n_rows")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, n_rows)))

    genre_filters = {
        f"n_{genre.lower()}": col("genres").contains(genre) for genre in COUNTED_GENRES
    }
    by_title = join_catalogue(marginals.films, movies, "inner").groupBy("title")
    by_title = by_title.agg(
        F.sum(n_rows).alias("n_rows"),
        *[count_rows_where(genre_filters[name]).alias(name) for name in genre_filters],
    )
    title_summary = by_title.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in genre_filters],
        F.min(when(col("title").isNotNull(), struct(-n_rows, "title", n_rows))).alias(
            "top"
        ),
    )
    top_ratings = (
        marginals.values.dropna(subset="rating")
        .orderBy(desc("n_rows"), rating)
        .limit(5)
    )
    top_ratings = top_ratings.agg(
        sort_array(collect_list(struct(-n_rows, rating)))["rating"]
    )
    summary = marginals.values.agg(
        count_rows_where(lit(True)).alias("n_rows"),
        lit(len({*ratings.columns, *movies.columns})).alias("n_columns"),
        count_rows_where(rating == 0).alias("n_zeros"),
        count_rows_where(rating == 3).alias("n_threes"),
    ).withColumns(
        {
            "n_items": marginals.films.agg(count("item_id")).scalar(),
            "n_users": marginals.users.agg(bitmap_cardinality("bits")).scalar(),
            "titles": title_summary.select(struct("*")).scalar(),
        }
    )
    return summary.select(
        *summary.drop("titles").columns,
        *[f"titles.{name}" for name in genre_filters],
        col("titles.top.title").alias("top_title"),
        col("titles.top.n_rows").alias("top_title_rows"),
        top_ratings.scalar().alias("top_ratings"),
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of rating counts, means and standard deviations, partitioned by section.

    Statistics are reported overall and by rating, title, user, genre string, release year and
    calendar period. The nine sections need only three aggregations of the ratings, since all but
    the user section are rolled up from per-film or per-day aggregates.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)

    def unpivot_sections(aggregates: DataFrame, labels: dict[str, Column]) -> DataFrame:
        string_labels = {
            section: label.cast("string") for section, label in labels.items()
        }
        return aggregates.select(
            unpivot_values(string_labels, "section", "label"), *AGGREGATE_COLUMNS
        )

    by_day = unpivot_sections(
        tally(dataset.history, rating_day().alias("day"), "rating"),
        {"overall": lit("all"), "rating": col("rating")}
        | {
            f"rating_{unit}": period for unit, period in calendar_periods("day").items()
        },
    )
    by_item = unpivot_sections(
        aggregate_by_item(dataset.history, dataset.movies),
        {
            "title": col("title"),
            "genres": col("genres"),
            "release_year": release_year(),
        },
    )
    by_user = unpivot_sections(
        tally(dataset.history, "user_id"), {"user": col("user_id")}
    )
    report = with_mean_and_sd(
        roll_up(by_day.union(by_item), "section", "label").union(by_user)
    )
    saved_report, _ = run_concurrently(
        spark,
        lambda: store.table("exploration_report").write(report, partition_by="section"),
        lambda: store.table("preview").write(preview_rows(spark, data_dir)),
    )
    return saved_report


def preview_rows(
    spark: SparkSession, data_dir: str, *, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` ratings, ordered by user and film, with titles and genres."""
    dataset = Dataset(spark, data_dir)
    first_rows = dataset.history.orderBy(*RATING_COLUMNS).take(n_rows)
    movies = dataset.movies.filter(
        col("item_id").isin([row.item_id for row in first_rows])
    )
    ratings = create_local_dataframe(spark, first_rows, dataset.history.schema)
    return lookup_join(ratings, movies, "item_id").orderBy(*RATING_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and null count for all ratings joined to the catalogue."""
    dataset = Dataset(spark, data_dir)
    ratings = dataset.table("ratings")
    n_rows = col("n_rows")
    rating_cols = [name for name in ratings.columns if name != "item_id"]
    non_null_counts = [count(name).alias(name) for name in rating_cols]
    by_item = ratings.groupBy("item_id").agg(
        count("*").alias("n_rows"), *non_null_counts
    )

    def build_column_stats(name: str, data_type: str) -> Column:
        n_non_null = (
            col(name)
            if name in rating_cols
            else col(name).isNotNull().cast("int") * n_rows
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            zeroifnull(F.sum(n_rows)).alias("n_rows"),
            zeroifnull(F.sum(n_rows - n_non_null)).alias("n_missing"),
        )

    column_stats = [
        build_column_stats(*field)
        for field in dict(ratings.dtypes + dataset.movies.dtypes).items()
    ]
    return join_catalogue(by_item, dataset.movies).agg(inline(array(*column_stats)))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's row count, exact cardinalities, mean rating and standard deviation.

    Cardinalities cover users, films and user-film pairs. ``density`` is the fraction of all
    possible pairs of these users and films that have a rating. The ratings are scanned once.
    """
    count_cols = ("n_ratings", "n_users", "n_items", "n_pairs")
    summary = aggregate_with_cardinalities(Dataset(spark, data_dir).history).select(
        *count_cols, mean_rating().alias("mean_rating"), sd_rating().alias("sd_rating")
    )
    n_possible_pairs = col("n_users").cast("double") * col("n_items")
    return summary.withColumn("density", try_divide("n_pairs", n_possible_pairs))


def genre_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user, film and pair counts, and mean per genre string.

    This is the exact counterpart of ``approx_cardinalities``. The ratings are scanned once.
    """
    dataset = Dataset(spark, data_dir)
    return with_mean(
        aggregate_with_cardinalities(
            with_genres(dataset.history, dataset.movies), "genres"
        )
    )


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each rating value, most frequent first."""
    value_counts = (
        Dataset(spark, data_dir)
        .history.groupBy("rating")
        .agg(count("*").alias("n_ratings"))
    )
    share = col("n_ratings") / value_counts.agg(F.sum("n_ratings")).scalar()
    return value_counts.withColumn("share", share).orderBy(desc("n_ratings"), "rating")


def rating_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = 30
) -> DataFrame:
    """Count the ratings in right-closed bins that are centred on multiples of their width.

    The bin width is the rating range divided by ``n_bins - 1``. Ratings are converted to half-star
    units so that values on a bin edge are assigned using exact integer arithmetic.
    """
    history = Dataset(spark, data_dir).history
    value_counts = history.groupBy(
        (col("rating") * 2).cast("int").alias("halves")
    ).count()
    summary = value_counts.agg(
        collect_list(struct("halves", "count")).alias("values"),
        F.min("halves").alias("lowest"),
        (F.max("halves") - F.min("halves")).alias("span"),
    )
    span = col("span")

    def get_bin_index(half_stars: Column) -> Column:
        return ceil_div(half_stars * (2 * (n_bins - 1)) - span, span * 2)

    bins = summary.filter(span > 0).withColumn(
        "bin", explode(sequence(lit(1), lit(n_bins)))
    )
    bin_index = get_bin_index(col("lowest")) + col("bin") - 1
    bin_width = span / (2 * (n_bins - 1))
    counts_in_bin = F.filter(
        "values", lambda value: get_bin_index(value["halves"]) == bin_index
    )["count"]
    return bins.select(
        "bin",
        ((bin_index - 0.5) * bin_width).alias("lo"),
        ((bin_index + 0.5) * bin_width).alias("hi"),
        aggregate(counts_in_bin, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_ratings"
        ),
    )


def calendar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per UTC year, month and weekday, and its lift over the overall mean.

    This shows whether rating time would be a useful feature. One row per ``unit`` and ``period``;
    months are pooled across years, and Sunday is weekday 1. Ratings with a null or out-of-range
    timestamp are excluded.
    """
    valid_ratings = Dataset(spark, data_dir).history.filter(is_plausible_ts())
    by_day = tally(valid_ratings, rating_day().alias("day"))
    periods = by_day.select(
        unpivot_values(calendar_periods("day"), "unit", "period"), *AGGREGATE_COLUMNS
    )
    lift = col("mean_rating") / roll_up(by_day).select(mean_rating()).scalar()
    return with_mean(roll_up(periods, "unit", "period")).withColumn("lift", lift)


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and film counts per genre string and overall using theta sketches.

    Only sketches are shuffled. They are merged in two stages, so that no single task has to merge
    a sketch from every partition.
    """
    dataset = Dataset(spark, data_dir)
    id_cols = {"n_users": "user_id", "n_items": "item_id"}
    ratings = with_genres(dataset.history, dataset.movies)
    ratings = ratings.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
    sketches = ratings.groupBy("genres", "merger").agg(
        count("*").alias("n_ratings"),
        *[
            theta_sketch_agg(id_col, _SKETCH_BITS).alias(name)
            for name, id_col in id_cols.items()
        ],
    )
    merge_exprs = [zeroifnull(F.sum("n_ratings")).alias("n_ratings")] + [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in id_cols
    ]
    by_genres = sketches.groupBy(lit(False).alias("is_total"), "genres").agg(
        *merge_exprs
    )
    return by_genres.union(
        sketches.agg(lit(True), lit(None).cast("string"), *merge_exprs)
    )
