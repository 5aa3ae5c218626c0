"""Global ranking of titles, users or genre strings, with exact tie handling."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import with_row_number
from halfstar.sources.workspace import materialize, create_local_dataframe


@dataclass(frozen=True)
class CountRanks:
    """Entity ranks by ``n_ratings``, derived from a frequency table of the counts.

    This avoids sorting the entities. N ratings produce at most ``sqrt(2N)`` distinct counts
    (under 1.5 million for a trillion ratings, and far fewer in practice), so the frequency table
    is safe to collect to the driver.
    """

    counts: np.ndarray
    ties: np.ndarray

    @classmethod
    def of(cls, entities: DataFrame) -> Self:
        """Build the ranks from a DataFrame with one row per entity."""
        frequencies = (
            entities.groupBy("n_ratings").count().toArrow().sort_by("n_ratings")
        )
        return cls(frequencies["n_ratings"].to_numpy(), frequencies["count"].to_numpy())

    @property
    def n_entities(self) -> int:
        """Number of ranked entities."""
        return int(self.ties.sum())

    def attach(self, entities: DataFrame) -> DataFrame:
        """Add three rank columns by joining on ``n_ratings``.

        ``avg_rank`` is the 1-based ascending rank, averaged over ties. ``top_rank`` and
        ``bottom_rank`` are one plus the number of entities with more or fewer ratings respectively.
        """
        columns = (self.counts, self._avg_ranks, self._n_more + 1, self._n_fewer + 1)
        ranks = create_local_dataframe(
            entities.sparkSession,
            zip(*(column.tolist() for column in columns), strict=True),
            "n_ratings BIGINT, avg_rank DOUBLE, top_rank BIGINT, bottom_rank BIGINT",
        )
        return lookup_join(entities, ranks, "n_ratings")

    def in_top(self, k: int) -> Column:
        """Return a predicate for the ``k`` most-rated entities, including ties."""
        return _in_count_range(self.counts[self._n_more < k])

    def in_bottom(self, k: int) -> Column:
        """Return a predicate for the ``k`` least-rated entities, including ties."""
        return _in_count_range(self.counts[self._n_fewer < k])

    def cohorts(self, cutoffs: Sequence[int]) -> dict[str, Column]:
        """Return predicates for 'all', 'top_K' per cutoff, and 'rest' beyond the largest cutoff."""
        top_cohorts = {f"top_{k}": self.in_top(k) for k in cutoffs}
        return {
            "all": lit(True),
            **top_cohorts,
            "rest": self.in_bottom(self.n_entities - max(cutoffs)),
        }

    def above_share_of_largest(self, fraction: float) -> Column:
        """Return a predicate for ``avg_rank > fraction * max(avg_rank)``, in exact arithmetic."""
        threshold = Fraction(str(fraction)) * Fraction(self._avg_ranks.max(initial=0))
        return _in_count_range(self.counts[2 * self._avg_ranks > int(2 * threshold)])

    def n_holding(self, pct: int) -> int:
        """Return the minimum number of entities covering at least ``pct`` percent of ratings."""
        counts, ties = self.counts[::-1], self.ties[::-1]
        cumulative = np.cumsum(counts * ties)
        target = -(-pct * int(cumulative[-1]) // 100)
        index = np.searchsorted(cumulative, target)
        return int(
            ties[: index + 1].sum() - (cumulative[index] - target) // counts[index]
        )

    @property
    def _n_fewer(self) -> np.ndarray:
        return np.cumsum(self.ties) - self.ties

    @property
    def _n_more(self) -> np.ndarray:
        return self.n_entities - np.cumsum(self.ties)

    @property
    def _avg_ranks(self) -> np.ndarray:
        return self._n_fewer + (self.ties + 1) / 2


def with_average_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a 1-based ascending rank by the non-null ``value_col``, averaged over ties."""
    numbered = with_row_number(df, [value_col], "_position")
    avg_rank = (F.min("_position") + F.max("_position")) / 2
    ranks = materialize(numbered.groupBy(value_col).agg(avg_rank.alias(rank_col)))
    return lookup_join(numbered.drop("_position"), ranks, value_col)


def _in_count_range(consecutive_counts: np.ndarray) -> Column:
    if not len(consecutive_counts):
        return lit(False)
    return col("n_ratings").between(
        int(consecutive_counts[0]), int(consecutive_counts[-1])
    )
