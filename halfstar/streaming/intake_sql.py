"""DuckDB reference queries for the ingestion streams' output after all input is processed."""

from halfstar.plans.common_sql import EVENTS, RATING_COLUMNS, with_movie_columns
from halfstar.plans.ingest_sql import VALIDATED_LINES

STREAM_INGEST_LINES = f"""
    SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
           sum(if(reason IS NULL, try_cast(fields[3] AS DOUBLE), 0)) AS rating_sum
    FROM {VALIDATED_LINES} GROUP BY file_name
"""

STREAM_ENRICH_RATINGS = f"""
    SELECT event_id, {RATING_COLUMNS}, title, genres, release_year FROM {with_movie_columns(EVENTS)}
"""
