"""DuckDB reference queries for the ingest jobs."""

from halfstar.plans.common_sql import RATING_FACTS, RATING_COLUMNS, SCALE

_WHITESPACE = "' ' || chr(9) || chr(13)"

VALIDATED_LINES = rf"""(
    SELECT *, CASE
        WHEN trim(coalesce(raw_line, ''), {_WHITESPACE}) = '' THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_user'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_item'
        WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN coalesce(try_cast(fields[3] AS DECIMAL(38, 30)), 0) NOT IN {SCALE} THEN 'off_scale'
    END AS reason
    FROM (
        SELECT *, [trim(field, {_WHITESPACE}) FOR field IN string_split(raw_line, '::')] AS fields
        FROM rating_lines
    )
)"""

RATING_FIELDS = """
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS BIGINT) AS item_id,
    try_cast(fields[3] AS DOUBLE) AS rating,
    if(regexp_full_match(fields[4], '[0-9]{1,18}'), fields[4], NULL)::BIGINT AS ts
"""

READ_RATINGS = f"SELECT {RATING_FIELDS} FROM {VALIDATED_LINES} WHERE reason IS NULL"

REJECTED_RATING_LINES = f"""
    SELECT line_id, file_name, raw_line, reason FROM {VALIDATED_LINES} WHERE reason NOT NULL
"""

READ_ITEMS = f"""
    WITH pieces AS (
        SELECT line_id, string_split(coalesce(raw_line, ''), '::') AS f FROM movie_lines
    )
    SELECT line_id,
           if(regexp_full_match(id, '[0-9]{{1,18}}'), id, NULL)::BIGINT AS item_id,
           coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, trim(f[1], {_WHITESPACE}) AS id FROM pieces)
"""

JOIN_ITEMS = f"SELECT {RATING_COLUMNS}, title, genres FROM {RATING_FACTS}"
