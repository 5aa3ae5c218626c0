"""DuckDB SQL that audits the five standard filters by evaluating every filter order."""

FILTER_INTERACTIONS = r"""
    WITH split AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), judged AS (
        SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
        ) AS fails
        FROM split LEFT JOIN labels USING (doc_id)
    ), letters AS (
        SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
    ), steps AS (
        SELECT a || b || c || d || e AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
        FROM letters p(a), letters q(b), letters r(c), letters s(d), letters t(e)
        WHERE len(list_distinct([a, b, c, d, e])) = 5
    ), replayed AS (
        SELECT *, filter_order[step] AS letter,
               coalesce(list_min([i FOR i IN range(1, 6) IF contains(fails, filter_order[i])]), 6)
                   AS removed_at
        FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
    ), counted AS (
        SELECT part, filter_order, step, letter,
               sum(if(removed_at > step, n, 0))::BIGINT AS kept,
               sum(if(removed_at = step, n, 0))::BIGINT AS removed,
               sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
               sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
               sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
               sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
        FROM replayed
        GROUP BY ALL
    )
    SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
           letter AS "filter"
    FROM counted
"""
