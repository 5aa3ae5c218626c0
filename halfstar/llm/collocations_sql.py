"""DuckDB SQL that finds the top collocations per language by counting every n-gram."""

PHRASE_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
        FROM documents
    ), totals AS (
        SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
    ), windows AS (
        SELECT lang, unnest([words[i : i + 4] FOR i IN range(1, len(words) + 1)]) AS words
        FROM pieces
    ), counts AS (
        SELECT lang, words[1 : size] AS gram, count(*) AS f
        FROM windows, range(1, 6) sizes(size)
        WHERE size <= len(words)
        GROUP BY ALL
        HAVING count(*) >= 100
    ), cuts AS (
        SELECT whole.lang, whole.gram, whole.f AS a, head.f AS l, tail.f AS r, n, cut,
               (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM counts) whole
        JOIN counts head ON head.lang = whole.lang AND head.gram = whole.gram[1 : cut]
        JOIN counts tail ON tail.lang = whole.lang AND tail.gram = whole.gram[cut + 1 :]
        JOIN totals ON totals.lang = whole.lang
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.gram ORDER BY score, cut) = 1
    ), inside AS (
        SELECT lang, gram[i : j] AS gram, f
        FROM counts, range(1, 6) firsts(i), range(1, 6) lasts(j)
        WHERE i < j AND j <= len(gram) AND j - i + 1 < len(gram)
    )
    SELECT lang,
           row_number() OVER (
               PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(gram, ' ')
           ) AS rank,
           array_to_string(gram, ' ') AS phrase, a, l, r, n, score, cut
    FROM cuts
    WHERE NOT EXISTS (
        SELECT * FROM inside
        WHERE inside.lang = cuts.lang AND inside.gram = cuts.gram AND inside.f >= cuts.a
    )
    QUALIFY rank <= 2000
"""
