"""Extract the main text of web pages by removing content repeated across a host's pages.

A per-host suffix array finds long substrings shared by several pages. A slot is a location in the
host's markup. A block is boilerplate if those substrings cover most of the block and at least half
of its slot across the host. This preserves a licence line or quotation within an article body. If
the markup hints at boilerplate, only the block itself needs to be covered.

Repetition cannot detect boilerplate that occurs once, such as a reader's comment or the menu of a
single-page host, so blocks explicitly marked as boilerplate (``FURNITURE``) are also removed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.batches import Columns, sanitize_utf8, with_text_columns
from halfstar.llm.bloom import bloom_might_contain
from halfstar.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    SUSPECT,
    UNDECLARED,
    parse_blocks,
)
from halfstar.llm.repeats import count_covered_words, find_repeat_candidates
from halfstar.operators.joins import lookup_join
from halfstar.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
)

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCKS_SCHEMA = "blocks ARRAY<STRUCT<slot: BIGINT, role: TINYINT, text: STRING>>"
# Minimum fractions of a block's words, and of all words in its slot, that repeats must cover.
_REPEATED_BLOCK_THRESHOLD = 0.8
_TEMPLATE_SLOT_THRESHOLD = 0.5


def extract_main_text(
    pages: DataFrame, min_words: int = 6, min_pages: int = 3, group_bytes: int = 2 << 20
) -> DataFrame:
    """Extract the main text from ``pages (page_id, url, html)``.

    Returns ``page_id, url, text, n_repeated_blocks, n_marked_blocks``. ``text`` holds the retained
    blocks in page order, one per line, and is empty for null or empty html. The two counts are the
    blocks detected only by repetition and the blocks the markup identifies as boilerplate.
    Duplicate rows are preserved, extra columns are ignored, and empty input gives empty output. If
    a repeated slot ties with another for the most non-repeated words, the host's pages are treated
    as near-duplicates and their shared content is retained.

    A repeat has ``min_words`` words, or is an entire shorter block, and occurs on ``min_pages``
    pages of one host; duplicate pages count once. Pages without a host are treated as one host.
    Each task indexes at most about ``group_bytes`` of text regardless of host size; this setting
    does not affect the result.
    """
    if min(min_words, min_pages, group_bytes) < 1:
        raise ValueError("min_words, min_pages and group_bytes must be positive")
    parsed = materialize(_parse_pages(pages), compression="zstd")

    def find_boilerplate() -> DataFrame:
        blocks = _blocks(parsed)
        slots = materialize(_count_slot_words(blocks))
        n_words = slots.agg(F.sum("n_words")).first()[0] or 0
        candidates = find_repeat_candidates(blocks, n_words, min_words, min_pages)
        candidates = materialize(
            candidates.withColumn("passage", xxhash64("host", "text"))
        )
        passages = candidates.select(
            "host", "page", "text", col("passage").alias("block")
        )
        covered = count_covered_words(passages, min_words, min_pages, group_bytes)
        covered = covered.withColumnRenamed("block", "passage")
        templates = materialize(_find_template_blocks(candidates, covered, slots))
        matches = lookup_join(
            candidates.drop("text"), templates, ["slot", "block"], "inner"
        )
        return matches.groupBy("key").agg(collect_set("position").alias("repeated"))

    with eager_shuffle_cleanup(pages.sparkSession):
        return _remove_boilerplate(
            parsed, materialize_with_cleanup(pages.sparkSession, find_boilerplate)
        )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``blocks`` and add its ``host``, a unique ``key`` and a content hash."""

    def parse(texts: pa.Array) -> Columns:
        return {"blocks": [parse_blocks(html) for html in texts.to_pylist()]}

    html = pages.select(
        "page_id", sanitize_utf8("url").alias("url"), col("html").alias("text")
    )
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    # Pages with the same content count as duplicates, even if their adverts differ.
    content = F.filter("blocks", lambda block: block["role"] != FURNITURE)["text"]
    return with_text_columns(html, parse, _BLOCKS_SCHEMA).select(
        "page_id",
        "url",
        "blocks",
        xxhash64(host).alias("host"),
        xxhash64(content).alias("page"),
        monotonically_increasing_id().alias("key"),
    )


def _blocks(parsed: DataFrame) -> DataFrame:
    """Explode pages into one row per block, with ``slot`` and ``block`` hashes scoped by host."""
    without_spaces = replace("entry.text", lit(" "))
    return parsed.select("*", posexplode("blocks").alias("position", "entry")).select(
        "key",
        "host",
        "page",
        "position",
        "entry.role",
        "entry.text",
        (octet_length("entry.text") - octet_length(without_spaces) + 1).alias(
            "n_words"
        ),
        xxhash64("host", "entry.slot", "entry.role").alias("slot"),
        xxhash64("host", "entry.text").alias("block"),
    )


def _count_slot_words(blocks: DataFrame) -> DataFrame:
    """Sum ``n_words`` per slot across all pages."""
    return blocks.groupBy("host", "slot", "role").agg(F.sum("n_words").alias("n_words"))


def _find_template_blocks(
    candidates: DataFrame, covered: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return ``slot, block`` for boilerplate that the markup does not explicitly identify."""
    block_cols = ["slot", "block", "n_words"]
    counts = candidates.groupBy(*block_cols, "start", "passage").agg(
        count("*").alias("n_copies")
    )
    counts = counts.join(covered.hint("merge"), "passage").groupBy(
        *block_cols, "n_copies"
    )
    counts = materialize(counts.agg(F.sum("n_covered").alias("n_covered")))
    coverage = counts.groupBy("slot").agg(
        expr("sum(n_copies * n_covered) AS n_covered")
    )

    is_body = col("role").isin(UNDECLARED, ARTICLE, SUSPECT)
    n_uncovered = col("n_words") - zeroifnull("n_covered")
    is_template = zeroifnull("n_covered") >= _TEMPLATE_SLOT_THRESHOLD * col("n_words")
    stats = slots.filter(is_body).join(coverage, "slot", "left")
    stats = materialize(
        stats.withColumns({"n_own": n_uncovered, "is_template": is_template})
    )
    # If even the slot with the most non-repeated words is mostly repeats, the articles are
    # near-duplicates and their shared content is not a template.
    has_near_duplicates = F.max(struct("n_own", "is_template"))["is_template"].alias(
        "near_copies"
    )
    hosts = materialize(stats.groupBy("host").agg(has_near_duplicates))
    is_definite = (col("role") == UNDECLARED) & (col("n_own") == 0)
    likely_slots = stats.filter(col("is_template") | (col("role") == SUSPECT))
    templates = lookup_join(likely_slots, hosts, "host").filter(
        ~col("near_copies") | is_definite
    )
    repeated = counts.filter(
        col("n_covered") >= _REPEATED_BLOCK_THRESHOLD * col("n_words")
    )
    return repeated.join(templates, "slot", "left_semi").select("slot", "block")


def _remove_boilerplate(parsed: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove ``FURNITURE`` blocks and those in ``matches``. Unmatched pages need no shuffle."""
    might_match = bloom_might_contain(col("key"), matches, "key")
    # Avoid a broadcast: position arrays can be far larger in memory than on disk.
    joined = parsed.filter(might_match).join(matches.hint("merge"), "key", "left")
    pages = joined.unionByName(parsed.filter(~might_match), allowMissingColumns=True)
    blocks = col("blocks")
    repeated = coalesce("repeated", array())
    positions = array_except(transform(blocks, lambda _, position: position), repeated)
    remaining_blocks = transform(positions, lambda position: blocks[position])
    content_blocks = F.filter(
        remaining_blocks, lambda block: block["role"] != FURNITURE
    )
    marked_roles = F.filter(blocks["role"], lambda role: role == FURNITURE)
    return pages.select(
        "page_id",
        "url",
        array_join(content_blocks["text"], "\n").alias("text"),
        size(repeated).cast("long").alias("n_repeated_blocks"),
        size(marked_roles).cast("long").alias("n_marked_blocks"),
    )
