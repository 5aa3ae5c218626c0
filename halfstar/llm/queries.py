"""Jobs that run each operator, with its standard settings, on a full table of a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from halfstar.llm import pieces, sharding, toxicity
from halfstar.llm.boilerplate import extract_main_text
from halfstar.llm.collocations import CollocationMiner
from halfstar.llm.corpus import Corpus, is_held_out
from halfstar.llm.decontamination import Decontaminator
from halfstar.llm.filter_audit import audit_standard_filters
from halfstar.llm.jaccard import JaccardJoin
from halfstar.llm.language import fit_language_model
from halfstar.llm.lsh_forest import LshForest
from halfstar.llm.piece_model import read_model
from halfstar.llm.pii import PiiDetector
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.llm.pii_patterns import PII_KINDS
from halfstar.llm.quality_rules import fit_quality_filter
from halfstar.llm.site_quality import score_quality, url_levels
from halfstar.llm.text_statistics import STATISTICS
from halfstar.sources.workspace import new_scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list the labelled examples behind each score."""
    corpus = Corpus(spark, data_dir)
    model = toxicity.fit_toxicity(corpus.documents, corpus.training_labels)
    return model.score(corpus.documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def token_ids(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and verify that its text round-trips."""
    model = read_model(model_path)
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return pieces.encode(docs, model, verify=True).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's base PII spans, and list all its detected spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        ordered = concat(*[filter_by_kind(spans, kind) for kind in PII_KINDS])
        formatted = transform(
            ordered, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = Corpus(spark, data_dir).documents
    spans_df = PiiDetector.fit(generate_synthetic_examples(docs)).find(docs)
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return spans_df.select(
        "doc_id",
        *[
            size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text and the other documents on its site.

    A site is the host and first path segment of ``url``. Without that column, ``source`` and
    ``lang`` are used instead, so a document's prior then depends on its language label.
    """
    corpus = Corpus(spark, data_dir)
    levels = (
        url_levels(col("url"))
        if "url" in corpus.documents.columns
        else ["source", "lang"]
    )
    scored = score_quality(corpus.documents, corpus.training_labels, levels)
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "kept", "text_score", "site_prior"
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, *, path: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write the documents as shards that can be pruned by source, language and length.

    ``path`` must not exist. If omitted, the files last only as long as the application. The result
    is computed from the rows read back from the written files.
    """
    docs = Corpus(spark, data_dir).documents
    dimensions = ["source", "lang", "n_chars"]
    tie_break = [xxhash64("text"), "doc_id"]
    sharded = sharding.assign_shards(docs, dimensions, n_shards, tie_break=tie_break)
    stored = sharding.write_shards(sharded, path or new_scratch_path(spark))
    text = coalesce("text", lit(""))
    return stored.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    corpus = Corpus(spark, data_dir)
    overlap_df = Decontaminator().find(corpus.documents, corpus.table("benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    groups = JaccardJoin(shingle_words=4, threshold=0.85).groups(
        Corpus(spark, data_dir).documents
    )
    return groups.members.select("doc_id", "n_shingles", "component_id", "group_size")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, training on the documents that are not held out."""
    docs = Corpus(spark, data_dir).documents
    predictions = fit_language_model(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that pass the rules and the n-gram classifier."""
    corpus = Corpus(spark, data_dir)
    scored = fit_quality_filter(corpus.documents, corpus.training_labels).judge(
        corpus.documents
    )
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "quality")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page."""
    extracted = extract_main_text(Corpus(spark, data_dir).table("pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    count_cols = ("n_repeated_blocks", "n_marked_blocks")
    return extracted.select("page_id", "url", "text", n_chars, *count_cols)


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with five-word shingle similarity >= 0.85 and flag one per group to keep."""
    groups = LshForest(shingle_words=5, threshold=0.85).groups(
        Corpus(spark, data_dir).documents
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.members.select(
        "doc_id", "n_shingles", "component_id", is_representative, "group_size"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, what each of five filters removes under all 120 filter orderings."""
    corpus = Corpus(spark, data_dir)
    return audit_standard_filters(corpus.documents, corpus.table("labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations of two to five words."""
    return CollocationMiner().mine(Corpus(spark, data_dir).documents)


JOBS = (
    minhash_duplicates,
    near_duplicate_groups,
    phrase_collocations,
    filter_interactions,
    benchmark_overlap,
    quality_verdicts,
    site_quality_scores,
    toxicity_scores,
    personal_data,
    hilbert_shards,
    languages,
    token_ids,
    main_texts,
)
