"""Pipeline stages that convert raw documents into token ids for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. Every stage except the last preserves its input columns, including any
extra ones. Null and empty texts pass every filter, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from halfstar.llm import pieces
from halfstar.llm.corpus import Corpus
from halfstar.llm.decontamination import Decontaminator
from halfstar.llm.jaccard import JaccardJoin
from halfstar.llm.piece_model import read_model
from halfstar.llm.pii import PiiDetector
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.llm.toxicity import fit_toxicity
from halfstar.sources.workspace import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the corpus's labelled examples.

    Each text is scored in full and dropped if its score reaches the threshold. Duplicate rows are
    kept or dropped together, and texts with no in-vocabulary words are kept.
    """
    corpus = Corpus(spark, sf_dir)
    return fit_toxicity(corpus.documents, corpus.training_labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Long texts are not truncated. Duplicate rows are reduced to one, and null ids sort last.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Matches are found anywhere in a text of any length. Duplicate rows are kept or dropped together.
    """
    return Decontaminator().drop_contaminated(
        docs, Corpus(spark, sf_dir).table("benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Texts are scanned in full, and null texts stay null.
    """
    redacted_df = PiiDetector.fit(generate_synthetic_examples(docs)).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids and a flag for whether they decode back to its text.

    All rows are kept, including duplicates, and no text is truncated.
    """
    return pieces.encode(docs, read_model(), verify=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
