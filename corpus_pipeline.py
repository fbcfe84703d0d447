"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. Every
stage except the last returns the retained documents with their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, size, struct, when

from feedloom.llm.decontamination import drop_contaminated, find_benchmark_items
from feedloom.llm.jobs import (
    END_ID,
    LAYOUT,
    MAX_BIT_DISTANCE,
    PACKING_TOKENIZER,
    SHINGLE_WORDS,
)
from feedloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from feedloom.llm.packing import chunk_documents, pack_pieces
from feedloom.llm.secret_scan import (
    find_secrets,
    fit_markov_models,
    redact_secrets,
    samples_from_corpus,
)
from feedloom.llm.simhash import near_duplicates
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.vocabulary import tokenizer_path
from feedloom.storage.workspace import materialise

# Low enough to keep documents that are split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the model.

    If there are no `lang` labels to train on, keep every document that contains a letter.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    labelled_df = identify_languages(_nest_row(docs), model)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return labelled_df.filter(is_known).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Exact duplicate rows are kept once. Rows with a null ID cannot represent a cluster and are dropped.
    """
    clusters_df = near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    canonical_ids = clusters_df.filter(col("doc_id") == col("component_id")).select(
        "component_id"
    )
    canonical_df = docs.join(
        canonical_ids.hint("merge"),
        docs["doc_id"] == canonical_ids["component_id"],
        "left_semi",
    )
    return canonical_df.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null text never matches."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_items(docs, benchmark_df))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. Rows without secrets are unchanged."""
    models = fit_markov_models(samples_from_corpus(docs))
    redacted_df = redact_secrets(find_secrets(_nest_row(docs), models))
    redacted_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", length)
    document = when(size("secrets") > 0, redacted_doc).otherwise(col("document"))
    return redacted_df.select(inline(array(document)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a sequence.

    Null or empty text becomes a single end token. `feedloom.llm.packing.assemble_sequences`
    combines the chunks into one padded row per sequence.
    """
    chunks_df = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID, LAYOUT)
    return pack_pieces(chunks_df, LAYOUT).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
