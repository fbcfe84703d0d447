"""Predefined jobs, each applying one operator to the full tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.decontamination import find_benchmark_items
from feedloom.llm.embedding_dedup import near_duplicate_vectors
from feedloom.llm.language import fit_language_model, identify_languages
from feedloom.llm.licenses import scan_licenses
from feedloom.llm.packing import SequenceLayout, chunk_documents, pack_pieces
from feedloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    fit_markov_models,
    samples_from_corpus,
)
from feedloom.llm.sharding import assign_shards, links_within_groups
from feedloom.llm.simhash import near_duplicates
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.token_counts import count_tokens
from feedloom.llm.toxicity import fit_toxicity_model, score_toxicity
from feedloom.llm.vocabulary import tokenizer_path
from feedloom.storage.workspace import materialise

LAYOUT = SequenceLayout(capacity=4096)
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
NUM_SHARDS = 16
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.93
MIN_TOXIC_SCORE = 0.7


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts.

    Returns `doc_id`, `size` (text bytes plus a separator), `text_crc32`, `law` (the balancing
    criterion, `rows`), `shard`, `slot` and `grown_shard`. `grown_shard` is null because adding a
    shard requires reassignment. Null text is treated as empty, and duplicate ids share a slot.
    """
    doc_stats = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(_text()).cast("bigint") + 1).alias("size"),
        crc32(_text()).alias("text_crc32"),
        xxhash64(_text()).alias("digest"),
    )
    doc_stats = materialise(doc_stats, "document-sizes")
    shards = assign_shards(
        doc_stats, links_within_groups(doc_stats, "digest"), NUM_SHARDS
    )
    return doc_stats.join(shards, "doc_id", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the placement of each piece.

    Returns `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id` and `offset`. The
    token ids are replaced by a checksum, which a loader can use to verify its own copy.
    """
    docs = read_corpus_table(spark, folder, "documents")
    pieces = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID, LAYOUT)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), LAYOUT
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation.

    Returns `doc_id`, `held_out`, `score`, `predicted` (1 if the score is at least 0.7) and the
    toxic `spans`, as comma-separated `start:end` pairs.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the labels for evaluation.

    Returns `doc_id`, `held_out`, `lang_pred` and `score`.
    """
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens, to budget a training run.

    Returns `doc_id`, `n_bytes`, `n_tokens`, `over_limit` (exceeds the sequence capacity) and
    `n_whole_tokens`.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length(_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > LAYOUT.capacity).alias("over_limit"),
        "n_whole_tokens",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document.

    Returns `doc_id`, `n_words`, `n_base` (base phrase match count), `first_word` and `last_word`
    (word offsets of the first and last base match), `base_labels`, all `labels` and a `score`.
    """
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHashes of four-word shingles differ in at most four bits.

    Returns `doc_id`, the `fingerprint` as 16 hexadecimal digits, and `component_id`.
    """
    docs = read_corpus_table(spark, folder, "documents")
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the credentials in every document without exposing their values.

    Returns `doc_id`, the counts `n_assign`, `n_access` and `n_hex`, `base_sha256` (a digest of the
    spans of those kinds, stable across retraining), and all `spans` as `kind:start:end`. An
    `assign` span covers the whole assignment, from its name to the end of its value.
    """
    docs = read_corpus_table(spark, folder, "documents")
    models = fit_markov_models(samples_from_corpus(docs))
    scanned = find_secrets(docs, models, whole_assignments=True)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(
            _format_spans(filter_secrets(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label whose cosine similarity is at least 0.93.

    Returns `vec_id`, `n_links`, `component_id` and `kept`.
    """
    return near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), MIN_COSINE
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to a fifth of its words.

    Returns `doc_id`, `contaminated`, `n_items`, and the `closest_item` with its word-level edit
    `distance`.
    """
    docs = read_corpus_table(spark, folder, "documents")
    matches = find_benchmark_items(docs, read_corpus_table(spark, folder, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    joined = docs.select("doc_id").join(match_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        "closest.distance",
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
