"""Queries that run each operator on a full table with production settings, replacing large outputs with checksums.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``NAME.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, size

from scorepath.llm.embedding_dedup import find_similar_embeddings
from scorepath.llm.exact_dedup import find_exact_duplicates
from scorepath.llm.html_text import extract_main_text
from scorepath.llm.language import LanguageModel
from scorepath.llm.packing import (
    SequenceLimits,
    split_into_pieces,
    document_examples,
    pack_pieces,
)
from scorepath.llm.pieces import PieceModel
from scorepath.llm.sharding import plan_shards
from scorepath.llm.simhash import find_near_duplicates
from scorepath.llm.token_files import read_token_files, write_token_files
from scorepath.llm.tokenizing import Tokenizer
from scorepath.llm.toxicity import THRESHOLD, ToxicityModel
from scorepath.plans.lineage import new_scratch_path
from scorepath.plans.sizing import repartition_small_scan

END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = (
        LanguageModel.fit(docs.filter(~held_out)).predict("text").alias("prediction")
    )
    predicted = repartition_small_scan(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), prediction
    )
    return predicted.select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    docs = repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    model = PieceModel.load(_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = docs.select(
        "doc_id", model.encode_verified("text").alias("encoded")
    ).select("doc_id", "encoded.*")
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint, col("keep_id").alias("component_id"), "kept"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, and its connected component."""
    return find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    ).vectors


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's location and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer = Tokenizer.load(
        _vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), memo_bytes=128 << 20
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer, END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 24,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing primarily by bytes."""
    token_count = Tokenizer.load(
        _vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    ).count("text")
    assignments = plan_shards(
        read_corpus_table(spark, data_dir, "documents"), shards, token_count
    ).places
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "tokens"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_index` on all documents."""
    return build_packing_index(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_index(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Pack ``docs`` into training sequences and return each piece's location and the checksum of its ids."""
    examples = document_examples(
        docs, Tokenizer.load(_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)), END_ID
    )
    pieces = (
        split_into_pieces(examples, limits)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed = pack_pieces(pieces, limits)
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def build_packing_index_with_ids(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Like :func:`build_packing_index`, but include each piece's ``ids`` so that the sequences can be assembled."""
    examples = document_examples(
        docs, Tokenizer.load(_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)), END_ID
    )
    packed = pack_pieces(split_into_pieces(examples, limits), limits).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A fifth of the labels are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs, "score").select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = repartition_small_scan(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string, modulo ``of``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
