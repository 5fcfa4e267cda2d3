"""From raw documents to packed training sequences: filter, deduplicate, pack.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return a subset
of the rows with the schema unchanged. Every stage accepts nulls in any column, empty and very long texts,
duplicate rows, extra columns and empty input, which produces empty output.

The last stage returns every chunk with its token ids and position. The CLI assembles the chunks into padded
sequences with segment ids and loss masks.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scorepath.llm.exact_dedup import drop_exact_duplicates
from scorepath.llm.language import LanguageModel
from scorepath.llm.packing import SequenceLimits, assemble_sequences
from scorepath.llm.queries import build_packing_index_with_ids, read_corpus_table
from scorepath.llm.simhash import drop_near_duplicates
from scorepath.llm.toxicity import ToxicityModel
from scorepath.plans.lineage import IterationCheckpointer, temporary_scratch
from scorepath.session import create_session

LIMITS = SequenceLimits()
PAD_ID = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. Keep all rows if no model can be trained."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_harmless(docs)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column."""
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens. Null or empty text yields only the EOS token."""
    return build_packing_index_with_ids(docs, limits=LIMITS)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is checkpointed as Parquet and kept until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed sequences")
    parser.add_argument(
        "--index-dir",
        help="new folder for the place of every document's pieces in the sequences",
    )
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    with temporary_scratch(spark):
        packing_index = run(spark, args.data_dir)
        assemble_sequences(packing_index, LIMITS, PAD_ID).write.parquet(args.output_dir)
        if args.index_dir:
            packing_index.drop("ids").write.parquet(args.index_dir)


if __name__ == "__main__":
    main()
