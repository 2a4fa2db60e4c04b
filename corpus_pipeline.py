"""From raw documents to packed training sequences: filter twice, deduplicate twice and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Its result is
materialized as Parquet in the shared directory before the next stage starts, so losing an executor
never causes an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from firstrung.llm import packing
from firstrung.llm.documents import filter_trusted_documents
from firstrung.llm.perplexity_filter import filter_by_perplexity
from firstrung.llm.quality_rules import filter_by_quality
from firstrung.llm.scratch import store
from firstrung.llm.simhash import drop_near_duplicates
from firstrung.llm.substring_dedup import apply_substring_dedup
from firstrung.llm.tables import WORD_TOKENIZER, read_corpus_table
from firstrung.session import build_session

SEQUENCE_LENGTH = 2048


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or very different from those labelled as good."""
    return filter_by_quality(
        docs, filter_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose perplexity is unusually high for their language."""
    return filter_by_perplexity(
        docs, filter_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 words or more, and drop documents left empty."""
    return apply_substring_dedup(docs, window=20).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with token ids encoded as little-endian 16-bit integers."""
    chunks = packing.chunk_documents(
        docs, WORD_TOKENIZER, SEQUENCE_LENGTH, id_type="<u2"
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks, SEQUENCE_LENGTH))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    The first stage drops null and empty texts. Other nulls and any extra columns pass through to
    the last stage, which ignores them. Duplicate rows are packed at most once, and empty input
    produces no sequences.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the corpus folder, with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
