"""Queries that run each corpus operator on a full table in a corpus directory and return a compact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from firstrung.llm import bpe, html_extraction, packing, top_k
from firstrung.llm.documents import filter_trusted_documents, sanitize_text, words
from firstrung.llm.perplexity_filter import evaluate_perplexity
from firstrung.llm.quality_rules import fit_log_ratios, evaluate_quality
from firstrung.llm.sharding import assign_shards
from firstrung.llm.simhash import near_duplicate_groups
from firstrung.llm.substring_dedup import remove_duplicate_substrings
from firstrung.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, read_corpus_table
from firstrung.llm.token_counts import count_tokens


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, trusted-to-raw log ratio and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted = filter_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return evaluate_quality(docs, fit_log_ratios(docs, trusted))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, keeping identical texts together."""
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=16
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages, returning word counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    digest = sha2(concat_ws(" ", words(sanitize_text())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.encode_text("text", BYTE_TOKENIZER).alias("ids")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode_token_ids("ids", BYTE_TOKENIZER), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, linked within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trigram model of the trusted documents, and its ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_perplexity(
        docs,
        filter_trusted_documents(docs, read_corpus_table(spark, data_dir, "labels")),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = html_extraction.extract_main_text(
        "html", html_extraction.fit_block_classifier(pages)
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantized("embedding", scale=256, wide=True).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), BYTE_TOKENIZER
    )
    return counts.withColumn("over_limit", col("n_tokens") > 1024)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), WORD_TOKENIZER, length=2048
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), length=2048
    )
