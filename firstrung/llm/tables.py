"""Corpus table reader and the tokenizer file names used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

# Resolved relative to the directory in the ``TOKENIZER_DIR`` environment variable.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Spark's default of 64 MB would make every task hold several copies of that much text.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a corpus directory.

    The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages``
    (page_id, url, html) and ``embeddings`` (vec_id, embedding). Their rows are large, so this sets
    a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
