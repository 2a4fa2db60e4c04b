"""Synthetic documents, including edge cases, for testing the corpus operators."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Column names used by the operators themselves, plus one that requires quoting.
CLASHING_NAMES = (
    "address bits bucket carried cell checksum count digest doc fingerprint first h id ids kept length n_tokens "
    "n_words number offset parcel perplexity piece place rank removed rest row score shard size slot start windows "
    "words _lookup_key _place _slice a.b"
).split()

# Synthetic tokenizer edge cases: unusual whitespace, contractions, special tokens, non-Latin scripts and case folding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two\u00a0words\u2003or\x85more\x1c  \n\n",
    "It's they'RE we'll've 's ''d !'t\n'm 1'll x'",
    "a<|endoftext|>b <|endoftext|>  <|startoftext|>'s<|ENDOFTEXT|><|endoftext",
    "|>ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301 \u0301x 2½ ٣٤ 1234.5",
    "日本語のテキスト 👩\u200d🔬🙂 \U0010ffff\x00 \ufeff\ufffd",
    "same line\nsame line\n \n \nsame line\r\nsame line",
]


def generate_prose(seed: int, n_words: int, letters: str = "aeinorst") -> str:
    """Generate seeded random sentences of synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    words = rng.choices(
        _lexicon(letters), [1 / (rank + 3) for rank in range(600)], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


@cache
def _lexicon(letters: str) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(600)]


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [
        (first_id + index, text, None)
        for index, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(-1001, 60_000)])
    ]
    duplicate_row = (first_id + 50, generate_prose(-1002, 70), "en")
    same_id_rows = [
        (first_id + 51, generate_prose(seed, 70), "en") for seed in (-1003, -1004)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_prose(-1005, 70), "en"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library(file).encode(text or "", add_special_tokens=False).ids
