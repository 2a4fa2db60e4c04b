"""Tests for the named corpus queries and the pipeline, run against the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from firstrung.llm import queries, sql
from firstrung.llm.__main__ import main
from firstrung.llm.scratch import store
from firstrung.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, read_corpus_table
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    reference_token_ids,
    generate_prose,
    split_words,
)
from tests.support import assert_tables_equal, make_df, read_table_rows, tuples


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def load_texts_by_doc_id(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def load_quality_by_doc_id(data_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_rules_match_reference_sql_and_labels(spark, sample_dir):
    result_df = store(queries.quality_rules(spark, sample_dir))
    labels = load_quality_by_doc_id(sample_dir)
    assert_tables_equal(
        result_df.drop("kept", "log_ratio"), run_sql(sql.TEXT_STATISTICS, sample_dir)
    )
    labelled_rows = [row for row in result_df.collect() if row.doc_id in labels]
    assert all(
        row.kept == (labels[row.doc_id] == 1 and not row.base_failed)
        for row in labelled_rows
    )


def test_substring_dedup_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        queries.substring_dedup(spark, sample_dir),
        run_sql(sql.SUBSTRING_DEDUP, sample_dir),
    )


def test_nearest_vectors_match_reference_sql(spark, large_sample_dir):
    assert_tables_equal(
        queries.nearest_vectors(spark, large_sample_dir),
        run_sql(sql.NEAREST_VECTORS, large_sample_dir),
    )


def test_cli_writes_balanced_shards(spark, sample_dir, tmp_path):
    main(
        ["balanced_shards", "--data", sample_dir, "--output", str(tmp_path / "places")]
    )
    shard_sizes = dict(
        spark.read.parquet(str(tmp_path / "places"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.15 * min(shard_sizes.values())


def test_tokens_match_reference_tokenizer(spark, sample_dir):
    texts = load_texts_by_doc_id(sample_dir)
    ids = {
        doc_id: reference_token_ids(BYTE_TOKENIZER, text)
        for doc_id, text in texts.items()
    }
    digests = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(",".join(map(str, ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert sorted(tuples(queries.bpe_round_trip(spark, sample_dir))) == sorted(digests)
    counts = [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 1024)
        for doc_id, text in texts.items()
    ]
    assert sorted(tuples(queries.token_counts(spark, sample_dir))) == sorted(counts)


def test_chunks_match_reference_tokenizer_and_pack_efficiently(spark, sample_dir):
    expected = []
    for doc_id, text in load_texts_by_doc_id(sample_dir).items():
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 0], "<u4")
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    packed = tuples(queries.packed_pieces(spark, sample_dir))
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert 2048 * len({row[5] for row in packed}) < 1.01 * sum(row[3] for row in packed)


def test_exact_duplicates_share_simhash_group(spark, sample_dir):
    texts = load_texts_by_doc_id(sample_dir)
    groups = queries.simhash_groups(spark, sample_dir).collect()
    assert len(groups) == len(texts) and all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups
    )
    assert len({(texts[row.doc_id], row.component_id) for row in groups}) == len(
        set(texts.values())
    )


def test_perplexity_filter_rejects_most_unseen_low_quality_documents(spark, sample_dir):
    labels = load_quality_by_doc_id(sample_dir)
    results = queries.perplexity_filter(spark, sample_dir).collect()
    outcome_counts = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if row.n_tokens > 50
    )
    assert (
        outcome_counts[1, False] == 0
        and outcome_counts[0, False] > 2 * outcome_counts[0, True]
    )
    assert outcome_counts[None, False] < 0.17 * outcome_counts[None, True]


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<br?>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(tuples(queries.page_texts(spark, sample_dir))) == sorted(expected)


def test_pipeline_stages_filter_deduplicate_and_pack_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    input_dtypes = docs.dtypes
    stage_texts = [load_texts_by_doc_id(sample_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sample_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    raw, after_quality, after_perplexity, deduped, substring_deduped = stage_texts
    assert (
        deduped.items()
        < after_perplexity.items()
        <= after_quality.items()
        < raw.items()
        and len(after_perplexity) > 0.99 * len(after_quality)
    )
    assert len(set(deduped.values())) == len(deduped)
    passage_counts = Counter(
        p
        for text in substring_deduped.values()
        for p in set(zip(*(split_words(text)[i:] for i in range(50))))
    )
    assert max(passage_counts.values()) == 1 and substring_deduped != deduped
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u2").tolist()
    )
    assert token_counts == Counter(
        token
        for text in substring_deduped.values()
        for token in [*reference_token_ids(WORD_TOKENIZER, text), 0]
    )


def run_pipeline(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [*((row[0], 1) for row in rows[:20]), (None, 1), (25, None)]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    sequences = corpus_pipeline.run(spark, str(data_dir)).collect()
    return Counter(
        doc_id
        for row in sequences
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *((seed, generate_prose(seed, 300), "en") for seed in range(30)),
        (30, generate_prose(0, 300), "en"),
        *edge_case_rows(),
    ]
    assert run_pipeline(spark, tmp_path, rows) == Counter(
        [*range(30), 1010, 1050, 1051, 1051, None]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == Counter()
