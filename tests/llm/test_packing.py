from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_runs,
)
from firstrung.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    reference_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, tuples


def naive_best_fit_decreasing(sizes, capacity):
    """Return sorted sequence loads from best-fit decreasing, scanning all sequences for each chunk."""
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    return sorted(loads)


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)))
def test_plan_matches_naive_best_fit_decreasing(counts):
    loads, rank = Counter(), 1
    for run in plan_runs(counts, 32):
        assert run.first_rank == rank
        rank += run.sequences * run.each
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert loads[sequence_id] == run.used
            loads[sequence_id] += run.each * run.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == naive_best_fit_decreasing(
        Counter(counts).elements(), 32
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_runs({size: 10**12 // size for size in range(1, 2049)}, 2048)) < 20_000
    )


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_sequences_contain_each_token_exactly_once(spark, like_a_cluster, tokenizer):
    boundary_rows = [(900 + count, " a" * count, "en") for count in (62, 63, 64, 127)]
    rows = [
        *((seed, generate_prose(seed, seed % 40), "en") for seed in range(150)),
        *boundary_rows,
        *edge_case_rows(),
    ]
    encoded = [
        (doc_id, [*reference_token_ids(tokenizer, text), 0]) for doc_id, text, _ in rows
    ]
    expected = [
        (doc_id, i, tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    ]
    sequences = assemble_sequences(
        pack_chunks(chunk_documents(documents(spark, rows), tokenizer, 64), 64)
    ).collect()
    actual = []
    for row in sequences:
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += zip(
            row.doc_ids, row.starts, (tuple(chunk.tolist()) for chunk in chunks)
        )
    assert Counter(actual) == Counter(expected)
    assert sorted(row.n_tokens for row in sequences) == naive_best_fit_decreasing(
        [len(chunk[2]) for chunk in expected], 64
    )


def test_offsets_are_contiguous_regardless_of_partitioning(spark, like_a_cluster):
    rows = [(doc_id, 0, 3 if doc_id % 2 else doc_id % 10 + 1) for doc_id in range(400)]
    chunks = with_clashing_columns(
        make_df(spark, rows, "doc_id long, piece int, length long")
    )
    packed = [
        pack_chunks(chunks.repartition(n_partitions), 10) for n_partitions in (1, 5)
    ]
    placements = [
        tuples(result.select("sequence_id", "offset", "length", "doc_id", "rank"))
        for result in packed
    ]
    assert placements[0] == placements[1] and len(placements[0]) == len(rows)
    sequences = defaultdict(list)
    for sequence_id, offset, length, *_ in sorted(placements[0]):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 10


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = documents(spark, [])
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(empty_df, WORD_TOKENIZER))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        chunk_documents(empty_df, WORD_TOKENIZER, id_type="u1")
    with pytest.raises(ValueError):
        plan_runs({11: 1}, 10)
