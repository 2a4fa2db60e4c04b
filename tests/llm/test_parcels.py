import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays

from firstrung.llm.blocks import block_slices, lengths_to_offsets
from firstrung.llm.documents import filter_by_doc_ids
from firstrung.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    apply_by_address,
    pack,
    hash_to_addresses,
    unpack,
    unpack_all,
)
from firstrung.llm.scratch import temporary_tables
from tests.llm.corpus import documents
from tests.support import make_df, to_local_path, tuples


@settings(max_examples=100)
@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=9)))
def test_pack_unpack_round_trip(records):
    for variant in (records, np.sort(records, axis=1)):
        assert np.array_equal(unpack(pack(variant)), variant)


@pytest.mark.parametrize(
    "lengths", [[], [0], [0, 0, 0], [500], [3] * 100, [0, 90, 1, 1, 0, 200, 0]]
)
def test_block_slices_cover_each_row_exactly_once(lengths):
    rows = list(range(len(lengths)))
    assert [
        row
        for block in block_slices(lengths_to_offsets(lengths), 50)
        for row in rows[block]
    ] == rows


def test_multi_stage_shuffle_routes_records_to_correct_address(spark):
    router = ShuffleRouter(addresses=20, fan_out=3)

    def route_batches(batches):
        for batch in batches:
            keys = batch["id"].to_numpy()
            payloads = router.send(
                np.stack([hash_to_addresses(keys, router.addresses), keys])
            )
            if len(payloads) > router.fan_out:
                raise ValueError("too many parcels")
            yield from payloads.to_batches()

    def check_addresses(table):
        records = unpack_all(table["parcel"])
        return pa.table(
            {"key": records[1], "arrived": records[0] == table["address"][0].as_py()}
        )

    sent = spark.range(2000, numPartitions=4).mapInArrow(route_batches, PAYLOAD_SCHEMA)
    received = apply_by_address(
        router.deliver(sent), check_addresses, "key long, arrived boolean"
    )
    assert sorted(tuples(received)) == [(key, True) for key in range(2000)]


def test_filter_by_doc_ids_keeps_only_matching_rows(spark, like_a_cluster):
    docs = documents(
        spark, [(doc_id, "text", "en") for doc_id in [*range(-5, 300), 7, None]]
    )
    filtered_df = filter_by_doc_ids(
        docs, make_df(spark, [(7,), (7,), (-5,), (299,), (900,), (None,)], "doc_id int")
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [-5, 7, 7, 299]


def test_temporary_tables_are_deleted_on_exit(spark):
    with temporary_tables(spark) as materialize:
        files = materialize(spark.range(5)).inputFiles()
        assert all(to_local_path(file).exists() for file in files)
    assert files and not any(to_local_path(file).exists() for file in files)
