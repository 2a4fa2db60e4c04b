"""Test that the archive appends batches without rewriting history and overwrites re-ingested batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from firstrung.operators.lineage import stage
from firstrung.sources.archive import Archive
from tests.support import executed_plans, make_df, to_local_path, tuples


@pytest.fixture
def archive(spark, workspace) -> Archive:
    return Archive(spark, workspace.batch_archive.folder, merge_from=3)


@pytest.fixture
def batches(spark):
    def make_batches(first_id: int, last_id: int, text: str = "first"):
        return (
            spark.range(first_id, last_id + 1, numPartitions=1)
            .toDF("batch_id")
            .withColumn("text", lit(text))
        )

    return make_batches


def count_rows_per_write(archive: Archive) -> list[int]:
    version_dirs = (to_local_path(version.path) for version in archive.versions())
    return [
        sum(pq.read_metadata(part).num_rows for part in path.glob("*/*.parquet"))
        for path in version_dirs
    ]


def test_compacts_small_segments_without_rewriting_history(archive, batches):
    (history_segment,) = archive.replace(batches(-1000, -1)).segments()
    for batch_id in range(30):
        archive.replace(batches(batch_id, batch_id))
    assert tuples(archive.read()) == tuples(batches(-1000, 29))
    assert history_segment in archive.segments() and len(archive.segments()) < 10
    assert sum(count_rows_per_write(archive)[1:]) < 30 * 4
    assert (
        tuples(archive.read_batch(7)) == [(7, "first")]
        and len(archive.read_batch(7).inputFiles()) == 1
    )


def test_overlapping_writes_replace_batches_with_bounded_write_amplification(
    archive, batches, workspace
):
    for run in range(6):
        archive.replace(batches(100 * run, 100 * run + 100, f"run {run}"))
    assert sorted(tuples(archive.read())) == [
        (batch_id, f"run {min(batch_id // 100, 5)}") for batch_id in range(601)
    ]
    assert sorted(count_rows_per_write(archive))[-2] == 201
    expired = workspace.superseded()
    assert expired and not any(
        path.endswith(segment.name)
        for path in expired
        for segment in archive.segments()
    )


def test_withdraw_and_remove_delete_matching_rows(archive, batches):
    archive.replace(batches(1, 0))
    assert (
        archive.exists()
        and archive.read().columns == ["batch_id", "text"]
        and archive.read().isEmpty()
    )
    archive.replace(batches(1, 3)).replace(batches(4, 5, "second")).replace(
        batches(1, 0), withdraw=batches(2, 2)
    )
    archive.remove(batches(0, 0, "second").select("text"))
    assert tuples(archive.read()) == [(1, "first"), (3, "first")]
    assert (
        archive.versions()
        == archive.remove(batches(0, 0, "second").select("text")).versions()
    )


@pytest.mark.parametrize(
    "sizes", [(4, 4, 1), (4, 4, 4, 4)], ids=["large and small", "piled up"]
)
def test_remove_preserves_false_positives_in_staged_candidates(
    archive, batches, monkeypatch, sizes
):
    monkeypatch.setattr("firstrung.operators.joins.SIEVE_WORDS", 1)
    monkeypatch.setattr("firstrung.sources.archive._UNMOVED_ROWS", 2)
    for i, size in enumerate(sizes):
        archive.replace(batches(10 * i, 10 * i + size - 1))
    expected = [row for row in tuples(archive.read()) if row[0] not in (0, 20)]
    keys_df = batches(-300, 0).union(batches(20, 20)).select("batch_id")
    candidates_df = stage(archive.suspects(keys_df))
    assert {batch_id // 10 for batch_id, *_ in tuples(candidates_df)} == {0, 2}
    assert tuples(archive.remove(keys_df, candidates_df).read()) == expected


@pytest.mark.parametrize(
    ("batch_ids", "listed"),
    [
        ([7, None, 3, 7, -1], [(3, 7, 4)]),
        ([None], [(None, None, 1)]),
        ([-1], []),
        ([], []),
    ],
)
def test_records_segment_statistics_without_rereading_data(
    spark, archive, batch_ids, listed
):
    df = stage(make_df(spark, zip(batch_ids), "batch_id long")).filter(
        "batch_id IS DISTINCT FROM -1"
    )
    with executed_plans(spark) as plans:
        archive.replace(df.orderBy("batch_id"))
    assert [segment[1:] for segment in archive.segments()] == listed
    assert len(plans) == 1


def test_interrupted_write_leaves_archive_unchanged(archive, batches, stopping_at):
    archive.replace(batches(1, 2))
    with stopping_at(archive.folder):
        archive.replace(batches(2, 3, "second"))
    assert tuples(archive.read()) == [(1, "first"), (2, "first")]
