"""Tests for the candidate table's storage layout and the shuffles needed to write and read it."""

import pytest
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID, CITY
from scoreatlas.jobs import corrections
from scoreatlas.storage.versions import new_version
from tests.support.builders import make_candidate, make_correction, make_df


def make_candidates_df(spark, candidate_ids):
    return make_df(
        spark, "microdata", [make_candidate(n, "001", "AA") for n in candidate_ids]
    )


def make_deletes_df(spark, candidate_ids):
    return make_df(
        spark, "corrections", [make_correction(n, n, 1) for n in candidate_ids]
    )


def collect_candidate_ids(df):
    return sorted(row[CANDIDATE_ID] for row in df.collect())


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate a large correction log."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(("copies", "n_shuffles"), [(1, 1), (500, 2)])
def test_only_heavily_duplicated_records_are_shuffled_twice(
    session, tmp_path, monkeypatch, capsys, copies, n_shuffles
):
    monkeypatch.setattr(
        corrections, "write_clustered", lambda df, *args, **kwargs: df.explain()
    )
    corrections.store_candidates(
        make_candidates_df(session, [*range(1000), *[7] * copies]), str(tmp_path)
    )
    assert capsys.readouterr().out.count("Exchange") == n_shuffles


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_correction_log_join_does_not_shuffle_stored_records(
    session, tmp_path, capsys, key_type
):
    table_dir = str(tmp_path / "it's 50%")
    initial_tables = session.catalog.listTables()
    session.conf.set("spark.sql.shuffle.partitions", 19)
    records_df = make_candidates_df(session, range(1000)).withColumn(
        CANDIDATE_ID, F.col(CANDIDATE_ID).cast(key_type)
    )
    corrections.store_candidates(records_df, table_dir, bucket_records=600)
    corrections.merge_corrections(make_deletes_df(session, range(100)), table_dir)

    table = corrections.CandidateTable.load(session, table_dir)
    table.rows().explain()
    plan = capsys.readouterr().out.split("FileScan")[0]
    assert "LeftAnti" in plan and "Exchange" not in plan
    assert collect_candidate_ids(table.rows()) == list(range(100, 1000))
    assert (
        len(table.records.inputFiles()) == 20
        and session.catalog.listTables() == initial_tables
    )


def test_deduplicates_only_identical_records(session, tmp_path):
    records = [
        make_candidate(1, "a", "AA"),
        make_candidate(1, "b", "AA"),
        make_candidate(2, None, None),
        make_candidate(3, "", ""),
    ]
    records += [make_candidate(4, "a", "AA"), make_candidate(4, "b", "AA")]
    records = (
        records * 2
        + [make_candidate(None, "a", "AA"), make_candidate(None, "b", "AA")] * 50
    )
    changes = [
        make_correction(1, make_candidate(4, None, None), 1),
        make_correction(2, make_candidate(None, "c", "AA"), 1),
    ] * 2
    corrections.store_candidates(make_df(session, "microdata", records), str(tmp_path))
    corrections.merge_corrections(
        make_df(session, "corrections", changes), str(tmp_path)
    )

    rows = (
        corrections.load_candidates(session, str(tmp_path))
        .select(CANDIDATE_ID, CITY, "correction_id")
        .collect()
    )
    uncorrected_rows = [
        (1, "a", None),
        (1, "b", None),
        (2, None, None),
        (3, "", None),
        (None, "a", None),
        (None, "b", None),
    ]
    assert len(rows) == 8 and set(rows) == {
        *uncorrected_rows,
        (4, None, 1),
        (None, "c", 2),
    }


def test_upserts_into_empty_table(session, tmp_path):
    corrections.store_candidates(make_candidates_df(session, []), str(tmp_path))
    assert corrections.load_candidates(session, str(tmp_path)).isEmpty()
    changes_df = make_df(
        session, "corrections", [make_correction(1, make_candidate(5, "001", "AA"), 1)]
    )
    corrections.merge_corrections(changes_df, str(tmp_path))
    assert collect_candidate_ids(
        corrections.load_candidates(session, str(tmp_path))
    ) == [5]


def test_unclustered_table_supports_merge_and_read(session, tmp_path):
    bucket_col = F.expr(f"int(pmod(xxhash64({CANDIDATE_ID}), 10)) AS bucket")
    with new_version(str(tmp_path), n_buckets=10) as path:
        records_df = make_candidates_df(session, range(100)).select(
            CANDIDATE_ID, *ANALYSIS_COLUMNS, bucket_col
        )
        records_df.coalesce(1).write.partitionBy("bucket").parquet(f"{path}/records")
    corrections.merge_corrections(make_deletes_df(session, range(50)), str(tmp_path))

    table = corrections.CandidateTable.load(session, str(tmp_path))
    assert collect_candidate_ids(table.rows()) == list(range(50, 100))
    assert collect_candidate_ids(
        table.touched_by(make_deletes_df(session, [1, 60, 70])).rows()
    ) == [60, 70]
