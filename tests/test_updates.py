"""Tests for interrupting and resuming the correction jobs and streaming queries."""

import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS
from scoreatlas.jobs import corrections
from scoreatlas.plans import profiles_sql, updates, updates_sql
from scoreatlas.plans.common_sql import IN_COHORT, ROW_MEAN, cast_records
from scoreatlas.sources.tables import SCHEMAS, read_table
from scoreatlas.storage import versions
from scoreatlas.storage.filesystem import get_uri_path
from scoreatlas.storage.versions import load_table, require_version
from scoreatlas.streaming import runner
from scoreatlas.streaming.corrections import (
    load_latest_corrections,
    track_daily_corrections,
    track_latest_corrections,
)
from scoreatlas.streaming.ingest import ingest_arriving_files, load_ingested
from scoreatlas.streaming.profiles import track_city_profile
from tests.support.awkward import awkward_tables
from tests.support.builders import (
    make_arrow_table,
    make_candidate,
    make_correction,
    make_csv,
    make_df,
    write_files,
    write_tables,
)
from tests.support.compare import assert_matches_sql, select_columns, read_stored_files
from tests.support.plain_files import parse_delimited_records


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path, **awkward_tables())


def test_merge_is_atomic_and_idempotent(spark, tables, tmp_path):
    folder = str(tmp_path / "candidates")
    changes_df = read_table(spark, tables, "corrections")
    corrections.store_candidates(read_table(spark, tables, "microdata"), folder)
    failing_df = changes_df.withColumn(
        "nu_nota_ch",
        F.when(F.col("correction_id") == 70, F.raise_error("stopped")).otherwise("1"),
    )
    with pytest.raises(Exception, match="stopped"):
        corrections.merge_corrections(failing_df, folder)
    assert (
        corrections.load_candidates(spark, folder)
        .filter("correction_id IS NOT NULL")
        .isEmpty()
    )

    for batch_df in (
        changes_df.filter("change_type = 'delete'"),
        changes_df.filter("change_type = 'upsert'"),
        changes_df,
    ):
        corrections.merge_corrections(batch_df, folder)
    assert_matches_sql(
        corrections.load_candidates(spark, folder),
        updates_sql.CORRECTED_CANDIDATES,
        tables,
    )


def test_refresh_resumes_after_last_committed_batch(
    spark, tables, tmp_path, monkeypatch
):
    folder = str(tmp_path / "profile")
    apply_batch = corrections.apply_batch
    inputs = read_table(spark, tables, "microdata"), read_table(
        spark, tables, "corrections"
    )

    def apply_then_fail(*args):
        apply_batch(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "apply_batch", apply_then_fail)
        corrections.refresh_city_profile(*inputs, folder, batches=5)
    for _ in range(2):
        assert_matches_sql(
            corrections.refresh_city_profile(*inputs, folder),
            updates_sql.CORRECTED_CITY_PROFILE,
            tables,
        )
        assert require_version(folder).number == 4

    corrections.apply_batch(inputs[1], folder)
    assert_matches_sql(
        corrections.load_city_profile(spark, folder),
        updates_sql.CORRECTED_CITY_PROFILE,
        tables,
    )


def test_refresh_applies_new_corrections_with_same_or_earlier_received_time(
    spark, tmp_path
):
    records_df = make_df(
        spark,
        "microdata",
        [make_candidate(n, "001", "AA", 100 * n) for n in (1, 2, 3, 4)],
    )
    changes = [make_correction(1, make_candidate(1, "001", "AA", 700), 5)]

    def refresh_and_collect():
        profile_df = corrections.refresh_city_profile(
            records_df, make_df(spark, "corrections", changes), str(tmp_path)
        )
        return profile_df.select("head_count", "nota_med").collect()

    assert refresh_and_collect() == [(4, 400)]
    changes += [make_correction(2, 2, 5), make_correction(3, 3, 1)]
    assert refresh_and_collect() == refresh_and_collect() == [(2, 550)]


def test_batch_reads_only_affected_buckets_and_compaction_is_lossless(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FAN_IN", 2)
    folder = str(tmp_path)
    records_df = make_df(
        spark, "microdata", [make_candidate(n, "001", "AA") for n in range(100)]
    )
    corrections.store_city_profile(records_df, folder, bucket_records=10)
    stored_df = corrections.CandidateTable.load(spark, folder).records
    affected_ids = [row.nu_inscricao for row in stored_df.filter("bucket = 0").head(3)]
    for file in stored_df.inputFiles():
        if "/bucket=0/" not in file:
            # Corrupt the file so that any job that reads it fails.
            Path(get_uri_path(file)).write_bytes(b"unreadable")
    for candidate_id in (*affected_ids, affected_ids[0]):
        corrections.apply_batch(
            make_df(
                spark, "corrections", [make_correction(candidate_id, candidate_id, 1)]
            ),
            folder,
        )
    assert corrections.load_city_profile(spark, folder).first().head_count == 97
    assert len(require_version(folder).parts) == 2


def crash_after_publish(start_query, monkeypatch):
    """Fail a streaming query after its batch is published but before Spark commits it to the checkpoint."""

    @contextmanager
    def fail_on_exit(spark):
        yield
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(runner, "workspace", fail_on_exit)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("track", "table", "statement"),
    [
        (track_city_profile, "microdata", profiles_sql.CITY_PROFILE),
        (track_latest_corrections, "corrections", updates_sql.LATEST_CORRECTIONS),
        (track_daily_corrections, "corrections", updates_sql.DAILY_CORRECTIONS),
    ],
    ids=["profile", "latest", "daily"],
)
def test_stream_resumes_without_losing_or_double_counting_rows(
    spark, tables, tmp_path, monkeypatch, track, table, statement
):
    rows = awkward_tables()[table]
    input_dir = Path(tmp_path, "inbox")
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def start_query():
        return track(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir)), output_dir
        )

    pq.write_table(make_arrow_table(table, rows[:2]), input_dir / "first.parquet")
    crash_after_publish(start_query, monkeypatch)
    assert load_table(spark, runner.get_table_folder(output_dir)).count() > 0
    pq.write_table(make_arrow_table(table, rows[2:]), input_dir / "second.parquet")
    start_query().awaitTermination()
    result_df = load_table(spark, runner.get_table_folder(output_dir))
    result_df = (
        load_latest_corrections(spark, output_dir)
        if track is track_latest_corrections
        else result_df
    )
    assert_matches_sql(result_df, statement, tables)


def test_correction_stream_uses_session_partitions_and_rocksdb_and_writes_only_changes(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "output")
    n_partitions = spark.sparkContext.defaultParallelism + 3
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    Path(tmp_path, "inbox").mkdir()
    for file_name, rows in (
        ("many", [make_correction(n, n, 1) for n in range(100)]),
        ("one", [make_correction(100, 7, 2)]),
    ):
        pq.write_table(
            make_arrow_table("corrections", rows), tmp_path / "inbox" / file_name
        )
        stream_df = session.readStream.schema(SCHEMAS["corrections"]).parquet(
            str(tmp_path / "inbox")
        )
        (query := track_latest_corrections(stream_df, output_dir)).awaitTermination()
    for state in query.lastProgress.stateOperators:
        assert (
            state.numShufflePartitions == n_partitions
            and "rocksdbSstFileSize" in state.customMetrics
        )
    assert (
        spark.read.parquet(
            require_version(runner.get_table_folder(output_dir)).path
        ).count()
        == 1
    )
    latest_df = load_latest_corrections(spark, output_dir).select(
        "nu_inscricao", "correction_id"
    )
    assert sorted(latest_df.collect()) == [
        (n, 100 if n == 7 else n) for n in range(100)
    ]


def stream_delivery(session, folder, file_name, rows):
    """Add an input file under ``folder``, run the latest-corrections query to completion and return state metrics."""
    Path(folder, "inbox").mkdir(exist_ok=True)
    pq.write_table(make_arrow_table("corrections", rows), folder / "inbox" / file_name)
    stream_df = session.readStream.schema(SCHEMAS["corrections"]).parquet(
        str(folder / "inbox")
    )
    (
        query := track_latest_corrections(stream_df, str(folder / "output"))
    ).awaitTermination()
    return query.lastProgress.stateOperators


def test_stream_updates_state_without_tracking_total_rows(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    state_metrics = stream_delivery(
        session, tmp_path, "first", [make_correction(n, n, 1) for n in range(100)]
    )
    assert {(state.numRowsUpdated, state.numRowsTotal) for state in state_metrics} == {
        (100, 0)
    }
    assert session.conf.getAll == original_conf


def test_stream_with_nulls_and_duplicates_resumes_when_state_row_tracking_is_toggled(
    spark, tmp_path
):
    tracking_session = spark.newSession()
    tracking_session.conf.set(runner.TRACK_STATE_ROWS_SETTING, "true")
    first = [
        make_correction(1, make_candidate(1, None, None), 5),
        make_correction(2, 2, 5) | {"nu_inscricao": None},
    ]
    second = [
        make_correction(3, 1, 9) | {"issued_at": None},
        make_correction(None, 3, 1) | {"change_type": None},
    ]

    stream_delivery(tracking_session, tmp_path, "first", first * 2)
    stream_delivery(spark, tmp_path, "second", first + second)
    stream_delivery(spark, tmp_path, "empty", [])
    state_metrics = stream_delivery(
        tracking_session, tmp_path, "third", [*first, *second, make_correction(4, 1, 2)]
    )
    assert sorted(state.numRowsTotal for state in state_metrics) == [3, 5]
    assert set(load_latest_corrections(spark, str(tmp_path / "output")).collect()) == {
        (1, 1, "upsert", True, 3),
        (None, 2, "delete", False, 1),
        (3, None, None, False, 1),
    }


def test_files_are_ingested_exactly_once_regardless_of_name(
    spark, tmp_path, monkeypatch
):
    content = make_csv([make_candidate(1, "001", "AA")])
    names = [".b.csv", "_a.csv", "_d/c.csv", "first.csv", "k=v/e.csv"]
    input_dir = write_files(tmp_path / "in box", dict.fromkeys(names[:2], content))
    output_dir = str(tmp_path / "output")
    crash_after_publish(
        lambda: ingest_arriving_files(spark, input_dir, output_dir), monkeypatch
    )
    write_files(input_dir, dict.fromkeys(names[2:], content))
    for _ in range(2):
        ingest_arriving_files(spark, input_dir, output_dir).awaitTermination()
    assert (
        sorted(row.file_path for row in load_ingested(spark, output_dir).collect())
        == names
    )


def test_running_stream_detects_new_file(spark, tmp_path):
    write_files(tmp_path, {"upload": make_csv([make_candidate(1, "001", "AA")])})
    Path(tmp_path, "inbox").mkdir()
    query = ingest_arriving_files(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), interval="1 second"
    )
    try:
        Path(tmp_path, "upload").rename(tmp_path / "inbox" / "_late.csv")
        deadline = time.monotonic() + 120
        while load_ingested(spark, str(tmp_path / "output")).isEmpty():
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()


def test_streaming_ingest_matches_reference_parser(spark, data_dir, tmp_path):
    records = [
        row | {"nu_ano": row["file_path"]}
        for row in parse_delimited_records(read_stored_files(data_dir, "csv_files"))
    ]
    expected_sql = f"""
        SELECT nu_ano AS file_path, count(*) AS n_records, count(*) FILTER ({IN_COHORT}) AS n_cohort,
               count({ROW_MEAN}) FILTER ({IN_COHORT}) AS n_complete
        FROM ({cast_records("microdata")}) GROUP BY 1"""
    reference_dir = write_tables(
        tmp_path, microdata=select_columns(records, "nu_ano", *ANALYSIS_COLUMNS)
    )
    assert_matches_sql(
        updates.stream_file_ingest(spark, data_dir), expected_sql, reference_dir
    )
