"""Tests for streaming jobs, covering late data, duplicates and crashes before a checkpoint commit."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mergeproof.plans.extract_sql import EXTRACT_ACCOUNT_SQL
from mergeproof.plans.transform_sql import TRANSFORM_ACCOUNT_SQL
from mergeproof.streaming import accounts, arrivals, uploads
from tests.support import (
    make_account,
    assert_matches_sql,
    to_multiset,
    configured,
    write_exports,
    write_rows,
)

# This hour does not exist in New York because of the daylight saving time transition.
BASE_TIME = datetime(2024, 3, 10, 2)


def at(minutes):
    return BASE_TIME + timedelta(minutes=minutes)


def make_attempt(upload_id, key, status, minutes):
    base_fields = dict(run_name="mock_3", entity="account", uploaded_at=at(minutes))
    return dict(base_fields, upload_id=upload_id, record_key=key, upload_status=status)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a function that crashes a job between a batch write and its commit, then restarts it."""

    def process_batches_with_crash(stream, batch_handler, *args):
        def write_then_crash(batch_df, batch_no):
            batch_handler(batch_df, batch_no)
            raise OSError("power cut")

        arrivals.process_batches(stream, write_then_crash, *args)

    def run_with_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(accounts, "process_batches", process_batches_with_crash)
            patch.setattr(uploads, "process_batches", process_batches_with_crash)
            job()
        return job()

    return run_with_restart


@pytest.mark.parametrize(
    "stream, source, sql",
    [
        (accounts.extract_arriving_accounts, "combined_account", EXTRACT_ACCOUNT_SQL),
        (accounts.transform_arriving_accounts, "data2_account", TRANSFORM_ACCOUNT_SQL),
    ],
    ids=["extract", "transform"],
)
def test_stream_equals_batch(
    spark, exports, run, tmp_path, crash_and_restart, stream, source, sql
):
    job = partial(
        stream, spark, exports, str(tmp_path), run, arrivals.Pace(max_files=1)
    )
    assert job().isEmpty()
    source_table = pq.read_table(f"{exports}/{source}.parquet")
    for file_no, chunk in enumerate(
        [source_table[1_000:], source_table[:0], source_table[:1_000]]
    ):
        pq.write_table(chunk, tmp_path / f"{file_no}.parquet")
    assert_matches_sql(crash_and_restart(job), exports, sql)


def test_processing_time_trigger_ingests_files_until_stopped(spark, run, tmp_path):
    exports = write_exports(tmp_path, data1_account=[make_account("1")])
    inbox = tmp_path / "inbox"
    write_rows(inbox / "0.parquet", "combined_account", [make_account("1")])
    write_rows(tmp_path / "later", "combined_account", [make_account("2")])
    trigger = arrivals.Pace(every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            accounts.extract_arriving_accounts, spark, exports, str(inbox), run, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "later").rename(inbox / "1.parquet")
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    origins_df = future.result().select("cust_ac_no", "origin")
    assert to_multiset(origins_df) == to_multiset([("1", "data1"), ("2", "data2")])


def test_landed_rows_are_counted_exactly_once(spark, run, tmp_path, crash_and_restart):
    source_rows = [
        make_account("1", ac_desc="a"),
        make_account("1", ac_desc="b"),
        make_account("2"),
        make_account("3"),
    ]
    exports = write_exports(
        tmp_path, data2_account=source_rows, data1_account=[make_account("3")]
    )
    job = partial(
        accounts.check_arriving_accounts, spark, exports, str(tmp_path / "inbox"), run
    )
    skipped_rows = [
        make_account("3"),
        make_account("4"),
        make_account(None),
        make_account("2", account_type="Y"),
    ]
    mismatched_row = make_account("1", ac_desc="c")

    def filter_ac_desc(df):
        return df.filter("column_name = 'ac_desc'").drop("column_name")

    write_rows(
        tmp_path / "inbox/0.parquet",
        "combined_account",
        [source_rows[1], mismatched_row, *skipped_rows],
    )
    assert filter_ac_desc(job()).first() == (2, 1)
    write_rows(
        tmp_path / "inbox/1.parquet",
        "combined_account",
        [mismatched_row, mismatched_row, make_account("2")],
    )
    counts_df = crash_and_restart(job)
    assert filter_ac_desc(counts_df).first() == (5, 3)
    assert to_multiset(counts_df.select("rows_checked")) == {(5,): 24}
    exceptions_df = filter_ac_desc(run.read(spark, "stream/test/account/exceptions"))
    assert to_multiset(exceptions_df) == to_multiset(
        [("1", "c", 1, 0), ("1", "c", 2, 1)]
    )


EARLY_ATTEMPTS = [
    make_attempt(2, "a", "P", 30),
    make_attempt(2, "a", "P", 30),
    make_attempt(3, "b", "E", 60),
]
LATE_ATTEMPTS = [
    make_attempt(1, "a", "E", 0),
    make_attempt(4, "b", "U", 60),
    make_attempt(5, None, "P", 61),
    EARLY_ATTEMPTS[0],
]


def test_progress_counts_attempts_by_event_time_hour(
    spark, run, tmp_path, crash_and_restart
):
    job = partial(uploads.follow_upload_progress, spark, str(tmp_path), run)
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_rows(tmp_path / "0.parquet", "upload_log", EARLY_ATTEMPTS)
        assert to_multiset(job().drop("run_name", "entity")) == to_multiset(
            [(at(0), 1, 1, 0), (at(60), 1, 0, 1)]
        )
        write_rows(tmp_path / "1.parquet", "upload_log", LATE_ATTEMPTS)
        hourly_df = crash_and_restart(job).drop("run_name", "entity")
        assert to_multiset(hourly_df) == to_multiset(
            [(at(0), 2, 1, 1), (at(60), 3, 1, 1)]
        )


def test_late_attempt_does_not_overwrite_newer_state(
    spark, run, tmp_path, crash_and_restart
):
    job = partial(uploads.follow_upload_state, spark, str(tmp_path), run)
    columns = ["record_key", "upload_id", "upload_status", "attempts"]
    write_rows(tmp_path / "0.parquet", "upload_log", EARLY_ATTEMPTS)
    assert to_multiset(job().select(columns)) == to_multiset(
        [("a", 2, "P", 1), ("b", 3, "E", 1)]
    )
    write_rows(tmp_path / "1.parquet", "upload_log", LATE_ATTEMPTS)
    assert to_multiset(crash_and_restart(job).select(columns)) == to_multiset(
        [("a", 2, "P", 2), ("b", 4, "U", 2)]
    )


def test_joins_uploads_to_landed_rows_in_either_arrival_order(
    spark, run, tmp_path, crash_and_restart
):
    inboxes = str(tmp_path / "log"), str(tmp_path / "rows")
    job = partial(uploads.follow_upload_landings, spark, *inboxes, run)

    def write_input_files(file_no, attempts, landings):
        rows = [make_account(key, modified_at=at(minutes)) for key, minutes in landings]
        write_rows(tmp_path / f"log/{file_no}.parquet", "upload_log", attempts)
        write_rows(
            tmp_path / f"rows/{file_no}.parquet",
            "combined_account",
            [*rows, make_account("c")],
        )

    initial_attempts = [
        make_attempt(1, "a", "P", 0),
        make_attempt(3, "c", "P", 0),
        make_attempt(4, "a", "E", 0),
    ]
    write_input_files(0, initial_attempts, [("a", 50), ("b", 60), ("c", -1)])
    assert dict(job().select("upload_id", "landed_at").collect()) == {
        1: at(50),
        3: None,
    }
    write_input_files(
        1, [make_attempt(2, "b", "P", 0), initial_attempts[0]], [("a", 0), ("c", 61)]
    )
    landings_df = crash_and_restart(job).select("upload_id", "landed_at")
    assert to_multiset(landings_df) == to_multiset([(1, at(0)), (2, at(60)), (3, None)])
