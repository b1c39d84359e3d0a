from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from safetylake.domain import RAW_FEATURES
from safetylake.monitoring.service import hourly_metrics, service_summary
from safetylake.sources.prediction_log import parse_log_records
from safetylake.sources.requests import request_outcomes
from safetylake.sources.tables import read_table
from safetylake.streaming import jobs, queries
from safetylake.streaming.backfill import backfill, split_into_batches
from tests.builders import make_log_line, make_log_table, requests
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("ids", [[], [7], [-5, 2**62, 2**62 + 1, 3], list(range(100))])
def test_batches_contain_every_row_once_and_in_order(table, ids):
    batches = split_into_batches(table("id bigint", ids), "id", 3)
    assert [row_id for batch_df in batches for (row_id,) in rows(batch_df)] == sorted(
        ids
    )


def test_late_record_is_counted_in_its_event_time_hour(spark, folder):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    next_year_line = make_log_line("2026-01-01T00:00:00Z")
    log_df = make_log_table(
        spark,
        make_log_line(latency_ms=10),
        next_year_line,
        "",
        make_log_line(latency_ms=30),
    )
    result_df = backfill(
        jobs.HourlyServiceMetrics(folder / "inbox", folder),
        log_df,
        "line_no",
        deliveries=4,
    )
    assert rows(result_df, "requests", "model_version", "mean_latency_ms") == [
        (1, "none", None),
        (2, "none", 20),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


@pytest.mark.parametrize("deliveries", [1, 2])
def test_line_with_byte_order_mark_is_dropped_regardless_of_batch_boundaries(
    spark, folder, deliveries
):
    log_df = make_log_table(spark, make_log_line(), "\ufeff" + make_log_line())
    job = jobs.HourlyServiceMetrics(folder / "inbox", folder)
    for batch_index in range(deliveries):
        job.deliver(
            log_df.filter(f"line_no % {deliveries} = {batch_index}").coalesce(1)
        )
        job.catch_up()
    assert (
        rows(job.result(), "requests")
        == rows(hourly_metrics(parse_log_records(log_df)), "requests")
        == [(1,)]
    )


def test_line_with_unquoted_nan_or_trailing_text_is_dropped(spark):
    lines = [
        make_log_line(latency_ms=latency)
        for latency in (10, 20, 30, float("nan"), float("inf"))
    ]
    # Synthetic JSON, deliberately malformed.
    lines += [
        make_log_line(input={"hour": float("nan")}),
        lines[0] + '],"x":[1',
        lines[0] + '],"complete":true} garbage',
    ]
    summary_df = service_summary(parse_log_records(make_log_table(spark, *lines)))
    assert rows(summary_df, "requests", "latency_p95_ms", "latency_max_ms") == [
        (3, 29, 30)
    ]


def test_replaying_stored_but_uncommitted_batch_does_not_double_count(
    spark, small_data, folder
):
    class FailAfterWriteJob(jobs.HourlyServiceMetrics):
        def _store(self, updates_df, batch_id):
            super()._store(updates_df, batch_id)
            raise OSError("lost before the commit")

    log_df = read_table(spark, small_data, "prediction_log")
    first_batch_df, second_batch_df = split_into_batches(log_df, "line_no", 2)
    job, failing_job = (
        job_cls(folder / "inbox", folder)
        for job_cls in (jobs.HourlyServiceMetrics, FailAfterWriteJob)
    )
    job.deliver(first_batch_df)
    job.catch_up()
    job.deliver(second_batch_df)
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up()
    job.catch_up()
    assert_same_rows(job.result(), hourly_metrics(parse_log_records(log_df)).toArrow())


def test_daily_percentiles_stay_within_rank_error_bound(spark, medium_data):
    records_df = parse_log_records(
        read_table(spark, medium_data, "prediction_log")
    ).filter("status = 'ok'")
    latencies_by_day = defaultdict(list)
    for logged_at, latency in rows(
        records_df.select("logged_at", "latency_ms").dropna()
    ):
        latencies_by_day[logged_at.date()].append(latency)
    daily_stats = rows(queries.stream_latency_percentiles(spark, medium_data))
    assert [row[0] for row in daily_stats] == sorted(latencies_by_day)
    for day, count, *estimates, max_latency, exceeds_threshold in daily_stats:
        values = latencies_by_day[day]
        assert (count, max_latency, exceeds_threshold) == (
            len(values),
            max(values),
            estimates[1] > 300,
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * count - 1
            )


def test_intake_stores_each_request_once_as_accepted_or_rejected(
    spark, small_data, folder
):
    requests_df = read_table(spark, small_data, "scoring_requests")
    backfill(
        jobs.RequestIntake(folder / "inbox", folder),
        requests_df,
        "request_id",
        deliveries=2,
    )
    restarted_job = jobs.RequestIntake(folder / "inbox", folder)
    restarted_job.catch_up()
    batch_outcomes_df = request_outcomes(requests_df)
    accepted_df = batch_outcomes_df.filter("record_no > 0")
    rejected_df = batch_outcomes_df.filter("record_no = 0")
    assert rows(restarted_job.result()) == rows(
        accepted_df, "request_id", "record_no", "received_at", *RAW_FEATURES
    )
    assert (
        rows(restarted_job.refused())
        == rows(rejected_df, "request_id", "received_at", "bad_fields")
        != []
    )


def test_streams_without_input_have_empty_results(spark, folder):
    assert backfill(
        jobs.DailyLatency(folder / "lines", folder / "a"),
        make_log_table(spark),
        "line_no",
    ).isEmpty()
    assert backfill(
        jobs.RequestIntake(folder / "calls", folder / "b"),
        requests(spark),
        "request_id",
    ).isEmpty()
