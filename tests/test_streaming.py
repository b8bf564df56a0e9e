"""Test that streaming jobs match batch results across micro-batch splits and restarts."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.orderbook import jobs as orderbook
from tallyworks.plans.orderbook.sql import BOOK_FAULTS_PER_MINUTE
from tallyworks.plans.weather import jobs, live, sql
from tallyworks.plans.weather.star import open_city_table
from tallyworks.streaming.landing import read_committed_batches
from tests.compare import assert_same_table, run_sql
from tests.support import rows


def write_landing_file(batch: pa.Table, work_dir: Path, file_index: int) -> None:
    path = work_dir / "landing" / f"{file_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(batch, path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def run_job(
    job, spark, work_dir: Path, target: str = "target", progress: str = "progress"
):
    return job(
        spark, *(str(work_dir / name) for name in ("landing", target, progress)), 1
    )


def run_and_get_table(job, spark, work_dir: Path):
    return run_job(job, spark, work_dir).table


def run_with_uncommitted_batch(job, spark, work_dir: Path, source: pa.Table):
    """Run three micro-batches, simulating a crash between writing and committing the second."""
    batch_size = len(source) // 3
    write_landing_file(source[:batch_size], work_dir, 0)
    write_landing_file(source[batch_size : 2 * batch_size], work_dir, 1)
    run_and_get_table(job, spark, work_dir)
    for commit_file in [
        *work_dir.glob("progress/**/commits/1"),
        *work_dir.glob("progress/**/commits/.1.crc"),
    ]:
        commit_file.unlink()
    write_landing_file(source[2 * batch_size :], work_dir, 2)
    return run_and_get_table(job, spark, work_dir)


def assert_matches_sql(actual_df, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert_same_table(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def responses(rough_dir) -> pa.Table:
    return pq.read_table(f"{rough_dir}/weather_responses.parquet")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (live.deduplicate, sql.FIRST_TIMELY_READINGS),
        (live.daily_means, sql.DAILY_TEMPERATURES),
    ],
    ids=["deduplicate", "daily_means"],
)
def test_stateful_streams_match_batch_sql(
    spark, tmp_path, rough_dir, responses, job, statement
):
    sorted_input = responses.sort_by(
        [("fetched_at", "ascending"), ("response_id", "ascending")]
    )
    assert_matches_sql(
        run_with_uncommitted_batch(job, spark, tmp_path, sorted_input),
        statement,
        rough_dir,
    )


def test_current_conditions_handles_out_of_order_input(
    spark, tmp_path, rough_dir, responses
):
    actual_df = run_with_uncommitted_batch(
        live.current_conditions, spark, tmp_path, responses
    )
    assert_matches_sql(actual_df, sql.CURRENT_CONDITIONS, rough_dir)


def test_hourly_load_handles_out_of_order_input(spark, tmp_path, rough_dir, responses):
    jobs.backfill_load(
        spark, f"{rough_dir}/weather_responses.parquet", str(tmp_path / "target")
    )
    assert_matches_sql(
        run_with_uncommitted_batch(jobs.hourly_load, spark, tmp_path, responses),
        sql.WEATHER_FACTS,
        rough_dir,
    )


def test_batch_replay_does_not_double_count_messages(spark, tmp_path, rough_dir):
    messages = pq.read_table(f"{rough_dir}/book_messages.parquet")
    actual_df = run_with_uncommitted_batch(
        orderbook.count_faults, spark, tmp_path, messages
    )
    assert_matches_sql(actual_df, BOOK_FAULTS_PER_MINUTE, rough_dir)


def make_live_responses(*readings: tuple[int, int, datetime, float]) -> pa.Table:
    """Build synthetic responses from (id, hours since 2025-01-01, fetch time, temperature)."""
    return pa.Table.from_pylist(
        [
            {
                "response_id": response_id,
                "city_id": 1,
                "feed": "live",
                "fetched_at": fetched_at,
                "payload": json.dumps(
                    {"dt": 1735689600 + 3600 * hour, "main": {"temp": temperature}}
                ),
            }
            for response_id, hour, fetched_at, temperature in readings
        ]
    )


def test_one_day_lateness_threshold_is_inclusive(spark, tmp_path):
    midnight = datetime(2025, 1, 2)
    past_cutoff = datetime(2025, 1, 2, 1, 0, 1)
    write_landing_file(
        make_live_responses((2, 24, midnight, 2.0), (1, 24, midnight, 1.0)), tmp_path, 0
    )
    write_landing_file(make_live_responses((3, 24, midnight, 3.0)), tmp_path, 1)
    write_landing_file(
        make_live_responses((4, 0, midnight, 4.0), (5, 1, past_cutoff, 5.0)),
        tmp_path,
        2,
    )
    assert rows(
        run_and_get_table(live.deduplicate, spark, tmp_path), "response_id"
    ) == [(1,), (4,)]


def test_load_fails_when_target_remains_empty(spark, tmp_path):
    write_landing_file(
        make_live_responses((1, 0, datetime(2025, 1, 1), 285.0)), tmp_path, 0
    )
    with pytest.raises(StreamingQueryException, match="did not pass"):
        run_and_get_table(jobs.hourly_load, spark, tmp_path)


def test_restart_loads_file_one_month_older_than_latest(spark, tmp_path):
    write_landing_file(
        make_live_responses((1, 0, datetime(2025, 1, 1), 1.0)), tmp_path, 30 * 86_400
    )
    run_and_get_table(jobs.hourly_load, spark, tmp_path)
    write_landing_file(
        make_live_responses((2, 1, datetime(2025, 1, 1, 1), 2.0)), tmp_path, 0
    )
    assert rows(
        run_and_get_table(jobs.hourly_load, spark, tmp_path), "response_id"
    ) == [(1,), (2,)]


def test_load_without_valid_readings_skips_full_table_validation(
    spark, tmp_path, monkeypatch
):
    write_landing_file(
        make_live_responses((1, 0, datetime(2025, 1, 1), 1.0)), tmp_path, 0
    )
    run_and_get_table(jobs.hourly_load, spark, tmp_path)
    write_landing_file(
        make_live_responses((2, 1, datetime(2025, 1, 1, 1), 285.0)), tmp_path, 1
    )
    monkeypatch.delattr(jobs, "load_gate")
    assert rows(
        run_and_get_table(jobs.hourly_load, spark, tmp_path), "response_id"
    ) == [(1,)]


def test_mismatched_target_and_checkpoint_are_rejected(spark, tmp_path):
    write_landing_file(
        make_live_responses((1, 0, datetime(2025, 1, 1), 1.0)), tmp_path, 0
    )
    run_and_get_table(live.deduplicate, spark, tmp_path)
    write_landing_file(
        make_live_responses((2, 1, datetime(2025, 1, 1, 1), 2.0)), tmp_path, 1
    )
    for dir_overrides in ({"progress": "new progress"}, {"target": "new target"}):
        with pytest.raises(
            StreamingQueryException, match="not begun with this progress"
        ):
            run_job(live.deduplicate, spark, tmp_path, **dir_overrides)
    assert rows(
        run_and_get_table(live.deduplicate, spark, tmp_path), "response_id"
    ) == [(1,), (2,)]


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    for batch_id in (0, 1):
        spark.range(batch_id, batch_id + 1).write.parquet(
            str(tmp_path / f"batch-{batch_id}")
        )
    (tmp_path / "batch-1" / "_SUCCESS").unlink()
    assert rows(read_committed_batches(spark, str(tmp_path), "id long")) == [(0,)]


def test_readings_dropped_by_watermark_are_reported(spark, tmp_path, caplog):
    for file_index, day in enumerate((9, 8, 1)):
        write_landing_file(
            make_live_responses((day, 24 * day, datetime(2025, 1, 1 + day), 1.0)),
            tmp_path,
            file_index,
        )
    result = run_job(live.deduplicate, spark, tmp_path)
    assert rows(result.table, "response_id") == [(8,), (9,)]
    assert result.figures == {"dropped_as_late": 1} and "dropped 1 rows" in caplog.text


def test_backfill_merge_is_idempotent(spark, tmp_path, rough_dir, responses):
    write_landing_file(responses, tmp_path, 0)
    run_and_get_table(jobs.hourly_load, spark, tmp_path)
    for _ in range(2):
        result = jobs.merge_backfill(
            spark, str(tmp_path / "landing"), str(tmp_path / "target")
        )
        assert_matches_sql(result.table, sql.WEATHER_BACKFILL_MERGE, rough_dir)


def test_single_city_upsert_rewrites_small_fraction_of_dimension(
    spark, table, tmp_path
):
    city_table = open_city_table(spark, str(tmp_path))
    cities_df = table(
        [(city_id, *[None] * 7, 1) for city_id in range(1000)], city_table.schema
    )
    city_table.upsert(cities_df)
    assert (
        city_table.read(city_table.upsert(cities_df.filter("city_id = 7"))).count() < 50
    )
    assert city_table.read().count() == 1000
