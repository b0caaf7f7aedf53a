"""Streaming jobs produce the same tables regardless of arrival order or batch redelivery."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.catalog import discover_runnables
from footfall.plain_sql import load_statement
from footfall.session import BATCH_BYTES
from footfall.sources.inputs import read_input
from footfall.streaming.counts import (
    AttributedActivityStream,
    CampaignWindowStream,
    MetricsStream,
)
from footfall.streaming.ingest import PageStream
from footfall.streaming.job import read_input_stream
from footfall.streaming.journeys import DeviceSessionStream, VisitConversionStream
from footfall.streaming.warehouse import EventStream, FirstTouchStream, SequenceStream
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tests.made_up import parse_utc, web, write_input, write_inputs

JOBS = {
    "stream_event_upsert": EventStream,
    "stream_event_metrics": MetricsStream,
    "stream_first_touch": FirstTouchStream,
    "stream_event_sequence": SequenceStream,
    "stream_device_sessions": DeviceSessionStream,
    "stream_campaign_windows": CampaignWindowStream,
    "stream_visit_conversions": VisitConversionStream,
    "stream_attributed_activity": AttributedActivityStream,
}


def write_input_batch(
    input_dir: Path, data_dir: str, input_names, batch_index: int
) -> None:
    """Write a random third of each input, selected by `batch_index`, to the stream's input directory."""
    for name in input_names:
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        random.Random(5).shuffle(rows)
        write_input(
            input_dir / f"{name}.parquet" / f"{batch_index}.parquet",
            name,
            rows[batch_index::3],
        )


def run(job, input_dir: Path) -> None:
    streams = (
        read_input_stream(job.spark, f"{input_dir}/{name}.parquet", name)
        for name in job.inputs
    )
    job.start(*streams).awaitTermination()


def inject_failure_after_merge(job):
    original_merge = job.merge

    def merge_and_fail(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        raise ConnectionError("lost before progress was saved")

    job.merge = merge_and_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_events_and_batch_redelivery(
    spark, name, awkward, root, tmp_path
):
    def create_job():
        if JOBS[name] is AttributedActivityStream:
            return AttributedActivityStream(
                read_input(spark, awkward, "stored_attribution"), root
            )
        return JOBS[name](spark, root)

    input_dir = tmp_path / "inbox"
    inputs = JOBS[name].inputs
    write_input_batch(input_dir, awkward, inputs, 0)
    run(create_job(), input_dir)
    write_input_batch(input_dir, awkward, inputs, 1)
    with pytest.raises(StreamingQueryException, match="lost before progress was saved"):
        run(inject_failure_after_merge(create_job()), input_dir)
    write_input_batch(input_dir, awkward, inputs, 2)
    run(create_job(), input_dir)
    assert_same_rows(create_job().read(), run_duckdb_sql(load_statement(name), awkward))


@pytest.mark.parametrize("name", [*JOBS, "stream_ingest_pages"])
def test_restart_processes_newly_arrived_files(spark, name, awkward, root, tmp_path):
    query = discover_runnables()[name]
    inputs = JOBS.get(name, PageStream).inputs
    input_dir = tmp_path / "inbox"
    write_input_batch(input_dir, awkward, inputs, 0)
    shutil.copy(Path(awkward, "stored_attribution.parquet"), input_dir)
    query(spark, str(input_dir), root)
    for batch_index in (1, 2):
        write_input_batch(input_dir, awkward, inputs, batch_index)
    resumed_df = query(spark, str(input_dir), root)
    assert_same_rows(
        resumed_df,
        run_duckdb_sql(load_statement(name), awkward),
        json_by_value=name not in JOBS,
    )


def test_overwritten_input_file_is_fully_reprocessed(spark, root, tmp_path):
    events = [web("a", "2021-05-01", "u"), web("b", "2021-05-02", "u")]
    for count in (1, 2):
        data_dir = write_inputs(tmp_path / "data", web_events=events[:count])
        MetricsStream(spark, root).replay(data_dir)
        counts_df = MetricsStream(spark, root).replay(data_dir)
        assert collect_sorted_rows(counts_df, "nb_web_events") == [(1,)] * count


def test_batch_size_is_bounded_and_counts_use_no_state_store(
    spark, awkward, root, tmp_path, configure
):
    configure(BATCH_BYTES.setting, 1)
    job = CampaignWindowStream(spark, root)
    for batch_index in range(3):
        write_input_batch(tmp_path / "inbox", awkward, job.inputs, batch_index)
    job.replay(str(tmp_path / "inbox"))
    assert (
        job.table.has_applied("batch-2")
        and not Path(job.folder, "progress", "state").exists()
    )


@pytest.mark.parametrize(
    "kind", [EventStream, FirstTouchStream, SequenceStream, DeviceSessionStream]
)
def test_batch_does_not_read_or_write_unaffected_partitions(
    spark, kind, root, tmp_path
):
    job = kind(spark, root)
    input_dir = tmp_path / "inbox"

    def ingest_batch(batch_index, *events):
        for name in job.inputs:
            write_input(
                input_dir / f"{name}.parquet" / f"{batch_index}.parquet", name, events
            )
        run(job, input_dir)

    ingest_batch(
        0,
        *(web(user, f"2021-{user}-01", user, "?utm_source=a") for user in ("03", "05")),
    )
    (march_file,) = {
        path for path in list_data_files(job.table.path) if "=2021-03" in str(path)
    }
    # Deliberately corrupt the file so that any attempt to read it fails.
    march_file.write_text("not Parquet")
    ingest_batch(
        1,
        web(
            "05",
            "2021-04-30",
            "05",
            "?utm_source=b",
            received_at=parse_utc("2021-05-09"),
        ),
    )
    assert march_file.read_text() == "not Parquet" and job.table.has_applied("batch-1")


def test_late_event_merges_two_sessions(spark, root, tmp_path):
    job = DeviceSessionStream(spark, root)
    input_dir = tmp_path / "inbox"
    start_ts = parse_utc("2021-05-01 23:40")
    late_ts = parse_utc("2021-05-02 00:10")
    end_ts = parse_utc("2021-05-02 00:40")
    for batch_index, times in enumerate([(start_ts, end_ts), (late_ts,)]):
        events = [web("e", time, None) for time in times]
        write_input(
            input_dir / "web_events.parquet" / f"{batch_index}.parquet",
            "web_events",
            events,
        )
        run(job, input_dir)
        assert job.read().count() == 2 - batch_index
    assert collect_sorted_rows(job.read()) == [("device", start_ts, end_ts, 3, 3, 0)]


def test_events_missing_required_fields_are_quarantined(spark, root, tmp_path):
    job = EventStream(spark, root)
    input_dir = tmp_path / "inbox"
    for name in job.inputs:
        invalid_event = web(name, "2021-05-01", "u", uuid=None)
        write_input(input_dir / f"{name}.parquet" / "0.parquet", name, [invalid_event])
    run(job, input_dir)
    assert job.read().isEmpty()
    assert (
        collect_sorted_rows(job.read_set_aside(), "reason") == [("missing uuid",)] * 2
    )


def test_invalid_pages_and_rejected_records_are_quarantined(
    spark, awkward, root, tmp_path
):
    job = PageStream(spark, root)
    input_dir = tmp_path / "inbox"
    for batch_index in range(3):
        write_input_batch(input_dir, awkward, job.inputs, batch_index)
        run(job, input_dir)
    expected = run_duckdb_sql(load_statement("stream_ingest_pages"), awkward)
    assert_same_rows(job.read(), expected, json_by_value=True)
    rejected_sql = f"""
        SELECT page_id, record_no, reason FROM ({load_statement("converted_records")})
        WHERE reason IS NOT NULL
        UNION ALL
        SELECT page_id, NULL, if(body IS NULL, 'no_body', 'bad_body')
        FROM feed_pages ANTI JOIN ({load_statement("usable_pages")}) USING (page_id)"""
    quarantine_df = job.read_quarantine()
    assert_same_rows(
        quarantine_df.select("page_id", "record_no", "reason"),
        run_duckdb_sql(rejected_sql, awkward),
    )
    assert quarantine_df.filter(
        "reason IN ('bad_body', 'bad_json') AND record IS NULL"
    ).isEmpty()
