"""Tests for erasure, archiving, compaction and other table maintenance jobs."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plans.compaction import CompactTable, compact_events
from footfall.plans.configured import ConfiguredFeed, FeedSettings, configured_ingest
from footfall.plans.devices import device_user_history
from footfall.plans.incremental import incremental_refresh, run_nightly_load
from footfall.plans.ingest import ingest_feeds
from footfall.plans.migration import attribution_tag_migration
from footfall.plans.quarantine import replay_rejects
from footfall.plans.refresh import daily_refresh
from footfall.plans.retention import archive_old_events, erase_users
from footfall.schemas import API_FEEDS, APP, WEB
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events
from footfall.sources.landing import Landing
from footfall.sources.tables import PartitionedTable
from footfall.sources.warehouse import Warehouse
from footfall.streaming.day_index import DayIndex
from tests.comparing import assert_same_rows, list_data_files, collect_sorted_rows
from tests.made_up import (
    app,
    parse_utc,
    make_page,
    record,
    web,
    write_input,
    write_inputs,
)

MAY_1, MAY_2, MAY_3 = (date(2021, 5, day) for day in (1, 2, 3))


@pytest.fixture
def stopped_in(monkeypatch):
    """Inject and expect a failure between deleting a table's old rows and writing the new ones."""
    original_swap = PartitionedTable._swap_folders

    @contextmanager
    def inject_failure(table_name):
        def swap_or_fail(table, df, partitions):
            original_swap(
                table, df.limit(0) if table.name == table_name else df, partitions
            )
            if table.name == table_name:
                raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(PartitionedTable, "_swap_folders", swap_or_fail)
            yield

    return inject_failure


def test_interrupted_erasure_removes_all_user_data_on_retry(
    spark, root, tmp_path, stopped_in
):
    def write_erasure_inputs(*user_ids):
        return write_inputs(
            tmp_path / "-".join(user_ids),
            stored_events=[
                web("shared", "2021-05-01", "first"),
                app("shared", "2021-05-01", "stays"),
                web("a", "2021-05-01", "second"),
                web("b", "2021-05-02", "second"),
                web("c", "2021-05-03", None),
            ],
            stored_metrics=[
                {"metric_date": day, "nb_app_events": 9, "nb_web_events": 9}
                for day in (MAY_1, MAY_2, MAY_3)
            ],
            stored_attribution=[
                {"user_id": "second", "visited_at": parse_utc("2021-01-01")}
            ],
            erasure_requests=[
                {"user_id": user_id} for user_id in (*user_ids, "stays ", None)
            ],
        )

    with stopped_in("event"):
        erase_users(spark, write_erasure_inputs("first"), root)
    unaffected_files = list_data_files(f"{root}/event/day={MAY_3}")
    erase_users(spark, write_erasure_inputs("first", "second"), root)
    warehouse = Warehouse(spark, root)
    assert collect_sorted_rows(warehouse.event.read(), "id", "user_id") == [
        ("c", None),
        ("shared", "stays"),
    ]
    assert collect_sorted_rows(warehouse.event_sequence.read()) == [
        ("shared", "stays", None, None)
    ]
    assert collect_sorted_rows(warehouse.event_metrics.read()) == [
        (MAY_1, 1, 0),
        (MAY_3, 9, 9),
    ]
    assert unaffected_files < list_data_files(root)
    stored_rows = [
        row
        for file in list_data_files(root)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row.get("user_id") for row in stored_rows} == {None, "stays"}


@pytest.mark.parametrize("table_name", ["event_archive", "event", None])
def test_archiving_does_not_lose_or_duplicate_rows(
    spark, root, tmp_path, stopped_in, table_name
):
    old_event = web("old", "2021-05-01 23:59:59.999999", "u")
    data_dir = write_inputs(
        tmp_path, stored_events=[old_event, old_event, web("new", "2021-05-02", "u")]
    )
    if table_name:
        with stopped_in(table_name):
            archive_old_events(spark, data_dir, root, MAY_2)
    else:
        archive_old_events(spark, data_dir, root, MAY_2)
    retained_files = list_data_files(f"{root}/event/day={MAY_2}")
    actual_rows = collect_sorted_rows(
        archive_old_events(spark, data_dir, root, MAY_2), "archived", "id"
    )
    assert actual_rows == [(False, "new"), (True, "old"), (True, "old")]
    assert collect_sorted_rows(Warehouse(spark, root).event_sequence.read()) == [
        ("new", "u", None, None)
    ]
    assert retained_files < list_data_files(root)


def test_compaction_minimizes_file_count_and_sorts_by_event_time(
    spark, root, tmp_path, stopped_in
):
    events = [
        web(f"e{n}", parse_utc("2021-05-01") + timedelta(hours=n * 7 % 30), "u")
        | {"received_at": parse_utc("2021-05-03") + timedelta(days=n % 5)}
        for n in range(30)
    ]
    data_dir = write_inputs(tmp_path, web_events=events, app_events=events[:1] * 5)
    with stopped_in("event"):
        compact_events(spark, data_dir, root, rows_per_file=8)
    compacted_df = compact_events(spark, data_dir, root, rows_per_file=8)
    assert collect_sorted_rows(compacted_df, "id") == sorted(
        (event["id"],) for event in events + events[:1] * 5
    )
    assert collect_sorted_rows(compacted_df.groupBy("date").max("file_no")) == [
        (MAY_1, 4),
        (MAY_2, 1),
    ]
    arrow_tables = [
        pq.ParquetFile(path).read() for path in sorted(list_data_files(f"{root}/event"))
    ]
    timestamps = [
        ts
        for arrow_table in arrow_tables
        for ts in arrow_table["created_at"].to_pylist()
    ]
    assert list(map(len, arrow_tables)) == [8, 8, 8, 5, 6] and timestamps == sorted(
        timestamps
    )

    unsorted_events = [
        web("b", "2021-05-03 12:00", "u"),
        web("a", "2021-05-03 11:00", "u"),
    ]
    write_input(
        Path(root, f"event/day={MAY_3}/unsorted.parquet"),
        "stored_events",
        unsorted_events,
    )
    table = CompactTable(spark, f"{root}/event", 8)
    assert [table.compact(), table.compact()] == [[MAY_3], []]


def test_nightly_load_ingests_late_rows_and_defers_incomplete_days(
    spark, root, tmp_path
):
    late_arrival = parse_utc("2021-05-03 12:00")
    data_dir = write_inputs(
        tmp_path,
        web_events=[
            web("w1", "2021-05-01 10:00", "u", "?utm_source=prompt"),
            web(
                "w0",
                "2021-05-01 09:00",
                "u",
                "?utm_source=late",
                received_at=late_arrival,
            ),
            web("w2", "2021-05-02 10:00", "v", "?utm_source=held"),
        ],
        app_events=[
            app("a1", "2021-05-01", "u"),
            app("a2", "2021-05-02", "u", received_at=late_arrival),
        ],
    )
    first_run_at = parse_utc("2021-05-03 02:00")
    second_run_at = parse_utc("2021-05-04 02:00")
    assert run_nightly_load(read_events(spark, data_dir), root, first_run_at) == {
        MAY_2: "no app rows"
    }
    assert collect_sorted_rows(
        Warehouse(spark, root).attribution.read(), "utm_source"
    ) == [("prompt",)]
    assert run_nightly_load(read_events(spark, data_dir), root, second_run_at) == {
        MAY_3: "no rows"
    }
    sources = collect_sorted_rows(
        Warehouse(spark, root).attribution.read(), "utm_source"
    )
    assert sources == [("held",), ("late",)]

    files_before = list_data_files(root)
    rerun_df = incremental_refresh(spark, data_dir, root, [first_run_at, second_run_at])
    assert list_data_files(root) == files_before
    assert_same_rows(
        rerun_df, incremental_refresh(spark, data_dir, starts=[second_run_at])
    )


def test_failed_validation_preserves_previously_ingested_batch(spark, root, tmp_path):
    feed_name = API_FEEDS[WEB]
    settings = FeedSettings(
        ["cart", "created_at", "it's a.b"], ["cart"], ["cart"], strict=True
    )

    def ingest_batch(label, **fields):
        raw_record = {
            "fields": {"Created_At": "2021-05-01T10:00:00Z", "It's a.B": 1.50} | fields
        }
        data_dir = write_inputs(
            tmp_path / label, feed_pages=[make_page(1, WEB, MAY_1, [raw_record])]
        )
        return collect_sorted_rows(
            configured_ingest(spark, data_dir, root, {feed_name: settings}),
            "stopped_by",
        )

    assert ingest_batch("good", CART="[1, 2]", metadata="{broken") == [(None,)]
    assert ingest_batch("incomplete") == [("check",)]
    assert ingest_batch("malformed", CART="[1,") == [("rejects",)]
    feed = ConfiguredFeed(spark, root, feed_name, settings)
    assert collect_sorted_rows(feed.batches.read()) == [
        ("[1,2]", parse_utc("2021-05-01 10:00"), "1.5")
    ]
    assert collect_sorted_rows(feed.rejects.read(), "reason") == [("bad_json",)]


@pytest.mark.parametrize("columns", [["id"], ["created_at", "feed"]])
def test_feed_settings_reject_invalid_columns(columns):
    with pytest.raises(ValueError, match="created_at|feed"):
        FeedSettings(columns, json_columns=[])


def test_recovered_records_are_ingested_exactly_once_by_event_date(
    spark, root, tmp_path, stopped_in
):
    records = [
        record(web("good", "2021-05-01", "u")),
        record(web("tomorrow", "2021-05-02", "u")),
        record(web("cut", "2021-05-01", "u", metadata="{")),
        {"createdTime": "2021-05-01T08:00:00Z", "fields": {"ID": "timeless"}},
        {"fields": {"ID": "hopeless"}},
    ]
    data_dir = write_inputs(tmp_path, feed_pages=[make_page(1, WEB, MAY_1, records)])
    daily_refresh(spark, data_dir, root, MAY_1)
    for table_name in ("batches", "rejects"):
        with stopped_in(table_name):
            replay_rejects(spark, data_dir, root)
    replay_rejects(spark, data_dir, root)
    landing = Landing(spark, root)
    assert collect_sorted_rows(landing.feed(WEB, [MAY_1]), "id") == [
        ("cut",),
        ("good",),
        ("timeless",),
    ]
    assert collect_sorted_rows(landing.feed(WEB, [MAY_2]), "id") == [("tomorrow",)]
    quarantine_df = landing.rejects.read().filter("record IS NOT NULL")
    assert collect_sorted_rows(quarantine_df, "record_no", "recovered") == [
        (n, n < 5) for n in (2, 3, 4, 5)
    ]


def test_reingesting_a_day_does_not_lose_or_duplicate_recovered_records(
    spark, root, tmp_path
):
    early_records = [record(web("early", "2021-05-02", "u"))] * 2
    same_day_records = [record(web("own", "2021-05-02", "u")), early_records[0]]
    pages = [
        make_page(1, WEB, MAY_1, early_records),
        make_page(2, WEB, MAY_2, same_day_records),
    ]
    data_dir = write_inputs(tmp_path, feed_pages=pages)
    replay_rejects(spark, data_dir, root)
    for day in (MAY_1, MAY_2):
        ingest_feeds(spark, data_dir, root, days=[day])
        replay_rejects(spark, data_dir, root)
        ingested_df = Landing(spark, root).feed(WEB, [MAY_2])
        assert collect_sorted_rows(ingested_df, "id") == [("early",)] * 3 + [("own",)]
    files_before = list_data_files(root)
    replay_rejects(spark, data_dir, root)
    assert list_data_files(root) == files_before


def test_interrupted_index_compaction_preserves_all_entries(spark, root, stopped_in):
    def open_index():
        return DayIndex(spark, f"{root}/index", "user_id", most_writes=2)

    def make_event_df(day):
        return create_literal_df(
            spark, [("u", parse_utc(str(day)))], "user_id string, created_at timestamp"
        )

    open_index().add(make_event_df(MAY_1))
    open_index().add(make_event_df(MAY_1))
    with stopped_in("index"):
        open_index().add(make_event_df(MAY_2))
    assert open_index().days_with(make_event_df(MAY_3)) == [MAY_1, MAY_2]
    assert [
        pq.read_metadata(file).num_rows for file in list_data_files(f"{root}/index")
    ] == [2]


def test_daily_refresh_uses_migrated_tags(spark, root, tmp_path):
    nightly_events = [
        web("n", "2021-05-03", "new", "?utm_id=9"),
        app("a", "2021-05-03", "new"),
    ]
    data_dir = write_inputs(
        tmp_path,
        web_events=[
            web("1", "2021-05-01", "added", "?utm_id=1"),
            web("2", "2021-05-01", "kept", "?utm_id=2&utm_term=t"),
            web("3", "2021-05-01", "moved", "?utm_term=t"),
            web("4", "2021-05-02", "moved", "?utm_id=4"),
            web("5", "2021-05-01", "removed", "?utm_term=t"),
        ],
        feed_pages=[
            make_page(n, (WEB, APP)[n], MAY_3, [record(nightly_events[n])])
            for n in (0, 1)
        ],
    )
    changes_df = attribution_tag_migration(
        spark, data_dir, root, ["utm_id", "utm_unused"]
    )
    assert collect_sorted_rows(changes_df, "user_id", "change") == [
        (change, change) for change in ("added", "kept", "moved", "removed")
    ]
    daily_refresh(spark, data_dir, root, MAY_3)
    attribution_df = Warehouse(spark, root).attribution.read()
    assert collect_sorted_rows(attribution_df, "utm_id", "utm_unused") == [
        (value, None) for value in "1249"
    ]


def test_late_event_splits_device_history_version(spark, tmp_path):
    days = [parse_utc(f"2021-05-0{day}") for day in range(1, 5)]
    events = [web(f"e{n}", days[n], "owner") for n in (0, 1, 3)]
    events.append(web("late", days[2], "guest", received_at=parse_utc("2021-06-20")))
    assert collect_sorted_rows(
        device_user_history(spark, write_inputs(tmp_path, web_events=events))
    ) == [
        ("device", 1, "owner", days[0], days[2], days[1], 2),
        ("device", 2, "guest", days[2], days[3], days[2], 1),
        ("device", 3, "owner", days[3], None, days[3], 1),
    ]
