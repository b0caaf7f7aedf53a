"""Test the warehouse jobs against two days of manually verified data."""

from datetime import date
from pathlib import Path

import pytest

from footfall.operators.quality import DataQualityError
from footfall.plain_sql import load_statement
from footfall.plans.catch_up import (
    SimulatedFailure,
    catch_up,
    refresh_tables,
    stop_after,
)
from footfall.plans.ingest import ingest_feeds, paged_scan
from footfall.plans.loads import first_touch_attribution
from footfall.plans.merges import (
    attribution_upsert,
    event_sequence_late_patch,
    event_upsert,
)
from footfall.plans.refresh import (
    backfill_refresh,
    daily_refresh,
    warehouse_initial_load,
)
from footfall.schemas import APP, FEED_PAGE_SCHEMA, WEB
from footfall.session import create_literal_df
from footfall.sources.inputs import read_pages
from footfall.sources.landing import Landing
from footfall.sources.tables import BucketTable
from footfall.sources.warehouse import Warehouse
from footfall.steps.events import day_window
from footfall.steps.records import check_columns
from footfall.steps.storage import scan_day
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

FIRST = date(2021, 7, 1)
SECOND = date(2021, 7, 2)
THIRD = date(2021, 7, 3)
FEEDS = {
    WEB: [
        web("w1", "2021-07-01 08:00", "u1", "?page=2"),
        web("w2", "2021-07-01 09:00", "u1", "?utm_source=search&utm_medium=cpc"),
        web("w3", "2021-07-01 10:00", "u1", "?utm_source=news&utm_term=late"),
        web("w4", "2021-07-01 11:00", None, "?utm_source=ads"),
        web(
            "untyped",
            "2021-07-01 12:00",
            "u4",
            "?utm_source=aside",
            event_type=None,
            uuid=None,
        ),
        web("w5", "2021-07-02 00:00", "u3", "?utm_source=midnight"),
        web("w6", "2021-07-02 08:00", "u1", "?utm_source=social"),
        web("w7", "2021-07-02 09:00", "u2", "?utm_source="),
        web("w8", "2021-07-02 09:00", "u2", "?utm_source=tie"),
    ],
    APP: [
        app("a1", "2021-07-01 09:30", "u1"),
        app("a2", "2021-07-01 12:00", "u2"),
        app("a3", "2021-07-02 10:00", "u2"),
    ],
}
EXPECTED_LINKS = {
    *(("w1", None, "w2"), ("w2", "w1", "a1"), ("a1", "w2", "w3"), ("w3", "a1", "w6")),
    *(("w6", "w3", None), ("w5", None, None)),
    *(("a2", None, "w7"), ("w7", "a2", "w8"), ("w8", "w7", "a3"), ("a3", "w8", None)),
}
EXPECTED_TOUCHES = [
    ("u1", parse_utc("2021-07-01 09:00"), None, None, None, "cpc", "search", None),
    ("u2", parse_utc("2021-07-02 09:00"), None, None, None, None, "", None),
    ("u3", parse_utc("2021-07-02 00:00"), None, None, None, None, "midnight", None),
    ("u4", parse_utc("2021-07-01 12:00"), None, None, None, None, "aside", None),
]
RECORD_WITHOUT_TIMESTAMP = {"fields": {"ID": "timeless"}}


def make_fetched_pages():
    """Build three pages per feed and day, the middle one empty. Day three has only one web page."""
    pages = [
        make_page(
            0,
            WEB,
            THIRD,
            [record(web("w9", "2021-07-03 09:00", "u9", "?utm_source=x"))],
        )
    ]
    for feed, events in FEEDS.items():
        for day in (FIRST, SECOND):
            first, *rest = (record(e) for e in events if e["created_at"].date() == day)
            for page_args in (
                ([first], None, "b"),
                ([], "b", "c"),
                ([*rest, RECORD_WITHOUT_TIMESTAMP], "c", None),
            ):
                pages.append(make_page(len(pages), feed, day, *page_args))
    return pages


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("two_days")
    return write_inputs(
        input_dir,
        feed_pages=make_fetched_pages(),
        web_events=FEEDS[WEB],
        app_events=FEEDS[APP],
    )


def assert_both_days_loaded(spark, root):
    warehouse = Warehouse(spark, root)
    assert warehouse.event.read().count() == 11
    links = collect_sorted_rows(
        warehouse.event_sequence.read(), "id", "previous_id", "next_id"
    )
    assert len(links) == len(EXPECTED_LINKS) and set(links) == EXPECTED_LINKS
    assert collect_sorted_rows(warehouse.event_metrics.read()) == [
        (FIRST, 2, 4),
        (SECOND, 1, 4),
    ]
    assert collect_sorted_rows(warehouse.attribution.read()) == EXPECTED_TOUCHES
    quarantined = collect_sorted_rows(warehouse.set_aside.read(), "id", "reason")
    assert quarantined == [("untyped", "missing uuid, event_type")]


def test_rerun_and_rejected_days_leave_tables_unchanged(spark, data_dir, root, caplog):
    for day in (FIRST, SECOND, FIRST, THIRD):
        daily_refresh(spark, data_dir, root, day)
    assert_both_days_loaded(spark, root)
    assert (
        "2021-07-03 is refused and no table has changed: App events: no records"
        in caplog.text
    )
    landing = Landing(spark, root)
    rejected = collect_sorted_rows(landing.rejects.read(), "reason", "record")
    assert rejected == [("missing_time", '{"fields":{"ID":"timeless"}}')] * 4
    assert landing.parsed_web.read().count() == len(FEEDS[WEB])


def test_empty_feed_fails_refresh_unless_allowed(spark, data_dir, root):
    with pytest.raises(DataQualityError, match="App events: no records"):
        daily_refresh(spark, data_dir, root, THIRD, fail_if_refused=True)
    daily_refresh(spark, data_dir, root, THIRD, allow_empty=True, fail_if_refused=True)
    assert collect_sorted_rows(Warehouse(spark, root).event_metrics.read()) == [
        (THIRD, 0, 1)
    ]


def test_first_touch_tiebreak_orders_null_ids_last(spark, tmp_path):
    visits = [
        web(event_id, "2021-07-01", "u", f"?utm_source={event_id}")
        for event_id in (None, "w")
    ]
    write_input(tmp_path / "web_events.parquet", "web_events", visits)
    attribution_df = first_touch_attribution(spark, str(tmp_path), day=FIRST)
    assert collect_sorted_rows(attribution_df, "utm_source") == [("w",)]


@pytest.mark.parametrize("last_written", ["event", "event_metrics"])
def test_interrupted_catch_up_reprocesses_only_unfinished_days(
    spark, data_dir, root, last_written
):
    pages_df = read_pages(spark, data_dir)
    days = [FIRST, SECOND, THIRD]
    with pytest.raises(SimulatedFailure):
        catch_up(
            pages_df,
            root,
            days,
            days_per_step=1,
            progress=stop_after(last_written, SECOND),
        )
    reprocessed_days = set()
    run_log = catch_up(
        pages_df,
        root,
        days,
        progress=lambda _, written_days: reprocessed_days.update(written_days),
    )
    assert reprocessed_days == {SECOND}
    assert collect_sorted_rows(run_log, "day", "status", "reason") == [
        (FIRST, "done", None),
        (SECOND, "done", None),
        (THIRD, "refused", "App events: no records"),
    ]
    assert_both_days_loaded(spark, root)


def test_backfill_repairs_days_loaded_out_of_order(spark, data_dir, root, caplog):
    backfill_refresh(spark, data_dir, root, SECOND, THIRD)
    backfill_refresh(spark, data_dir, root, FIRST, FIRST)
    assert_both_days_loaded(spark, root)
    assert "Skipping 2021-07-03" in caplog.text


def test_backfill_reads_previously_ingested_batches(spark, data_dir, root, tmp_path):
    ingest_feeds(spark, data_dir, root)
    backfill_refresh(spark, write_inputs(tmp_path), root, FIRST, THIRD)
    assert_both_days_loaded(spark, root)


def test_backfill_preserves_attribution_from_day_with_empty_feed(spark, data_dir, root):
    daily_refresh(spark, data_dir, root, THIRD, allow_empty=True)
    backfill_refresh(spark, data_dir, root, FIRST, SECOND)
    *earlier, latest = collect_sorted_rows(Warehouse(spark, root).attribution.read())
    assert earlier == EXPECTED_TOUCHES and latest[:2] == (
        "u9",
        parse_utc("2021-07-03 09:00"),
    )


def test_out_of_order_refresh_does_not_duplicate_users(spark, data_dir, root):
    for day in (SECOND, FIRST):
        refresh_tables(spark, data_dir, root, day, day)
    assert_both_days_loaded(spark, root)


def test_fail_on_rejects_aborts_refresh(spark, data_dir, root):
    with pytest.raises(DataQualityError, match="2 rejected record"):
        daily_refresh(spark, data_dir, root, FIRST, fail_on_rejects=True)
    assert Warehouse(spark, root).snapshot().isEmpty()


def test_empty_batch_fails_all_column_checks(spark, data_dir):
    failed = collect_sorted_rows(check_columns(spark, data_dir).filter("NOT passed"))
    assert (
        len(failed) == 9 and ("App events", THIRD, "event_type", 0, 0, False) in failed
    )


def test_scan_day_ingests_only_requested_day(spark, data_dir, root):
    assert scan_day(spark, data_dir, root, SECOND).count() == 5
    assert Landing(spark, root).batches.days() == [SECOND]


def test_late_patch_rewrites_only_affected_buckets(spark, root, tmp_path, monkeypatch):
    events = [web(f"e{n}", "2021-06-01", f"u{n}") for n in range(50)]
    data_dir = write_inputs(
        tmp_path, web_events=[*events, web("late", "2021-06-11", "u1")]
    )
    original_rewrite = BucketTable.rewrite
    changed_buckets = set()

    def rewrite_spy(table, *args):
        files_before = list_data_files(table.path)
        original_rewrite(table, *args)
        changed_buckets.update(
            path.parent for path in files_before ^ list_data_files(table.path)
        )

    monkeypatch.setattr(BucketTable, "rewrite", rewrite_spy)
    event_sequence_late_patch(spark, data_dir, root)
    assert len(changed_buckets) == 1


def test_attribution_upsert_deduplicates_users(spark, data_dir, root):
    first_touch_attribution(spark, data_dir, root, SECOND)
    attribution_df = first_touch_attribution(spark, data_dir, root, FIRST)
    assert collect_sorted_rows(
        attribution_df.filter("user_id = 'u1'"), "utm_source"
    ) == [("search",), ("social",)]
    upserted_df = attribution_upsert(spark, data_dir, root)
    assert (
        collect_sorted_rows(upserted_df.drop("action", "stored_rows"))
        == EXPECTED_TOUCHES
    )


def test_initial_load_registers_tables_and_reregistering_preserves_rows(
    spark, data_dir, root
):
    warehouse_initial_load(spark, data_dir, root, database="shop")
    Warehouse.create(spark, root).register("shop")
    assert_both_days_loaded(spark, root)
    assert spark.sql("SELECT * FROM shop.event WHERE day = '2021-07-02'").count() == 5
    spark.sql("INSERT INTO shop.event_metrics (date) VALUES (DATE '2021-07-03')")
    assert collect_sorted_rows(spark.table("shop.event_metrics"))[-1] == (THIRD, 0, 0)


def test_warehouse_create_rejects_schema_mismatch(spark, root, tmp_path):
    Warehouse.create(spark, root)
    schema_json = Path(root, "tables.json").read_text()
    (tmp_path / "tables.json").write_text(schema_json.replace("bigint", "int"))
    with pytest.raises(ValueError, match="other columns"):
        Warehouse.create(spark, str(tmp_path))


def test_event_upsert_is_idempotent(spark, data_dir, root):
    first_run = event_upsert(spark, data_dir, root).toArrow()
    second_run = event_upsert(spark, data_dir, root).toArrow()
    assert set(collect_sorted_rows(first_run, "action")) == {("inserted",)}
    assert set(collect_sorted_rows(second_run, "action")) == {("unchanged",)}
    assert_same_rows(
        second_run.drop_columns("action"), first_run.drop_columns("action")
    )
    assert collect_sorted_rows(
        Warehouse(spark, root).set_aside_by("landed").read(), "id"
    ) == [("untyped",)]


def test_reingesting_one_batch_preserves_other_batches(spark, data_dir, root, tmp_path):
    ingest_feeds(spark, data_dir, root)
    refetched_dir = write_inputs(
        tmp_path, feed_pages=[make_page(1, WEB, FIRST, [record(FEEDS[WEB][0])])]
    )
    landed_df = ingest_feeds(
        spark, refetched_dir, root, feeds=["Web events"], days=[FIRST]
    )
    assert collect_sorted_rows(landed_df, "id") == [("a1",), ("a2",), ("w1",)]
    assert Landing(spark, root).batches.read([SECOND]).count() == 5
    assert Landing(spark, root).rejects.read().count() == 3


def test_paged_scan_accepts_custom_page_reader(spark):
    def read_stub_pages(session, _):
        return create_literal_df(
            session, (row.values() for row in make_fetched_pages()), FEED_PAGE_SCHEMA
        )

    scanned_df = paged_scan(spark, "unused", ["App events"], [SECOND], read_stub_pages)
    assert collect_sorted_rows(scanned_df, "page_no", "record_count") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_exclusive_day_window_drops_midnight_events(spark, data_dir):
    inclusive_df, exclusive_df = (
        day_window(spark, data_dir, SECOND, SECOND, include_midnight)
        for include_midnight in (True, False)
    )
    assert collect_sorted_rows(inclusive_df.subtract(exclusive_df), "id") == [("w5",)]
