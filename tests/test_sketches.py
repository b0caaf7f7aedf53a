"""Approximate reports stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from footfall.functions.times import to_micros
from footfall.plain_sql import load_statement
from footfall.reports.lateness import approx_arrival_delay
from footfall.reports.sketches import (
    approx_active_users,
    approx_audience_overlap,
    approx_top_tag_values,
)
from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tests.made_up import parse_utc, web, write_inputs


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write more distinct users, devices, delays and search terms than the sketches track exactly."""

    def make_visit(n):
        term = n % 40 if n % 2 else f"rare{n}"
        return web(
            f"e{n}",
            f"2021-05-0{2 + n % 2}",
            str(n % 50_001),
            f"?utm_source=s{n % 3}&utm_term={term}",
            device_id=str(n % 40_000),
            received_at=parse_utc("2021-05-03") + timedelta(seconds=n * n % 99_991),
        )

    return write_inputs(
        tmp_path_factory.mktemp("crowded"), web_events=map(make_visit, range(60_000))
    )


@pytest.fixture(params=["awkward", "crowded", "supplied_large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(name, data_dir, columns):
    return collect_sorted_rows(
        run_duckdb_sql(f"SELECT {columns} FROM ({load_statement(name)})", data_dir)
    )


def test_active_users(spark, data_dir):
    users, first_days = defaultdict(list), {}
    for day, event_feed, user_id in get_exact_rows(
        "landed_events", data_dir, "date, feed, user_id"
    ):
        for feed in (event_feed, "all") if user_id is not None else ():
            users[feed, "day", day].append(user_id)
            users[feed, "week", day - timedelta(days=day.weekday())].append(user_id)
            users[feed, "total", first_days.setdefault(feed, day)].append(user_id)
    actual = collect_sorted_rows(approx_active_users(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(user_ids)) for key, user_ids in users.items()
    )
    for *key, _, estimate in actual:
        assert estimate == pytest.approx(len(set(users[*key])), rel=0.05, abs=2)


def test_daily_sketch_is_overwritten_without_reprocessing_other_days(
    spark, root, tmp_path
):
    initial_events = [web("a", "2021-05-01", ""), web("b", "2021-05-02", "withdrawn")]
    approx_active_users(
        spark, write_inputs(tmp_path / "first", web_events=initial_events), root
    )
    updated_dir = write_inputs(
        tmp_path / "second", web_events=[web("c", "2021-05-02", "")] * 2
    )
    result_df = approx_active_users(spark, updated_dir, root, day=date(2021, 5, 2))
    assert ("all", "total", date(2021, 5, 1), 3, 1) in collect_sorted_rows(result_df)


def test_audience_overlap(spark, data_dir):
    visits = get_exact_rows("parsed_web", data_dir, "utm_source, device_id")
    valid_visits = [visit for visit in visits if None not in visit]
    visit_counts = Counter(source for source, _ in valid_visits)
    major_sources = sorted(
        source
        for source in visit_counts
        if visit_counts[source] >= 0.005 * len(valid_visits)
    )
    audience = {
        major: {device for source, device in valid_visits if source == major}
        for major in major_sources
    }
    actual = collect_sorted_rows(approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(major_sources, 2))
    for a, b, approx_union, approx_intersection in actual:
        exact_union = len(audience[a] | audience[b])
        assert 0 <= approx_intersection <= approx_union
        expected = (exact_union, len(audience[a] & audience[b]))
        assert (approx_union, approx_intersection) == pytest.approx(
            expected, abs=max(2, 0.03 * exact_union)
        )


def test_arrival_delay(spark, data_dir):
    delays = defaultdict(list)
    for *key, created_at, received_at in get_exact_rows(
        "landed_events", data_dir, "feed, date, created_at, received_at"
    ):
        delays[*key].append(to_micros(received_at - created_at))
    actual = collect_sorted_rows(approx_arrival_delay(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, percentile, len(delays[key]))
        for key in delays
        for percentile in (50, 90, 95, 99)
    )
    for *key, percentile, size, delay in actual:
        assert delay in delays[*key]
        assert (
            100 * sum(other < delay for other in delays[*key]) / size
            <= percentile + 0.2
        )
        assert (
            100 * sum(other <= delay for other in delays[*key]) / size
            >= percentile - 0.2
        )


def test_top_tag_values(spark, data_dir):
    values = get_exact_rows("tag_values", data_dir, "tag, value")
    counts = Counter(values)
    totals = Counter(tag for tag, _ in values)
    actual = collect_sorted_rows(approx_top_tag_values(spark, data_dir))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for tag, value, estimate, tag_rows in actual:
        assert tag_rows == totals[tag] and counts[tag, value] >= 0.008 * tag_rows
        assert estimate == pytest.approx(counts[tag, value], abs=0.002 * tag_rows)
