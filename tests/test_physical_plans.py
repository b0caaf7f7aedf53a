"""Physical plan regression tests that keep the core transformations efficient at scale."""

import re
from datetime import date

import pytest

from footfall.functions.times import on_days
from footfall.operators.attribution import first_touches
from footfall.operators.events import count_by_day
from footfall.operators.groups import union_all
from footfall.operators.pages import explode_page_records
from footfall.operators.records import convert_records
from footfall.operators.web import find_tagged_visits, parse_web
from footfall.reports.campaigns import top_landing_pages
from footfall.sources.inputs import read_events, read_pages, read_web


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
        return plan

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_parse_web_parses_json_once_without_shuffle(spark, awkward, plan_of):
    plan = plan_of(parse_web(read_web(spark, awkward)).filter("utm_source = locale"))
    assert count_shuffles(plan) == 0 and plan.count("from_json(") == len(
        ["metadata", "behind a guard"]
    )
    assert re.search(
        r"WHEN RLIKE\(page_search#\d+, \S+ THEN CASE WHEN StartsWith\(from_json", plan
    )


def test_parse_web_repartitions_only_inputs_with_few_row_groups(
    spark, supplied_large, plan_of
):
    web_df = read_web(spark, supplied_large)
    assert count_shuffles(plan_of(parse_web(web_df))) == 1
    assert count_shuffles(plan_of(parse_web(union_all(*[web_df] * 80)))) == 0


def test_ingest_parses_each_json_level_once(spark, awkward, plan_of):
    records_df = convert_records(explode_page_records(read_pages(spark, awkward)))
    plan = plan_of(records_df.filter("reason IS NULL"))
    assert count_shuffles(plan) == 0
    unconditional_parses = ["body", "record", "metadata", "event_properties"]
    conditional_parses = ["marked body"]
    assert plan.count("from_json(") == len(unconditional_parses + conditional_parses)
    assert re.search(
        r"Contains\(body#\d+, createdTime\\\)\) THEN zip_with\(\S+ from_json", plan
    )


def test_first_touches_partially_aggregates_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(first_touches(find_tagged_visits(read_web(spark, awkward))))
    assert count_shuffles(plan) == 1 and "partial_min(" in plan
    assert (
        "struct<id:string,created_at:timestamp,user_id:string,metadata:string>" in plan
    )


def test_day_filters_are_pushed_down(spark, awkward, plan_of):
    events_df = read_events(spark, awkward).filter(
        on_days("created_at", [date(2021, 5, 10)])
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(created_at", plan_of(count_by_day(events_df))
    )


def test_top_pages_are_limited_before_the_shuffle(spark, awkward, plan_of):
    assert "row_number(), 5, Partial" in plan_of(top_landing_pages(spark, awkward))
