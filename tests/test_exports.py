import json
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plain_sql import load_statement
from footfall.plans.exports import (
    enrich_web_events,
    time_ordered_export,
    widen_web_events,
)
from footfall.reports.audits import warehouse_reconciliation
from footfall.schemas import EVENT_COLUMNS
from footfall.sources.landing import Landing
from footfall.steps.events import time_order
from footfall.steps.web import flatten_json, pivot_tags
from tests.comparing import list_data_files, collect_sorted_rows, run_duckdb_sql
from tests.made_up import web, write_inputs


def test_exported_files_are_sorted_by_position(
    spark, awkward, root, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 100_001)
    monkeypatch.setattr("footfall.plans.exports._FILES_PER_FOLDER", 3)
    row_count = time_ordered_export(spark, awkward, root).count()
    files = [
        pq.ParquetFile(path).read()
        for path in sorted(list_data_files(f"{root}/event_log"))
    ]
    assert len(files) > 1 and files[0].column_names == [
        "position",
        "feed",
        *EVENT_COLUMNS,
    ]
    assert [n for file in files for n in file["position"].to_pylist()] == [
        *range(1, row_count + 1)
    ]


def test_time_order_is_sorted(spark, awkward):
    sort_keys = [
        row[:3]
        for row in zip(*time_order(spark, awkward).toArrow().to_pydict().values())
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("day", [None, date(2021, 5, 1)])
def test_reprocessing_day_overwrites_only_its_partition(spark, root, tmp_path, day):
    events = [web("a", "2021-05-01", "u", "?utm_term=old"), web("b", "2021-05-02", "u")]
    enrich_web_events(spark, write_inputs(tmp_path / "old", web_events=events), root)
    correction = web("c", "2021-05-01", "u", "?utm_term=new")
    corrected_dir = write_inputs(tmp_path / "new", web_events=[correction])
    enrich_web_events(spark, corrected_dir, root, day)
    parsed_df = Landing(spark, root).parsed_web.read()
    assert collect_sorted_rows(parsed_df, "uuid", "utm_term") == [
        ("uuid-b", None),
        ("uuid-c", "new"),
    ]


def test_wide_table_populates_every_json_member_and_tag(spark, awkward):
    expected_sql = f"""
        SELECT 'metadata', member, count(value) FROM ({load_statement("payload_members")})
        WHERE feed = 'web' GROUP BY member
        UNION ALL SELECT 'tag', tag, count(*) FROM ({load_statement("utm_tags")}) GROUP BY tag"""
    report = widen_web_events(spark, awkward).toArrow()
    non_null_counts = collect_sorted_rows(
        report, "origin", "source_key", "filled_count"
    )
    assert non_null_counts == collect_sorted_rows(run_duckdb_sql(expected_sql, awkward))
    input_row_count = pq.read_table(f"{awkward}/web_events.parquet").num_rows
    assert set(report["row_count"].to_pylist()) == {input_row_count}


def test_wide_columns_are_renamed_only_on_collision(spark, root, tmp_path):
    members = {
        "page_search": "?utm_x=1&utm_X=2",
        "utm_x": 3,
        "id": 4,
        "a.`b": {"c": [5]},
        "": 6,
    }
    members |= {"Ref": 7, "ref": 8, "ref_2": 9, "utm_term": 10, "received_at": 11}
    event = web("e", "2021-05-01", "u", metadata=json.dumps(members))
    data_dir = write_inputs(tmp_path, web_events=[event])
    widen_web_events(spark, data_dir, root)
    (row,) = pq.read_table(Path(root, "wide_web_events")).to_pylist()
    tags = {"utm_x": "1", "utm_X_2": "2"}
    flattened = {
        "page_search": members["page_search"],
        "metadata_utm_x": "3",
        "metadata_id": "4",
    }
    flattened |= {"a.`b": '{"c":[5]}', "": "6", "Ref_3": "7", "ref": "8", "ref_2": "9"}
    flattened |= {"utm_term": "10", "received_at": "11"}
    assert row == {name: event[name] for name in EVENT_COLUMNS} | flattened | tags
    flattened |= {"a__b": flattened.pop("a.`b"), "_": flattened.pop("")}
    assert flatten_json(spark, data_dir).first().asDict() == {"id": "e"} | flattened
    assert pivot_tags(spark, data_dir).first().asDict() == {"id": "e"} | tags


def test_supports_more_than_10k_json_keys(spark, tmp_path):
    members = {f"m{n:05}": n for n in range(10_050)} | {"page_search": "?utm_x=1"}
    event = web("e", "2021-05-01", "u", metadata=json.dumps(members))
    data_dir = write_inputs(tmp_path, web_events=[event])
    assert collect_sorted_rows(pivot_tags(spark, data_dir)) == [("e", "1")]
    assert collect_sorted_rows(flatten_json(spark, data_dir)) == [
        ("e", *map(str, members.values()))
    ]
    report = collect_sorted_rows(
        widen_web_events(spark, data_dir), "column_name", "filled_count"
    )
    assert report == [(name, 1) for name in [*members, "utm_x"]]


def test_reconciliation_writes_all_mismatched_ids(spark, awkward, root):
    report = warehouse_reconciliation(spark, awkward, root).collect()
    actual = Counter(
        collect_sorted_rows(
            pq.read_table(Path(root, "reconciliation")), "date", "class"
        )
    )
    classes = ("missing", "extra", "changed")
    assert actual == Counter(
        {(row.date, c): row[f"{c}_ids"] for row in report for c in classes}
    )
