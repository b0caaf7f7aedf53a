from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from footfall.operators.events import conform_to_schema
from footfall.schemas import EVENT_METRICS_SCHEMA
from footfall.session import create_literal_df
from footfall.sources.tables import DayTable, MonthTable, Table
from tests.comparing import collect_sorted_rows

SCHEMA = "key string, date date, value int"
MAY_1 = date(2021, 5, 1)
MAY_2 = date(2021, 5, 2)
MAY_3 = date(2021, 5, 3)
JUNE_1 = date(2021, 6, 1)
STORED_ROWS = [("a", MAY_1, 1), ("b", MAY_2, 2), ("c", MAY_3, 3), ("d", JUNE_1, 4)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


@pytest.fixture(params=[Table, DayTable, MonthTable])
def table(request, spark, root, frame):
    new_table = request.param(
        spark, f"{root}/table", StructType.fromDDL(SCHEMA), "date"
    )
    new_table.create()
    assert new_table.is_unwritten() and new_table.read().isEmpty()
    new_table.overwrite(frame(*STORED_ROWS))
    return new_table


def test_replace_days_clears_empty_days_and_preserves_other_days(table, frame):
    for _ in range(2):
        table.replace_days(
            frame(("x", MAY_1, 9), ("ignored", MAY_2, 9)), [MAY_1, MAY_3, JUNE_1]
        )
        assert collect_sorted_rows(table.read()) == [("b", MAY_2, 2), ("x", MAY_1, 9)]
    assert collect_sorted_rows(table.read([MAY_2, date(2020, 1, 1)])) == [
        ("b", MAY_2, 2)
    ]


def test_upsert_moves_rows_between_days_without_rewriting_other_partitions(
    table, frame
):
    june_files = set(Path(table.path).glob("*=2021-06-01/*"))
    table.upsert(
        frame(("a", MAY_2, 7), (None, MAY_2, 8)), ["key"], retired=frame(STORED_ROWS[2])
    )
    table.upsert(frame((None, MAY_3, 9)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, MAY_3, 9),
        ("a", MAY_2, 7),
        STORED_ROWS[1],
        STORED_ROWS[3],
    ]
    assert set(Path(table.path).glob("*=2021-06-01/*")) == june_files


def test_rewrite_interrupted_after_delete_recovers_without_data_loss(
    table, frame, monkeypatch
):
    original_swap = table._swap_folders

    def fail_after_delete(df, days):
        original_swap(df.limit(0), days)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_swap_folders", fail_after_delete)
        table.upsert(frame(("e", MAY_1, 5)), ["key"], change="first")
    assert STORED_ROWS[0] not in collect_sorted_rows(
        table.read()
    ) and not table.has_applied("first")

    table.create()
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS,
        ("e", MAY_1, 5),
    ] and table.has_applied("first")

    table.replace_days(frame(), [MAY_1])
    table.create()
    assert collect_sorted_rows(table.read()) == STORED_ROWS[1:]


def test_replace_splits_overwrites_only_selected_subpartitions(spark, root, frame):
    table = DayTable(spark, root, StructType.fromDDL(SCHEMA), "date", split_by="key")
    table.overwrite(frame(("a", MAY_1, 1), ("b", MAY_1, 2), ("c", MAY_1, 3)))
    table.replace_splits(frame(("a", MAY_1, 7), ("c", MAY_1, 8)), [MAY_1], ["a", "b"])
    assert collect_sorted_rows(table.read()) == [("a", MAY_1, 7), ("c", MAY_1, 3)]


def test_columns_are_matched_by_name_and_counts_default_to_zero(spark):
    df = create_literal_df(
        spark, [(3, "x", MAY_1)], "nb_web_events int, extra string, date date"
    )
    conformed_df = conform_to_schema(df, EVENT_METRICS_SCHEMA)
    assert conformed_df.schema.simpleString() == EVENT_METRICS_SCHEMA.simpleString()
    assert collect_sorted_rows(conformed_df) == [(MAY_1, 0, 3)]
