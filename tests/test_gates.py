from datetime import date

import pytest

from footfall.operators.quality import (
    DataQualityError,
    build_landed_batch_report,
    validate_constraints,
    validate_fetched_day,
    validate_landed_day,
)
from footfall.plans.ingest import check_fetched_batches
from footfall.reports.audits import check_constraints, check_landed_batches
from footfall.schemas import APP, WEB
from footfall.scratch import materialize
from footfall.sources.inputs import read_feeds_with_inferred_schema
from tests.made_up import app, make_page, record, web, write_inputs

GOOD = date(2021, 5, 1)
BAD = date(2021, 5, 2)
ABSENT = date(2021, 5, 3)
WEB_EVENT = web("w", "2021-05-01", "u")
APP_EVENT = app("a", "2021-05-01", "u")


def test_fetched_batch_validation(spark, tmp_path):
    pages = [
        make_page(1, WEB, GOOD, [record(WEB_EVENT)]),
        make_page(
            2, APP, GOOD, [{"fields": record(APP_EVENT)["fields"] | {"PLATFORM": None}}]
        ),
        make_page(3, WEB, BAD, [record(WEB_EVENT)], offset="never answered"),
        make_page(4, APP, BAD, [record(APP_EVENT | {"platform": None})]),
    ]
    report_df = materialize(
        check_fetched_batches(spark, write_inputs(tmp_path, feed_pages=pages))
    )
    validate_fetched_day(report_df, GOOD)
    expected_error = "App events: missing platform; Web events: 1 broken"
    with pytest.raises(DataQualityError, match=expected_error):
        validate_fetched_day(report_df, BAD)
    with pytest.raises(DataQualityError, match="nothing was fetched"):
        validate_fetched_day(report_df, ABSENT)


def test_landed_batch_validation(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        web_events=[WEB_EVENT | {"user_email": None}, web("later", "2021-05-02", "u")],
        app_events=[APP_EVENT],
    )
    report_df = check_landed_batches(spark, data_dir)
    validate_landed_day(report_df, GOOD)
    with pytest.raises(DataQualityError, match="in: app$"):
        validate_landed_day(report_df, BAD)

    feeds = read_feeds_with_inferred_schema(spark, data_dir)
    feeds[WEB] = feeds[WEB].drop("metadata")
    with pytest.raises(DataQualityError, match="in: web$"):
        validate_landed_day(build_landed_batch_report(feeds, [GOOD]), GOOD)


def test_constraint_validation(spark, tmp_path):
    valid_dir = write_inputs(
        tmp_path / "sound", web_events=[WEB_EVENT], app_events=[APP_EVENT]
    )
    validate_constraints(check_constraints(spark, valid_dir))
    invalid_dir = write_inputs(
        tmp_path / "broken", web_events=[WEB_EVENT, WEB_EVENT | {"uuid": None}]
    )
    expected_error = "uuid breaks not_null in 1.*id breaks primary_key in 2"
    with pytest.raises(DataQualityError, match=expected_error):
        validate_constraints(check_constraints(spark, invalid_dir))
