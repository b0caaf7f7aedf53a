"""Offline tests for the API client and JDBC tables. The token is a dummy value."""

import io
import json
from datetime import date
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, unquote, urlsplit

import pytest

from footfall.plans.ingest import extract_feeds, landed_rows
from footfall.sources import api
from footfall.sources.inputs import read_app, read_web
from footfall.sources.landing import Landing
from tests.comparing import collect_sorted_rows
from tests.made_up import app, parse_utc, record, web, write_inputs

DAY, NEXT_DAY = date(2021, 7, 1), date(2021, 7, 2)
URL = "https://feeds.example/{source_id}/{feed}"
TOKEN = "made-up-token"


def paginate_with_responses(*responses):
    """Paginate over stubbed (status, body) responses and return the requests and yielded cursors."""
    remaining, requests = iter(responses), []

    def transport(url, headers):
        requests.append((url, headers))
        return next(remaining)

    client = api.FeedApi(URL, TOKEN, transport, attempts=3, backoff_seconds=0)
    return requests, [
        row["request_offset"] for row in client.walk(7, "Web events", DAY)
    ]


def listing(offset=None):
    return 200, json.dumps({"records": [], "offset": offset})


def test_requests_include_token_date_filter_and_cursor():
    requests, cursors = paginate_with_responses(
        listing("a&b"), (429, "{}"), (200, '{"records": ['), listing("")
    )
    assert cursors == [None, "a&b", "a&b", "a&b"]
    url, headers = requests[-1]
    assert headers == {"Authorization": f"Bearer {TOKEN}"}
    assert urlsplit(url).path == "/7/Web%20events"
    assert parse_qs(urlsplit(url).query) == {
        "filterByFormula": [
            'AND(NOT(IS_BEFORE(CREATED_AT, "2021-07-01")), IS_BEFORE(CREATED_AT, "2021-07-02"))'
        ],
        "offset": ["a&b"],
    }
    exclusive_client = api.FeedApi(URL, TOKEN, include_midnight=False)
    assert "AND(IS_AFTER(" in unquote(exclusive_client.url(7, "Web events", DAY, None))
    assert TOKEN not in repr(exclusive_client)


def test_pagination_stops_on_cursor_cycle_or_exhausted_retries_and_raises_on_401():
    assert paginate_with_responses(listing("a"), listing("b"), listing("a"))[1] == [
        None,
        "a",
        "b",
    ]
    assert (
        paginate_with_responses(*[(api.NO_RESPONSE_STATUS, None)] * 3)[1] == [None] * 3
    )
    with pytest.raises(PermissionError):
        paginate_with_responses((401, "{}"))


def test_http_get_returns_errors_as_responses(monkeypatch):
    def get_with_error(error):
        def fake_urlopen(request, timeout):
            assert request.unredirected_hdrs == {"Authorization": TOKEN}
            raise error

        monkeypatch.setattr(api, "urlopen", fake_urlopen)
        return api.http_get("https://feeds.example/", {"Authorization": TOKEN})

    assert get_with_error(HTTPError("", 502, "", {}, io.BytesIO(b"gateway"))) == (
        502,
        "gateway",
    )
    assert get_with_error(URLError("unreachable")) == (api.NO_RESPONSE_STATUS, None)


def test_extract_feeds_ingests_every_source_idempotently(spark, root):
    records = {
        "Web": record(web("w", "2021-07-01", "u")),
        "App": record(app("a", "2021-07-01", "u")),
    }

    def transport(url, headers):
        feed = url.split("/")[-1][:3]
        offset = "" if "offset=" in url else "second page"
        return 200, json.dumps({"records": [records[feed]], "offset": offset})

    landing = Landing.create(spark, root)
    sources_df = spark.range(3).toDF("source_id")
    for _ in range(2):
        assert (
            extract_feeds(
                api.FeedApi(URL, TOKEN, transport), sources_df, landing, [DAY]
            )
            == {}
        )
    counts_df = landed_rows(landing, [DAY]).groupBy("batch", "id").count()
    assert collect_sorted_rows(counts_df) == [
        ("20210701/app_events", "a", 6),
        ("20210701/web_events", "w", 6),
    ]


@pytest.fixture
def feeds(spark, tmp_path):
    visits = [
        web("w1", "2021-07-01 23:59:59.999999", "u1", "?utm_source=first"),
        web("w2", "2021-07-02 00:00", "u1", "?utm_source=again"),
        web("w3", "2021-07-02 00:00", "u2", "?utm_source=" + "long" * 20_000),
        web("w4", "2021-07-02 08:00", None, uuid=None),
    ]
    data_dir = write_inputs(
        tmp_path, web_events=visits, app_events=[app("a1", "2021-07-02", None)]
    )
    return read_web(spark, data_dir), read_app(spark, data_dir)
