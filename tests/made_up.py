"""Builders for test inputs. All users, IP addresses, emails and malformed text are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.functions.times import midnight
from footfall.schedule import FIRST_PENDING_DAY, LAST_PENDING_DAY, day_range
from footfall.schemas import (
    API_FEEDS,
    APP,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    TAGS,
    WEB,
    required_columns,
)
from footfall.sources.inputs import INPUT_SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _event(event_id: str, event_time: str | datetime, user: str | None) -> dict:
    created_at = parse_utc(event_time) if isinstance(event_time, str) else event_time
    return dict.fromkeys(EVENT_COLUMNS) | {
        "id": event_id,
        "created_at": created_at,
        "ip_address": "192.0.2.1",
        "device_id": "device",
        "user_id": user,
        "uuid": f"uuid-{event_id}",
        "event_type": "view",
        "received_at": created_at,
    }


def web(
    event_id: str,
    event_time: str | datetime,
    user: str | None,
    search=None,
    **overrides,
) -> dict:
    metadata = json.dumps({"page_search": search})
    web_fields = {"user_email": "someone@example.com", "metadata": metadata}
    return _event(event_id, event_time, user) | web_fields | overrides


def app(
    event_id: str, event_time: str | datetime, user: str | None, **overrides
) -> dict:
    return (
        _event(event_id, event_time, user)
        | {"device_type": "phone", "platform": "ios"}
        | overrides
    )


def record(event: dict) -> dict:
    """Convert an event to an API record, upper-casing field names and omitting null fields."""
    values = event | {"created_at": event["created_at"].isoformat()}
    non_null_columns = [name for name in EVENT_COLUMNS if values[name] is not None]
    return {"fields": {name.upper(): values[name] for name in non_null_columns}}


def make_page(
    page_id: int,
    feed: str,
    day: date,
    records: list,
    cursor=None,
    offset=None,
    **overrides,
) -> dict:
    return {
        "page_id": page_id,
        "source_id": 1,
        "feed": API_FEEDS[feed],
        "fetch_day": day,
        "request_offset": cursor,
        "fetched_at": midnight(day) + timedelta(hours=26),
        "body": json.dumps({"records": records, "offset": offset}),
    } | overrides


def write_input(path: Path, name: str, rows: Iterable[dict]) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[name].toNullable())
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_input(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


QUERY_STRINGS = (
    "?utm_source=search&utm_medium=cpc",
    "utm_source=news",
    "?utm_source=Search",
    "?utm_source=",
    "?utm_source=+search%20&utm_campaign=%C3%89t%C3%A9",
    "?utm_campaign=%C3%A9t%C3%A9",
    "?",
    "",
    "?utm_source=a&utm_source=b",
    "?utm_campaign=R&D&utm_content=x=y",
    "?utm_content=100%",
    "?utm_term=%E9%ED%A0%80%F0%9F",
    "?utm_term=%2520",
    "?utm_source=a&x-id=1",
    "?utm_id=7",
    "?utm_source&utm_medium=m",
    "?utm_source",
    "?UTM_SOURCE=a",
    "??utm_source=a",
    "?page=2&page=3",
    "?next=/p?utm_source=a",
    "?utm_source=a&é=1&utm_Source=c",
    "&utm_device=line\nbreak",
    "?=&a==b",
    "?utm_source=\U0001f33b",
    "?utm_source=Ａ",
    None,
    0,
)
EDGE_CASE_JSON = (
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "7",
        '"text"',
        "{oops",
        '{"page_search": "?utm_source=cut',
    ),
    '{"page_search": "?utm_source=tail"} and more',
    '{"page_search": "?utm_source=bracket"}]',
    '{"page_search": "?utm_source=splice"}],"z":[1',
    '{"page_search": ["?a=1&utm_source=array&b=2"]}',
    "{'page_search': '?utm_source=quotes'}",
    '[{"page_search": "?utm_source=list"}]',
    '{"page_path": "/bad\\u12", "page_search": "?utm_source=escape"}',
    '{"page_search": "?utm_source=first", "page_search": "?utm_source=last", "a": 1, "a": "1"}',
    '{"page_search": "?\\u0075tm_source=escaped", "page_path": 404, "load_ms": 1.5}',
    ' {"ID": 1, "user_id": "x", "metadata_user_id": 2, "a.b": {"c": [1]}, "A.b": null, "`": true} ',
    '{"page_path": "404", "utm_source": "member", "app_version": 3, "load_ms": "12"}',
    '{"app_version": "3", "error": {"fatal": "true"}, "amount_cents": 12.0, "locale": "[]"}',
    '{"error": "{\\"fatal\\": true}", "amount_cents": "12\\n"}',
)
# Includes dates exactly 1, 7, 14 and 30 days apart, and dates outside the schedule.
_DAYS = [
    date(2021, 5, 1) + timedelta(days=n)
    for n in (-2, 0, 7, 8, 9, 14, 16, 28, 30, 40, 42)
]
_HOT_KEYS = {"user_id": "hot", "device_id": "hot-device", "ip_address": "203.0.113.7"}
_EVENT_TYPES = (
    "view",
    "view",
    "view",
    "add_to_cart",
    "checkout",
    "purchase",
    "purchase",
    "error",
)
_REFERRERS = (
    "https://blog.example/a",
    "HTTP://Blog.example:80",
    "https://news.example",
    "x",
    None,
)
_BASKETS = (
    [{"sku": "lamp", "qty": 2}, {"sku": "", "qty": "1"}],
    [{"sku": "lamp", "qty": 0.5}, {"qty": 1}, None, 4, {"sku": 7, "qty": -1}],
    "none",
)


class EdgeCaseInputs:
    """Generate a small clickstream dataset covering the edge cases the inputs allow.

    A third of the rows are skewed to one user, device and IP address, and one row has hundreds of
    duplicates. Timestamps include ties and values one microsecond either side of every boundary.
    Text and JSON are often malformed.
    """

    def __init__(self, seed: int = 0):
        self._random = random.Random(seed)
        self._numbers = count()

    def write(self, data_dir: Path) -> str:
        feeds = {
            feed: self._deliveries(feed, size)
            for feed, size in ((WEB, 900), (APP, 450))
        }
        feeds[APP][0]["id"] = feeds[WEB][0]["id"]
        duplicate = web(
            "copied",
            "2021-05-10 09:00",
            "copier",
            "?utm_source=a",
            event_type="purchase",
        )
        feeds[WEB] += [duplicate] * 400 + [
            duplicate | {"received_at": parse_utc("2021-06-11")}
        ] * 60
        return write_inputs(
            data_dir,
            web_events=feeds[WEB],
            app_events=feeds[APP],
            feed_pages=self._pages(),
            stored_events=self._stored_events(feeds[WEB] + feeds[APP]),
            stored_attribution=self._stored_attribution(),
            stored_metrics=[
                {"metric_date": day, "nb_app_events": 1, "nb_web_events": n}
                for n, day in enumerate(
                    [*_DAYS, *_DAYS[::3], date(2021, 5, 12), date(2021, 6, 15)]
                )
            ],
            erasure_requests=[
                {
                    "request_id": n,
                    "user_id": user,
                    "requested_at": parse_utc("2021-05-01"),
                }
                for n, user in enumerate(
                    ["copier", "7", "7", "", None, "unknown", "\U0001f33b"]
                )
            ],
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.9 else self._pick(*edge_cases)

    def _user(self) -> str:
        return self._mostly(
            str(self._random.randrange(60)), "", "\U0001f33b", "Ａ", "7 "
        )

    def _instant(self, day: date) -> datetime:
        return midnight(day) + timedelta(
            minutes=self._pick(0, 0, 1, 30, 60, 90, 540, 541, 570, 1380, 1410, 1439),
            microseconds=self._pick(0, 0, 0, 1, -1),
        )

    def _event(self, feed: str, day: date) -> dict:
        index, user = next(self._numbers), self._user()
        overrides = {
            "user_id": self._pick(user, user, user, None),
            "device_id": self._mostly(
                f"d{user}", None, "", f"d{self._random.randrange(200)}"
            ),
            "ip_address": self._mostly(f"192.0.2.{index % 9}", None, ""),
            "event_type": self._mostly(
                self._pick(*_EVENT_TYPES), None, "", "VIEW", "purchase "
            ),
        } | self._pick({}, {}, _HOT_KEYS)
        sale = {"amount_cents": self._pick(1200, "-35", "n/a", None, 10**12)}
        sale["basket"] = _BASKETS[index % len(_BASKETS)]
        event_id = f"{self._pick('e', 'E', '\U0001f33b', 'Ａ')}{index}"
        if feed == WEB:
            path = self._pick("/", "/", "", f"/{index % 12}", f"/{user}", None)
            payload = {"page_path": path, "page_search": self._pick(*QUERY_STRINGS)}
            payload["referrer"] = _REFERRERS[index % len(_REFERRERS)]
            payload["variant_b"] = (True, False, "true", None, False)[index % 5]
            overrides["metadata"] = self._mostly(
                json.dumps(payload | sale), *EDGE_CASE_JSON
            )
            overrides["user_email"] = self._pick(
                None, "", "a@example.com", "B@example.com"
            )
            return web(event_id, self._instant(day), user, **overrides)
        payload = {
            "app_version": self._pick("3.4.0", "3.5", None),
            "load_ms": self._random.randrange(300),
            "error": {"fatal": self._pick(True, False)},
        }
        overrides["event_properties"] = self._mostly(
            json.dumps(payload | sale), *EDGE_CASE_JSON
        )
        overrides["platform"] = self._mostly("ios", "", None)
        overrides |= self._mostly(
            {}, dict.fromkeys(("device_type", "platform", "event_properties"))
        )
        return app(event_id, self._instant(day), user, **overrides)

    def _deliveries(self, feed: str, num_events: int) -> list[dict]:
        def with_received_at(event: dict) -> dict:
            run_time = midnight(event["created_at"].date()) + timedelta(hours=26)
            delay = timedelta(
                days=self._pick(-2, -1, 0, 0, 1, 35), microseconds=self._pick(0, -1)
            )
            return event | {"received_at": run_time + delay}

        events = [
            with_received_at(self._event(feed, self._pick(*_DAYS)))
            for _ in range(num_events)
        ]
        for event in events[::8]:
            correction = self._event(feed, self._pick(*_DAYS)) | {"id": event["id"]}
            conflict = event | {self._pick("user_id", "uuid", "metadata"): None}
            events.append(
                self._pick(
                    event,
                    with_received_at(event),
                    with_received_at(correction),
                    conflict,
                )
            )
        return events

    def _stored_events(self, landed: list[dict]) -> list[dict]:
        stale = [
            self._mostly(event, event | {"event_type": "click"})
            for event in landed[::4]
        ]
        days = [*_DAYS, date(2021, 5, 12), date(2021, 6, 13), date(2021, 6, 15)]
        warehouse_only = [self._event(WEB, day) for day in days * 4]
        rows = stale + warehouse_only + warehouse_only[::5]
        return [
            row
            for row in rows
            if None not in map(row.get, required_columns(EVENT_SCHEMA))
        ]

    def _stored_attribution(self) -> list[dict]:
        days = [*_DAYS, date(2021, 6, 13), date(2021, 6, 14), date(2021, 7, 2)]
        rows = [
            {"user_id": self._user(), "visited_at": self._instant(day)}
            | {tag: self._pick(None, "", "stored") for tag in TAGS}
            for day in days * 3
        ]
        return rows + rows[::7] + [row | {"utm_source": None} for row in rows[::5]]

    def _record(self, feed: str, day: date):
        fields = record(self._event(feed, day))["fields"]
        times = (
            f"{day} 10:00:00",
            f"{day}T23:30:00.5-01:00",
            f"{day}T01:00:00+01:00",
            "",
            None,
            5,
        )
        invalid_times = (
            f"{day}",
            f"{day}T24:00:00Z",
            "2021-06-31T00:00:00Z",
            f"{day}T10:00:00Z\n",
        )
        edge_case_fields = (
            fields | {"CREATED_AT": self._pick(*times, *invalid_times)},
            fields
            | {
                "USER_ID": self._pick(7, None),
                "Links": ["a"],
                "ID": self._pick(None, True),
            },
            {name.title(): value for name, value in fields.items()},
        )
        api_record = {"fields": self._pick(fields, fields, fields, *edge_case_fields)}
        api_record["createdTime"] = self._pick(
            f"{day}T23:00:00-02:00", f"{day} 12:00:00", "soon", None
        )
        return self._mostly(
            api_record,
            {},
            {"fields": {}},
            {"fields": [1]},
            None,
            3,
            json.dumps(api_record),
        )

    def _walk(self, source_id: int, feed: str, day: date) -> list[dict]:
        """Build the paginated API responses for one source, feed and day.

        Every cursor chain terminates except one, which has a cycle. One day has no app records.
        """
        cursors = [
            None,
            *(f"c{n}" for n in range(self._pick(0, 2, 4, 11))),
            self._pick(None, ""),
        ]
        if (source_id, feed, day) == (2, WEB, LAST_PENDING_DAY):
            cursors = [None, *(f"c{n}" for n in range(7)), "c2"]
        is_empty = (feed, day) == (APP, date(2021, 6, 15))

        def make_response(cursor: str | None, offset: str | None, **overrides) -> dict:
            num_records = 0 if is_empty else self._pick(0, 4, 5)
            records = [self._record(feed, day) for _ in range(num_records)]
            return make_page(
                0, feed, day, records, cursor, offset, source_id=source_id, **overrides
            )

        error_bodies = (
            None,
            "<html>",
            '{"error": 429}',
            '{"records": {}}',
            '{"records": []} x',
            "[]",
        )
        pages = [make_response("nobody asks this", cursors[1])]
        for cursor, offset in zip(cursors, cursors[1:]):
            pages += [make_response(cursor, offset) for _ in range(self._mostly(1, 2))]
            pages += self._mostly(
                [], [make_response(cursor, offset, body=self._pick(*error_bodies))]
            )
        return pages

    def _pages(self) -> list[dict]:
        days = day_range(FIRST_PENDING_DAY, LAST_PENDING_DAY)
        pages = [
            row for key in product((1, 2), API_FEEDS, days) for row in self._walk(*key)
        ]
        pages.append(
            make_page(0, WEB, date(2021, 6, 16), [], cursor="no start", source_id=3)
        )
        self._random.shuffle(pages)
        return [row | {"page_id": page_id} for page_id, row in enumerate(pages)]
