"""Fetch pages from the remote API on the executors.

Cursor pagination is sequential, so the unit of parallelism is one (source, feed, day) combination.
Each task streams its pages in small batches rather than buffering the full paginated result.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import FEED_PAGE_SCHEMA

# Takes a URL and headers and returns the HTTP status and the body.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str | None]]

NO_RESPONSE_STATUS = 0
_AUTH_ERROR_STATUSES = (401, 403)
_TIMEOUT_SECONDS = 60
_PAGES_PER_BATCH = 64


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str | None]:
    """Send a GET request and return the status and body. This is the default transport.

    Headers are not forwarded on redirects because they contain the auth token.
    """
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class FeedApi:
    """Client for the paginated feed API.

    `url_template` may use `{source_id}` and `{feed}`. Each request is tried up to `attempts` times,
    with exponential backoff starting at `backoff_seconds`. `connections` limits the number of
    concurrent requests and defaults to one per core. If `include_midnight` is false, both bounds
    of the day filter are exclusive, so an event at exactly midnight is never fetched.
    """

    url_template: str
    token: str = field(repr=False)
    transport: Transport = http_get
    attempts: int = 5
    backoff_seconds: float = 1.0
    connections: int | None = None
    include_midnight: bool = True

    def url(self, source_id: int, feed: str, day: date, cursor: str | None) -> str:
        """Build the request URL for one page. The day filter is applied server-side."""
        if self.include_midnight:
            start_filter = f'NOT(IS_BEFORE(CREATED_AT, "{day}"))'
        else:
            start_filter = f'IS_AFTER(CREATED_AT, "{day}")'
        end_filter = f'IS_BEFORE(CREATED_AT, "{day + timedelta(days=1)}")'
        query = {"filterByFormula": f"AND({start_filter}, {end_filter})"}
        if cursor is not None:
            query["offset"] = cursor
        endpoint = self.url_template.format(
            source_id=source_id, feed=quote(feed, safe="")
        )
        return f"{endpoint}?{urlencode(query)}"

    def walk(self, source_id: int, feed: str, day: date) -> Iterator[dict]:
        """Paginate one source, feed and day, yielding each response as a feed_pages row.

        Failed responses are included. When retries are exhausted, pagination stops without raising
        and the batch check later rejects the day. An auth error raises `PermissionError`, since
        every other request would fail too.
        """
        headers = {"Authorization": f"Bearer {self.token}"}
        key = {"source_id": source_id, "feed": feed, "fetch_day": day}
        cursor, seen_cursors, failures = None, set(), 0
        while cursor not in seen_cursors and failures < self.attempts:
            if failures:
                time.sleep(self.backoff_seconds * 2 ** (failures - 1))
            status, body = self.transport(
                self.url(source_id, feed, day, cursor), headers
            )
            if status in _AUTH_ERROR_STATUSES:
                raise PermissionError(
                    f"source {source_id} refused the token with status {status}"
                )
            yield key | {
                "request_offset": cursor,
                "fetched_at": datetime.now(UTC),
                "body": body,
            }
            page = _try_parse_page(body)
            if page is None:
                failures += 1
            else:
                seen_cursors.add(cursor)
                offset, failures = page.get("offset"), 0
                cursor = None if offset in (None, "") else str(offset)


def _try_parse_page(body: str | None) -> dict | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return (
        page
        if isinstance(page, dict) and isinstance(page.get("records"), list)
        else None
    )


def fetch_pages(
    api: FeedApi, sources: DataFrame, feeds: Iterable[str], days: Iterable[date]
) -> DataFrame:
    """Fetch the responses for every `source_id` in `sources`, feed and day as feed_pages rows.

    The result is nondeterministic because every evaluation calls the API again. Materialize it
    before shuffling or reusing it.
    """
    num_partitions = (
        api.connections or sources.sparkSession.sparkContext.defaultParallelism
    )
    response_schema = StructType(
        [column for column in FEED_PAGE_SCHEMA if column.name != "page_id"]
    )
    arrow_schema = to_arrow_schema(response_schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_params = (params for batch in batches for params in batch.to_pylist())
        responses = (
            response for params in fetch_params for response in api.walk(**params)
        )
        for response_batch in batched(responses, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

    return (
        sources.select("source_id", F.explode(F.lit(list(feeds))).alias("feed"))
        .withColumn("day", F.explode(F.lit(list(days))))
        .repartition(num_partitions, "source_id", "feed", "day")
        .mapInArrow(fetch_partition, response_schema)
        .select(F.monotonically_increasing_id().alias("page_id"), "*")
    )
