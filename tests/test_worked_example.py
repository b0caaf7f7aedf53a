"""Test reports and transformations on eight synthetic events against hand-computed results.

Ann visits from a poster, logs in on a visit from search, returns via email the next day and makes
an in-app purchase. Bob arrives from the same search and buys eight days later on the same phone.
"""

import json
from datetime import date

import pytest

from footfall.catalog import discover_runnables
from tests.comparing import collect_sorted_rows
from tests.made_up import app, parse_utc, web, write_inputs

MONDAY = date(2021, 5, 3)
TUESDAY = date(2021, 5, 4)
NEXT_TUESDAY = date(2021, 5, 11)
SEARCH_QUERY_STRING = "?utm_source=search&utm_campaign=R%26D"


def view(event_id, created_at, user_id, device_id, page_path, query_string, in_b=None):
    metadata = {"page_path": page_path, "page_search": query_string, "variant_b": in_b}
    return web(
        event_id,
        created_at,
        user_id,
        device_id=device_id,
        metadata=json.dumps(metadata),
    )


def make_app_event(event_id, created_at, user_id, event_type, amount_cents=None):
    fields = {
        "event_type": event_type,
        "event_properties": json.dumps({"amount_cents": amount_cents}),
    }
    return app(event_id, created_at, user_id, device_id="phone", **fields)


WEB_EVENTS = [
    view("w0", "2021-05-03 08:50", None, "laptop", "/", "?utm_source=poster"),
    view(
        "w1",
        "2021-05-03 09:00",
        "ann",
        "laptop",
        "/lamps",
        SEARCH_QUERY_STRING,
        in_b=False,
    ),
    web("w2", "2021-05-03 09:30", "ann", device_id="laptop", event_type="add_to_cart"),
    view(
        "w3",
        "2021-05-04 10:00",
        "ann",
        "laptop",
        "/sale",
        "?utm_source=mail",
        in_b=True,
    ),
    view(
        "w4",
        "2021-05-03 12:00",
        "bob",
        "desktop",
        "/lamps",
        SEARCH_QUERY_STRING,
        in_b=True,
    ),
]
APP_EVENTS = [
    make_app_event("a1", "2021-05-04 10:10", "ann", "checkout"),
    make_app_event("a2", "2021-05-04 10:20", "ann", "purchase", 1200),
    make_app_event("a3", "2021-05-11 12:00", "bob", "purchase", "300"),
]

# Each key is a query name followed by the columns to compare, separated by spaces.
EXPECTED = {
    "event_metrics date nb_app_events nb_web_events": [
        (MONDAY, 0, 4),
        (TUESDAY, 2, 1),
        (NEXT_TUESDAY, 1, 0),
    ],
    "event_metrics_swapped_labels nb_app_events nb_web_events": [
        (0, 1),
        (1, 2),
        (4, 0),
    ],
    "first_touch_history user_id utm_source utm_campaign": [
        ("ann", "search", "R&D"),
        ("bob", "search", "R&D"),
    ],
    "stitched_first_touch user_id utm_source stitched": [
        ("ann", "poster", True),
        ("bob", "search", False),
    ],
    "last_touch_attribution id touch_id utm_source": [
        ("a2", "w3", "mail"),
        ("a3", None, None),
    ],
    "linear_attribution utm_source credit credited_touches": [
        ("mail", 0.5, 1),
        ("search", 0.5, 1),
    ],
    "markov_attribution utm_source users removal_effect": [
        ("mail", 1, 0.5),
        ("search", 2, 1.0),
    ],
    "campaign_acquisition date new_users share_of_day total_users": [
        (MONDAY, 2, 1.0, 2)
    ],
    "campaign_conversion users buyers purchases revenue_cents app_users": [
        (2, 2, 2, 1500, 2)
    ],
    "campaign_retention cohort_week week_no active_users retention": [
        (MONDAY, 0, 2, 1.0),
        (MONDAY, 1, 1, 0.5),
    ],
    "experiment_readout metric users_a users_b difference std_error": [
        ("converted", 1, 1, 0.0, None),
        ("purchases", 1, 1, 0.0, None),
        ("revenue_cents", 1, 1, -900.0, None),
    ],
    "top_landing_pages utm_source page_path views devices": [
        ("mail", "/sale", 1, 1),
        ("poster", "/", 1, 1),
        ("search", "/lamps", 2, 2),
    ],
    "user_sessions user_id session_no first_id last_id web_rows app_rows purchases": [
        ("ann", 1, "w1", "w2", 2, 0, 0),
        ("ann", 2, "w3", "a2", 1, 2, 1),
        ("bob", 1, "w4", "w4", 1, 0, 0),
        ("bob", 2, "a3", "a3", 0, 1, 1),
    ],
    "conversion_funnel step users share mean_seconds": [
        (1, 2, 1.0, 0.0),
        (2, 1, 0.5, 1800.0),
        (3, 1, 0.5, 90_600.0),
        (4, 1, 0.5, 91_200.0),
    ],
    "event_transitions from_type to_type probability mean_gap_seconds": [
        ("add_to_cart", "view", 1.0, 88_200.0),
        ("checkout", "purchase", 1.0, 600.0),
        ("view", "add_to_cart", 1 / 3, 1800.0),
        ("view", "checkout", 1 / 3, 600.0),
        ("view", "purchase", 1 / 3, 691_200.0),
    ],
    "paths_to_purchase rank path purchases": [
        (1, "view", 1),
        (2, "view>add_to_cart>view>checkout", 1),
    ],
    "channel_handoffs date to_feed quick_handoffs median_gap_seconds": [
        (TUESDAY, "app", 1, 600.0),
        (NEXT_TUESDAY, "app", 0, 691_200.0),
    ],
    "identity_graph node_id group_user_id group_users group_devices": [
        (node, "ann", 2, 3) for node in ("ann", "bob", "desktop", "laptop", "phone")
    ],
    "page_click_depth page_path depth via_path": [
        ("/", 0, None),
        ("/lamps", 1, "/"),
        ("/sale", None, None),
    ],
    "ip_burst_detection events devices users peak_events peak_at is_burst": [
        (8, 3, 2, 1, parse_utc("2021-05-03 08:50"), False)
    ],
    "previous_event id previous_id": [
        *(("a1", "w3"), ("a2", "a1"), ("a3", "w4")),
        *(("w1", None), ("w2", "w1"), ("w3", "w2"), ("w4", None)),
    ],
    "first_per_user user_id id": [("ann", "w1"), ("bob", "w4")],
    "tagged_visits id": [("w0",), ("w1",), ("w3",), ("w4",)],
    "pivot_tags id utm_campaign utm_source": [
        ("w0", None, "poster"),
        ("w1", "R&D", "search"),
        ("w2", None, None),
        ("w3", None, "mail"),
        ("w4", "R&D", "search"),
    ],
    "decode_params raw_value value occurrences": [
        ("R%26D", "R&D", 2),
        ("mail", "mail", 1),
        ("poster", "poster", 1),
        ("search", "search", 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("example")
    return write_inputs(input_dir, web_events=WEB_EVENTS, app_events=APP_EVENTS)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(spark, data_dir, case):
    query_name, *columns = case.split()
    assert (
        collect_sorted_rows(discover_runnables()[query_name](spark, data_dir), *columns)
        == EXPECTED[case]
    )
