"""Test the column functions against Python's standard parsers. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import date
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from footfall.functions.columns import slug
from footfall.functions.json_text import compact, if_number, if_string, unpack_members
from footfall.functions.query_string import (
    campaign_tags,
    parameters,
    percent_decode,
    pieces,
)
from footfall.functions.times import parse_instant, utc_date
from footfall.operators.pages import explode_page_records
from footfall.operators.payloads import explode_json_members
from footfall.operators.records import convert_records
from footfall.schemas import FEED_PAGE_SCHEMA, WEB
from footfall.session import create_literal_df
from footfall.sources.landing import feed_partition_value
from tests.comparing import collect_sorted_rows
from tests.made_up import EDGE_CASE_JSON, parse_utc, make_page


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input string to the result of a column expression."""

    def evaluate_column(texts, column):
        table = (
            create_literal_df(spark, zip(texts), "text string")
            .select("text", column)
            .toArrow()
        )
        return dict(zip(*(values.to_pylist() for values in table.columns)))

    return evaluate_column


def random_concatenations(parts, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(count)]


JSON_INJECTION_FRAGMENTS = (
    '],"z":[1',
    '],"values":[',
    ',{}],"z":[{}',
    "]}",
    "],[",
    ",{}",
    "1.5:2,",
)
EXACT_NUMBERS = (
    "12345678901234567.89",
    "10000001.0",
    "1e400",
    "-1E-400",
    "0.10",
    "1" * 30,
)


def make_corrupted_json(count=6000):
    rng = random.Random(2)
    valid_json = json.dumps(
        {"a": 'x"\\ é', "n": -1.5, "s": "7", "o": {"a": [1, None]}, "b": True}
    )
    texts = [
        valid_json,
        *EDGE_CASE_JSON,
        '{"a": {"z": 1, "z": 2}}',
        '{"a": NaN}',
        '{"a": 1,}',
        "1, 2",
        " 1 ",
    ]
    for _ in range(count):
        text = valid_json
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.choice([0, len(text), *rng.sample(range(len(text)), 6)])
            fragment = rng.choice(["", *'"\\{}[],: 1e\n.-', *JSON_INJECTION_FRAGMENTS])
            text = text[:offset] + fragment + text[offset + rng.randrange(3) :]
        texts.append(text)
    return texts


INVALID = object()


def parse_json_strict(text):
    try:
        return json.loads(text, parse_constant=int, parse_float=Decimal)
    except (TypeError, ValueError):
        return INVALID


def parse_json_object(text):
    value = parse_json_strict(text)
    return value if isinstance(value, dict) else {}


def test_campaign_tags(evaluate):
    expected = {
        "?utm_source=search&utm_medium=cpc": {
            "utm_source": "search",
            "utm_medium": "cpc",
        },
        "utm_source=x": {"utm_source": "x"},
        "?utm_term=a+b%20caf%C3%A9": {"utm_term": "a+b café"},
        "?utm_source=a&utm_source=b": {"utm_source": "a"},
        "?utm_campaign=R&D&utm_content=x=y": {
            "utm_campaign": "R&D",
            "utm_content": "x=y",
        },
        "?utm_source=": {"utm_source": ""},
        "?utm_content=100%": {"utm_content": "100%"},
        "?utm_term=%E9": {"utm_term": "�"},
        "?utm_term=%2520": {"utm_term": "%20"},
        "?utm_term=a%26utm_source%3Db": {"utm_term": "a&utm_source=b"},
        "?utm_source=a&x-id=1": {"utm_source": "a&x-id=1"},
        "?utm_source=a&é=1": {"utm_source": "a"},
        "?utm_source&utm_medium=m": {"utm_source": "", "utm_medium": "m"},
        "?utm_medium=m&utm_source": {"utm_medium": "m&utm_source"},
        "?utm_id=7": {"utm_id": "7"},
    }
    untagged = [
        "?utm_source",
        "?UTM_SOURCE=a",
        "??utm_source=a",
        "?next=/p?utm_source=a",
        "",
        None,
    ]
    expected |= dict.fromkeys(untagged, {})
    actual = evaluate(expected, campaign_tags("text"))
    assert {
        t: {tag["param"]: tag["value"] for tag in actual[t] or []} for t in actual
    } == expected


def test_percent_decoding_matches_python(evaluate):
    escapes = "% %2 %25 %2b %00 %80 %9F %a0 %BF %C0 %C3 %E0 %E6 %ed %F0 %F4 %FF".split()
    texts = random_concatenations([*escapes, "+", "5", "-", "é", "\U0001f33b", "\n"])
    assert evaluate(texts, percent_decode("text")) == {
        text: unquote(text) for text in texts
    }


def test_query_parameters_match_python_split(evaluate):
    texts = random_concatenations(
        ["?", "&", "&", "=", "=", "a", "b_", "é", "²", "́", "-", "%41", "\n"]
    )
    for text, actual in evaluate(texts, parameters(pieces("text"))).items():
        query = text.removeprefix("?")
        parts = (
            [pair.partition("=") for pair in re.split(r"&(?=\w+=)", query)]
            if query
            else []
        )
        keys = [key for key, _, _ in parts]
        assert [tuple(parameter.values()) for parameter in actual or []] == [
            (n + 1, key, unquote(value), keys.index(key) == n)
            for n, (key, _, value) in enumerate(parts)
        ]


def test_compact_preserves_valid_json_and_rejects_invalid_json(evaluate):
    padded_json = '{ "b" : [1.50, 12345678901234567.89, 1e-400],\n "a": "é \\" " }'
    actual = evaluate(
        [*make_corrupted_json(), *EXACT_NUMBERS, padded_json], compact("text")
    )
    for text, compacted in actual.items():
        assert parse_json_strict(compacted) == parse_json_strict(text)
        assert (compacted is None) == (parse_json_strict(text) is INVALID)
    assert (
        actual[padded_json] == '{"b":[1.50,12345678901234567.89,1e-400],"a":"é \\" "}'
    )


@pytest.mark.parametrize("number", EXACT_NUMBERS)
def test_json_members_and_record_fields_preserve_numeric_literals(spark, number):
    nested = f'{{"q":[{number},"{number}"]}}'
    fields = f'{{"USER_ID": {number} , "METADATA": {nested}}}'
    df = create_literal_df(spark, [(fields,)], "text string")
    unpacked_df = df.select(unpack_members("text", {"a": "USER_ID", "b": "METADATA"}))
    assert collect_sorted_rows(unpacked_df) == [(number, nested)]
    assert collect_sorted_rows(
        explode_json_members(df, "text", []), "value_type", "value"
    ) == [
        ("number", number),
        ("object", nested),
    ]
    page = make_page(
        1, WEB, date(2021, 6, 12), [], body=f'{{"records": [{{"fields": {fields}}}]}}'
    )
    events_df = convert_records(
        explode_page_records(
            create_literal_df(spark, [page.values()], FEED_PAGE_SCHEMA)
        )
    )
    assert collect_sorted_rows(events_df, "user_id", "metadata") == [(number, nested)]


def test_distinguishes_json_strings_from_numbers(spark):
    texts = [
        *make_corrupted_json(),
        '{"s": "1", "s": 2}',
        '{"s": "true"}',
        '{"s": true}',
        '{"s": "[]"}',
    ]
    result_df = (
        create_literal_df(spark, zip(texts), "text string")
        .select("text", unpack_members("text", {"value": "s"}))
        .select(
            "text", if_string("value", "text", "s"), if_number("value", "text", "s")
        )
    )
    for text, string, number in result_df.collect():
        value = parse_json_object(text).get("s")
        assert string == (value if isinstance(value, str) else None)
        assert number == (float(value) if type(value) in (int, Decimal) else None)


def test_explode_json_members_matches_python(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    texts = list(set(make_corrupted_json()))
    result_df = explode_json_members(
        create_literal_df(spark, zip(texts), "text string"), "text", ["text"]
    )
    assert collect_sorted_rows(
        result_df.dropna(subset="member"), "text", "member", "value_type"
    ) == sorted(
        (text, member, type_names.get(type(value), "number"))
        for text in texts
        for member, value in parse_json_object(text).items()
    )


def test_timestamp_parsing(evaluate):
    expected = {
        "2021-07-01T09:00:00.000Z": parse_utc("2021-07-01 09:00"),
        "2021-07-01 09:00:00": parse_utc("2021-07-01 09:00"),
        "2021-07-01T01:00:00+02:00": parse_utc("2021-06-30 23:00"),
        "1969-12-31T23:59:59.9999999": parse_utc("1969-12-31 23:59:59.999999"),
    }
    dates = evaluate(expected, utc_date(parse_instant("text")))
    assert dates == {text: timestamp.date() for text, timestamp in expected.items()}
    malformed = [
        "",
        "now",
        "2021-07-01",
        "2021-07-01T09:00",
        " 2021-07-01T09:00:00",
        None,
    ]
    out_of_range = ["2021-02-29T00:00:00", "2021-07-01T24:00:00", "2021-07-01T09:00:60"]
    expected |= dict.fromkeys(malformed + out_of_range)
    assert evaluate(expected, parse_instant("text")) == expected


def test_feed_partition_values_match_in_spark_and_python(evaluate):
    expected = {"Web events": "web_events", "É/x-\U0001f33b9": "__x__9"}
    assert evaluate(expected, slug(F.col("text"))) == expected
    assert {name: feed_partition_value(name) for name in expected} == expected
