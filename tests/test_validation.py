"""Tests for payload flattening and validation. All malformed payloads are synthetic."""

import json
import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.awkward import MEMBERS, build_payload
from tests.support import (
    HOUR,
    START,
    TICK,
    create_df,
    price,
    collect_sorted_rows,
    build_snapshot,
)
from tickmart import schemas
from tickmart.layers import bronze, entries
from tickmart.sources.tables import Table


def create_bronze_df(spark, *payloads):
    snapshots = [
        build_snapshot(snapshot_id, payload)
        for snapshot_id, payload in enumerate(payloads)
    ]
    return bronze.to_bronze_rows(create_df(spark, schemas.PRICE_SNAPSHOTS, snapshots))


def get_validation_results(spark, payload):
    """Map each coin to its rejection reason, or to its rounded price if valid."""
    results = collect_sorted_rows(
        entries.validate_entries(create_bronze_df(spark, payload)),
        "coin",
        "price_usd",
        "reason",
    )
    return {coin: reason or value for coin, value, reason in results}


def test_validates_each_member_independently(spark):
    assert get_validation_results(spark, build_payload(MEMBERS)) == {
        "long": price("64000.12345679"),
        "exponent": price("0.000012"),
        "whole": 1,
        "half": TICK,
        "largest": price("999999999999.9"),
        " ": 1,
        "": "empty_coin",
        "huge": "out_of_range",
        **dict.fromkeys(["missing", "upper", "null"], "null_price"),
        **dict.fromkeys(["zero", "negative", "tiny"], "non_positive"),
        **dict.fromkeys(["text", "truth", "nested", "list"], "not_a_number"),
        **dict.fromkeys(["scalar", "array", "nothing"], "not_an_object"),
    }


def test_rounds_prices_from_full_precision(spark):
    expected = {
        "999999999999.999999994": price("999999999999.99999999"),
        "999999999999.999999995": "out_of_range",
        "0.00000000499999999999999999999": "non_positive",
        "123456789012.123456785": price("123456789012.12345679"),
        "1" + "0" * 50: "out_of_range",
        "1e999": "out_of_range",
        "-0.0": "non_positive",
        "15E-9": 2 * TICK,
        "9.8765432112345678e8": price("987654321.12345678"),
        "9.9999999999999999999e11": price("999999999999.99999999"),
        "4.99999999999999999e-9": "non_positive",
        "0." + "0" * 60 + "123456785e61": price("1.23456785"),
        "1e-999999999999": "non_positive",
        "0e999": "non_positive",
    }
    payload = build_payload({number: f'{{"usd": {number}}}' for number in expected})
    assert get_validation_results(spark, payload) == expected


def test_duplicate_keys_keep_last_value(spark):
    payload = (
        '{"a": {"usd": 1}, "\\u0061": {"usd": 2, "usd": 3}, "b": {"usd": 1}, "b": 0}'
    )
    flattened_df = entries.flatten(create_bronze_df(spark, payload))
    assert collect_sorted_rows(flattened_df, "coin", "price") == [("a", 3), ("b", None)]


def test_pathological_member_does_not_affect_other_members(spark):
    deep_array = "[" * 3_000 + '{"x": "]"}' + "]" * 3_000
    edge_cases = {
        '"deep": ' + deep_array: ("deep", None, deep_array),
        f'"noted" : {{"x":{deep_array}, "usd":2}} ': (
            "noted",
            2,
            f'{{"x":{deep_array}, "usd":2}}',
        ),
        '"digits": ' + "7" * 1_001: ("digits", None, "7" * 1_001),
        f'"{"n" * 50_001}": 1': ("n" * 50_001, None, "1"),
        '"' + "\\n" * 50_000 + '": 1': ("\n" * 50_000, None, "1"),
        '"\\ud800": 1': ("\\ud800", None, "1"),
    }
    payloads = ["{" + member + ', "?": {"usd": 1}}' for member in edge_cases]
    malformed_payloads = [
        payload.replace("]]", "],]", 1) for payload in payloads[:2]
    ] + [payloads[0] * 2, payloads[0] + "}"]
    validated_df = entries.validate_entries(
        create_bronze_df(spark, *payloads, *malformed_payloads)
    )
    assert collect_sorted_rows(
        validated_df, "snapshot_id", "coin", "price_usd", "raw_value"
    ) == sorted(
        (snapshot_id, *entry)
        for snapshot_id, edge_case in enumerate(edge_cases.values())
        for entry in (edge_case, ("?", 1, '{"usd": 1}'))
    )


def test_payload_is_readable_iff_strict_parser_accepts_it(spark):
    def parse_keys(payload):
        try:
            return sorted(json.loads(payload).keys())
        except (ValueError, AttributeError):
            return None

    rng, payloads = random.Random(15), []
    for nested_value in ['"\\u00e9\\""', '[[{"k": [-0.5e+3, {}]}, null]]'] * 1_500:
        payload = f'{{"a": {{"usd": 10, "x": [true, {nested_value}]}},\n "b":[] }}'
        pos = rng.randrange(len(payload))
        payloads.append(
            payload[:pos]
            + rng.choice([*'{}[]",:\\0e.- \t\0', ""])
            + payload[pos + pos % 2 :]
        )
    actual = {}
    for row in (
        entries.explode_members(create_bronze_df(spark, *payloads))
        .orderBy("coin")
        .collect()
    ):
        coins = actual.setdefault(row.snapshot_id, [] if row.readable else None)
        if row.coin is not None:
            coins.append(row.coin)
    assert actual == dict(enumerate(map(parse_keys, payloads)))


def generate_json_object(rng, keys, value_factory):
    """Generate a random JSON object string whose keys may be duplicated or escaped."""
    sampled_keys = rng.choices(keys, k=rng.choice([0, 1, 2, 3, 50]))
    members = [
        f"{json.dumps(key, ensure_ascii=rng.random() < 0.5)}: {value_factory()}"
        for key in sampled_keys
    ]
    return "{" + ",".join(members) + "}"


def test_random_payload_prices_match_reference_parser(spark):
    rng = random.Random(14)
    keys = ["", " ", "a", "A", "a\0", "é", "\uffff", "\U0001fa99", *map(str, range(60))]
    fields = ["usd"] * 40 + ["USD", *keys]
    values = [
        "1",
        "-0",
        "5e-9",
        "1e-400",
        "1E12",
        "0.123456785",
        "null",
        "true",
        '"1"',
        "[]",
        "{}",
    ]

    def generate_value():
        return rng.choice([*values, repr(rng.lognormvariate(0, 12))])

    def generate_member():
        return (
            generate_json_object(rng, fields, generate_value)
            if rng.random() < 0.9
            else generate_value()
        )

    payloads = [generate_json_object(rng, keys, generate_member) for _ in range(300)]
    expected = [
        (snapshot_id, coin, quote["usd"].quantize(TICK, ROUND_HALF_UP))
        for snapshot_id, payload in enumerate(payloads)
        for coin, quote in json.loads(
            payload, parse_float=Decimal, parse_int=Decimal
        ).items()
        if coin and isinstance(quote, dict) and isinstance(quote.get("usd"), Decimal)
        if TICK / 2 <= quote["usd"] < 10**12 - TICK / 2
    ]
    valid_df = entries.validate_entries(create_bronze_df(spark, *payloads)).where(
        "reason IS NULL"
    )
    assert collect_sorted_rows(valid_df, "snapshot_id", "coin", "price_usd") == sorted(
        expected
    )


def test_snapshot_timestamp_falls_back_to_loaded_at(spark, at_scale):
    # This time falls in a DST gap in the session time zone, which must not affect the result.
    loaded_at = datetime(2024, 9, 29, 3, 0, 0, 1)
    timestamps = [(START + HOUR, START), (None, START), (None, None)]
    snapshots_df = create_df(
        spark,
        schemas.PRICE_SNAPSHOTS,
        [(i, "{}", *pair, loaded_at) for i, pair in enumerate(timestamps)],
    )
    expected_fallback = (loaded_at.replace(tzinfo=UTC), "loaded_at")
    assert collect_sorted_rows(
        bronze.to_bronze_rows(snapshots_df), "snapshot_id", "snapshot_ts", "time_source"
    ) == [
        (0, START + HOUR, "logical_date"),
        (1, START, "interval_start"),
        (2, *expected_fallback),
    ]
    wall_clock_df = bronze.to_bronze_rows(snapshots_df, wall_clock=True)
    assert (
        collect_sorted_rows(wall_clock_df, "snapshot_ts", "time_source")
        == [expected_fallback] * 3
    )
