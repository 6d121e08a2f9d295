"""Flatten payloads into entries, and validate entries and staged rows.

Prices are rounded before validation, and every rejected row gets a reason. An invalid row
therefore never fails a load or causes other rows to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions import payloads
from tickmart.functions.prices import PRICE_LIMIT, not_finite, to_price

# JSON field that holds the price in each snapshot member.
PRICE_FIELD = "usd"


def explode_members(bronze: DataFrame) -> DataFrame:
    """Return one row per top-level payload member, with ``place``, ``coin`` and ``member``.

    ``raw_value`` is the member's verbatim value, and ``member`` is that value with deeply nested
    parts pruned. A payload without members yields one row, whose ``raw_value`` is the payload.
    ``readable`` distinguishes an empty object from a payload that is not a JSON object.
    """
    payload = F.col("raw_json")
    is_shallow = F.col("_is_shallow")
    exploded = F.posexplode_outer(payloads.members(F.col("_object"))).alias(
        "place", "_member"
    )
    return (
        _with_columns_evaluated_once(
            bronze, _is_shallow=payloads.is_shallow_object("raw_json")
        )
        .withColumn("_deep", payloads.prune_deep_json(F.when(~is_shallow, payload)))
        .withColumn(
            "_object", F.when(is_shallow, payload).otherwise(F.col("_deep.shallow"))
        )
        .select("*", exploded)
        .selectExpr(
            *bronze.columns,
            "_object IS NOT NULL AS readable",
            "place",
            "_member.name AS coin",
            "_member.value AS member",
            "coalesce(_deep.values[_member.place], _member.value, raw_json) AS raw_value",
        )
    )


def validate_members(bronze: DataFrame) -> DataFrame:
    """Explode members and add ``price``, rounded ``price_usd`` and a ``reason`` if rejected."""
    quotes = _with_columns_evaluated_once(
        explode_members(bronze), _quote=payloads.extract_field("member", PRICE_FIELD)
    )
    quotes = quotes.withColumn("_quote_type", payloads.json_type("_quote"))
    numeric_price = F.expr("if(_quote_type = 'number', double(_quote), NULL)")
    parsed = _with_columns_evaluated_once(quotes, price=numeric_price)
    # Round from the original text, unless an extreme exponent would make that prohibitively slow.
    magnitude = F.abs("price")
    price_text = F.when(magnitude < 1e-9, "0").when(
        magnitude <= PRICE_LIMIT, F.col("_quote")
    )
    rounded = _with_columns_evaluated_once(parsed, price_usd=to_price(price_text))
    range_error = F.expr("""CASE WHEN price <= 0 OR price_usd = 0 THEN 'non_positive'
                WHEN price_usd IS NULL THEN 'out_of_range' END""")
    reason = (
        F.when(F.isnull("coin"), F.when(~F.col("readable"), "bad_payload"))
        .when(F.col("coin") == "", "empty_coin")
        .when(F.col("_quote_type") == "number", range_error)
        .when(payloads.json_type("member") != "object", "not_an_object")
        .when(F.expr("_quote_type IS NULL OR _quote_type = 'null'"), "null_price")
        .otherwise("not_a_number")
    )
    return rounded.withColumn("reason", reason).drop("_quote", "_quote_type")


def validate_entries(bronze: DataFrame) -> DataFrame:
    """Validate the entries of all payloads and add the snapshot timestamp as ``price_time``."""
    entries = validate_members(bronze).where("coin IS NOT NULL")
    return entries.withColumn("price_time", F.col("snapshot_ts"))


def flatten(bronze: DataFrame) -> DataFrame:
    """Return one row per entry, valid or not. ``price`` is null unless it is a JSON number."""
    return validate_entries(bronze).select(
        "snapshot_id", "coin", "price", "snapshot_ts"
    )


def validate_staged(staged: DataFrame) -> DataFrame:
    """Add ``price_time``, the rounded ``price_usd`` and a ``reason`` if the row is rejected."""
    price = F.col("price")
    rounded_price = F.col("price_usd")
    reason = (
        F.when(F.expr("coin IS NULL OR coin = ''"), "empty_coin")
        .when(F.isnull(price), "null_price")
        .when(not_finite(price), "not_finite")
        .when(price <= 0, "non_positive")
        .when(rounded_price == 0, "rounds_to_zero")
        .when(F.isnull(rounded_price), "out_of_range")
    )
    df = staged.withColumn("price_time", F.coalesce("extracted_at", "received_at"))
    return _with_columns_evaluated_once(df, price_usd=to_price(price)).withColumn(
        "reason", reason
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that each is evaluated once.

    With a plain projection, Spark would inline their expressions into every downstream filter.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
