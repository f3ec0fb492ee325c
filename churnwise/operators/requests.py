"""Parsing and validation of the scoring service's request log.

A ``/predict`` request carries the customer id as a query parameter and one
JSON object of the seven model inputs as its body; a ``/predict/batch``
request carries a JSON array of ``{"customer_id": ..., "features": {...}}``
items.  Both are turned into one row per scoring item, all in the JVM:

* a body is parsed to an array of its elements' texts.  ``from_json`` ignores what follows
  the first value, so the body is read twice in one text, once where only a list may go on
  and once where only an object may: no text but a whole JSON value passes both.  It accepts the
  non-standard ``NaN`` and ``Infinity`` tokens and yields NULL for text that is not valid JSON.
* each element is parsed to its id, as a ``VARIANT`` that tells text from a number or null, and
  the texts of its seven inputs.  Other keys are passed over, repeated ones too; of a repeated
  input the last counts.

Nothing here is a Python UDF, so parsing stays inside whole-stage code
generation and scales with the number of partitions of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS
from churnwise.functions.text import strip

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
UNKNOWN_CUSTOMER = "unknown"

_BODY = "items ARRAY<STRING>, end INT"
_ITEM = f"customer_id VARIANT, features STRUCT<{', '.join(f'{n} STRING' for n in MODEL_INPUTS)}>"
_STRICT = {"allowSingleQuotes": "false"}
# Decimal numbers as text, and the words for what is not finite.
_DECIMAL_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))$"


def request_items(requests: DataFrame) -> DataFrame:
    """One row per request item, or one row at position -1 for an unusable body.

    Output: ``request_id, endpoint, position, body_valid, customer_id``,
    ``id_valid`` (False when the id is NULL, or null or not text in a batch
    item), ``features`` (the texts of the item's inputs, NULL when it has no
    features object).  A batch of zero items gives no row.  A list element that is no
    object is an item without id and features; text that holds an object counts as that object.

    Each parse is its own projection and later steps refer to its column, so
    a body or item is parsed once however many rules look at it.
    """
    body = F.col("body")
    single = F.col("endpoint") == F.lit(SINGLE_ENDPOINT)
    batch = F.col("endpoint") == F.lit(BATCH_ENDPOINT)
    around = lambda *parts: F.concat(*[body if part is None else F.lit(part) for part in parts])
    text = F.when(
        single & F.regexp_like(body, F.lit(r"^\s*\{")), around('{"items":[', None, '],"again":{"item":', None, '},"end":1}')
    ).when(batch & F.regexp_like(body, F.lit(r"^\s*\[")), around('{"items":', None, ',"again":[', None, '],"end":1}'))
    parsed = requests.select(
        "request_id", "endpoint", F.col("customer_id").alias("query_id"), F.from_json(text, _BODY, _STRICT).alias("parsed")
    )
    usable = (F.col("parsed.end") == 1) & F.col("parsed.items").isNotNull()
    listed = parsed.select(
        "request_id",
        "endpoint",
        "query_id",
        F.coalesce(usable, F.lit(False)).alias("body_valid"),
        F.posexplode(F.when(usable, F.col("parsed.items")).otherwise(F.array(F.lit(None).cast("string")))).alias("place", "element"),
    )
    item = F.when(single, F.concat(F.lit('{"features":'), "element", F.lit("}"))).otherwise(F.col("element"))
    typed = listed.withColumn("item", F.from_json(item, _ITEM, _STRICT))
    id_type = F.schema_of_variant("item.customer_id")
    absent = F.get_json_object("element", "$.customer_id").isNull()
    batch_id = F.when(id_type == "STRING", F.variant_get("item.customer_id", "$", "string")).when(
        id_type.isNull() & absent & F.col("body_valid"), F.lit(UNKNOWN_CUSTOMER)
    )
    located = typed.select(
        "request_id",
        "endpoint",
        F.when(F.col("body_valid"), F.col("place")).otherwise(-1).alias("position"),
        "body_valid",
        F.when(single, F.col("query_id")).otherwise(batch_id).alias("customer_id"),
        F.col("item.features").alias("features"),
    )
    return located.withColumn("id_valid", F.col("customer_id").isNotNull())


def _is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _in_range(name: str, x: Column) -> Column:
    if name == "feature_breadth":
        return (x >= 0) & (x <= 1)
    if name == "plan_encoded":
        return (x == F.floor(x)) & (x >= 0) & (x <= 2)
    if name == "days_to_renewal":
        return F.lit(True)
    return x >= 0


def checked_items(requests: DataFrame) -> DataFrame:
    """Items with the seven inputs as doubles and their error codes.

    An input is a JSON number as is, decimal text (trimmed) as its number,
    NaN and Infinity as such, and NULL otherwise.
    """
    number = lambda n: F.regexp_substr(strip(F.col(f"features.{n}")), F.lit(_DECIMAL_TEXT)).try_cast("double")
    converted = request_items(requests).select("*", *[number(n).alias(n) for n in MODEL_INPUTS])
    body_ok = F.col("body_valid")
    has_features = body_ok & F.col("features").isNotNull()
    codes = [
        F.when(~body_ok, F.lit("body:invalid")),
        F.when(body_ok & ~F.col("id_valid"), F.lit("customer_id:invalid")),
        F.when(body_ok & F.col("features").isNull(), F.lit("features:missing")),
    ]
    for n in MODEL_INPUTS:
        x = F.col(n)
        codes.append(
            F.when(~has_features, F.lit(None))
            .when(F.col(f"features.{n}").isNull(), F.lit(f"{n}:missing"))
            .when(x.isNull(), F.lit(f"{n}:not_number"))
            .when(~_is_finite(x), F.lit(f"{n}:not_finite"))
            .when(~_in_range(n, x), F.lit(f"{n}:out_of_range"))
        )
    return converted.select(
        "request_id",
        "endpoint",
        "position",
        "body_valid",
        "customer_id",
        *MODEL_INPUTS,
        F.array_compact(F.array(*codes)).alias("errors"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per item of a usable body: ids and the seven inputs as doubles."""
    return checked_items(requests).where(F.col("body_valid")).select(
        "request_id", "endpoint", "position", "customer_id", *MODEL_INPUTS
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every item (or unusable body) with ``valid`` and its ``errors``."""
    return checked_items(requests).select(
        "request_id", "endpoint", "position", "customer_id", (F.size("errors") == 0).alias("valid"), "errors"
    )


def validated_items(requests: DataFrame) -> DataFrame:
    """Items with ``valid``, ``errors`` and the seven inputs, for scoring."""
    return checked_items(requests).select(
        "request_id",
        "endpoint",
        "position",
        "customer_id",
        (F.size("errors") == 0).alias("valid"),
        "errors",
        *MODEL_INPUTS,
    )


def batch_first_errors(validated: DataFrame) -> DataFrame:
    """Per rejected batch request: its invalid item with the smallest position.

    ``min_by`` ordered by the position of invalid items only (NULL for valid
    ones, which ``min_by`` skips) is an aggregate, so a batch of many items
    is reduced on the map side before the shuffle; requests without an
    invalid item come out NULL and are dropped after the aggregate.  No
    filter on the derived ``valid`` column sits below the aggregate, where
    the optimizer would rewrite it in terms of the raw parsing expressions.
    """
    batches = validated.where(F.col("endpoint") == F.lit(BATCH_ENDPOINT))
    invalid_position = F.when(~F.col("valid"), F.col("position"))
    first = F.min_by(F.struct("position", "customer_id", "errors"), invalid_position).alias("f")
    return (
        batches.groupBy("request_id")
        .agg(first)
        .where(F.col("f").isNotNull())
        .select("request_id", F.col("f.position").alias("position"), "f.customer_id", "f.errors")
    )


def validation_error_counts(validated: DataFrame) -> DataFrame:
    """Items and distinct requests per endpoint and error code (valid items explode to nothing)."""
    codes = validated.select("endpoint", "request_id", F.explode(F.array_distinct("errors")).alias("code"))
    return codes.groupBy("endpoint", "code").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("request_id").alias("requests")
    )


def accepted_items(validated: DataFrame) -> DataFrame:
    """Items of requests whose every item is valid: all or nothing per request.

    The decision is a minimum over a window partitioned by request, bounded by
    the size of one request; the filter on it stays above the window.
    """
    whole_request = Window.partitionBy("request_id")
    all_valid = F.min(F.col("valid").cast("int")).over(whole_request)
    return validated.withColumn("_request_valid", all_valid).where(F.col("_request_valid") == 1).drop("_request_valid")


def valid_batch_items(validated: DataFrame) -> DataFrame:
    """Items of batch requests whose every item is valid, in order and with repeats."""
    return accepted_items(validated.where(F.col("endpoint") == F.lit(BATCH_ENDPOINT)))


def valid_single_items(validated: DataFrame) -> DataFrame:
    """Valid ``/predict`` requests."""
    return accepted_items(validated.where(F.col("endpoint") == F.lit(SINGLE_ENDPOINT)))
