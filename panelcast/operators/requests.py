"""Parsing and validation of scoring requests: JSON objects with the eleven model inputs."""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CATEGORY_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES
from panelcast.functions.expressions import to_column_map
from panelcast.shipping import ship_package

REQUEST_ID = "request_id"
REQUEST_SCHEMA = "request_id bigint, sent_at timestamp_ntz, body string"

# Variants preserve each value's JSON type, which a typed schema would silently coerce.
_BODY_ARRAY_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: variant' for name in MODEL_INPUTS)}>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser limit on nesting depth and number length. The field name limit is much higher.
_PARSER_LIMIT = 1000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by id and add the typed inputs, ``bad_fields`` and ``is_valid``.

    A field is invalid if it is missing, null or of the wrong JSON type. All fields are invalid
    unless the body is exactly one well-formed object. Malformed bodies never fail the job.
    """
    inputs = {name: _json_number(f"_object.{name}") for name in NUMERIC_FEATURES}
    inputs |= {name: _json_string(f"_object.{name}") for name in CATEGORY_FEATURES}
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in sorted(MODEL_INPUTS)
    )
    return (
        _with_json_object(
            requests.dropDuplicates([REQUEST_ID]), _parsable_body(requests)
        )
        .withColumns(to_column_map(**inputs))
        .select(*requests.columns, *MODEL_INPUTS)
        .withColumn("bad_fields", F.expr(f"array_compact(array({null_checks}))"))
        .withColumn("is_valid", F.size("bad_fields") == 0)
    )


def _parsable_body(requests: DataFrame) -> Column:
    """Return the body, stripped of extra fields if they may exceed Spark's JSON parser limits.

    Only long bodies can exceed them. Those fall back to a Python UDF only if one fails to parse.
    """
    body = F.col("body")
    is_long = (F.length(body) > _PARSER_LIMIT) & body.rlike(r"\}\s*\z")
    if (
        _with_json_object(requests.filter(is_long), body)
        .filter("_object IS NULL")
        .isEmpty()
    ):
        return body
    ship_package(requests.sparkSession)
    return F.coalesce(
        F.arrow_udf(_extract_model_inputs, "string")(F.when(is_long, body)), body
    )


def _extract_model_inputs(bodies: pa.Array) -> pa.Array:
    """Reduce each body to its scalar model inputs, or null if it is not one well-formed object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def prune_body(body: str) -> str | None:
        try:
            fields = json.loads(body, parse_int=float, parse_constant=reject_constant)
            inputs = {name: fields.get(name) for name in MODEL_INPUTS}
        except (ValueError, RecursionError, AttributeError):
            return None
        return json.dumps(
            {name: value for name, value in inputs.items() if _is_scalar(value)}
        )

    return pa.array(
        [body and prune_body(body) for body in bodies.to_pylist()], pa.string()
    )


def _is_scalar(value: object) -> bool:
    return isinstance(value, str) or isinstance(value, float) and math.isfinite(value)


def _with_json_object(requests: DataFrame, body: Column) -> DataFrame:
    """Add the parsed body as ``_object``, or null if the body is not exactly one JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array and followed by a sentinel object containing its checksum. The parser only
    reaches the sentinel if there is no trailing content, and a body cannot contain its own hash.
    """
    checksum = F.xxhash64(body)
    checksum_field = MODEL_INPUTS[0]
    wrapped = F.concat(
        F.lit("["),
        body,
        F.lit(f',{{"{checksum_field}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    items = F.col("_items")
    checksum_matches = F.get(items, 1)[checksum_field].try_cast("bigint") == checksum
    # Wrapping from_json in a generator stops Spark from reparsing the body for each field access.
    parsed = F.explode(
        F.array(F.from_json(wrapped, _BODY_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    return requests.withColumn("_items", parsed).withColumn(
        "_object", F.when(checksum_matches, F.get(items, 0))
    )


def _json_number(variant: str) -> str:
    # Only finite numbers cast from JSON text to double. Strings keep their quotes, and numbers
    # that overflow a double are also serialized in quotes.
    return f"try_cast(to_json({variant}) AS double)"


def _json_string(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"
