"""Column functions that read the JSON payload of a landed message.

The payload is parsed once with ``from_json`` into an all-text struct, so a
number that arrives quoted (``"12.50"``) is still seen, and every field is then
validated and typed by its own rule:

* ``transaction_id``, ``user_id``, ``merchant``: the text exactly as sent.
* ``amount``: a JSON number or a string holding a finite decimal number
  (sign, fraction and exponent allowed; no thousands separators, NaN or Infinity).
* ``timestamp``: ``YYYY-MM-DDTHH:MM:SS``, an optional fraction, then ``Z``; it must
  be a real calendar instant and is read as UTC.
* ``is_fraud_candidate``: a JSON boolean, or the string true/false in any case.

A field that is absent, null, an object or an array is missing. The text
form cannot tell an object from a string that merely looks like one, so the
rare value that starts with a bracket is checked against the payload parsed
as a variant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.columns import as_column
from txnflow.schemas import PAYLOAD_FIELDS

RAW_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Quarantine reasons, in the order they are checked: the first that applies wins.
REASONS = ("malformed_json", "missing_id", "missing_field", "bad_amount", "bad_timestamp", "bad_flag")

# A finite decimal number written as text: sign, digits, optional fraction, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The ISO 8601 shape accepted for event times: date, T, clock, optional fraction, Z.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

# The same, but with a space for the T, and an offset or nothing (UTC) for the Z.
LENIENT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# How JSON writes numbers and booleans.
BARE_VALUE = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false)\z"

# How the parser hands on numbers that JSON has no form for, sent without quotes.
NOT_NUMBERS = ('"NaN"', '"Infinity"', '"-Infinity"')


def listed_payload(data: Column | str) -> Column:
    """The payload parsed as the first element of an array that ends in a mark; see :func:`raw_payload`.

    The parser stops at the end of the first value. Here, anything that follows a payload makes
    the array invalid, longer, or lose its mark; the mark is the payload's own hash, which no payload can contain.
    """
    data = as_column(data)
    text = F.concat(F.lit("["), data, F.lit(',{"user_id":"'), F.xxhash64(data), F.lit('"}]'))
    return F.from_json(text, T.ArrayType(RAW_PAYLOAD), JSON_OPTIONS)


def raw_payload(data: Column | str, listed: Column) -> Column:
    """The payload as a struct of text fields; null unless it is one JSON object and nothing more."""
    marked = F.get(listed, 1)["user_id"] == F.xxhash64(as_column(data)).cast("string")
    return F.when((F.size(listed) == 2) & marked, F.get(listed, 0))


def is_malformed(data: Column | str, raw: Column) -> Column:
    """The payload is null, is not JSON, or is JSON but not an object."""
    return as_column(data).isNull() | raw.isNull()


def _is_container(data: Column, raw: Column, field: str) -> Column:
    """The field holds a JSON object or array rather than a scalar."""
    text = raw[field]
    looks = text.startswith("{") | text.startswith("[")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(data), f"$.{field}", "variant"))
    # A payload the variant parser rejects (duplicate keys, NaN) keeps the text-based answer.
    return F.when(looks, F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(True))).otherwise(F.lit(False))


def is_missing(data: Column | str, raw: Column, field: str) -> Column:
    """The field is absent, null, an object or an array."""
    return raw[field].isNull() | _is_container(as_column(data), raw, field)


def is_missing_id(data: Column | str, raw: Column) -> Column:
    """The transaction id is missing, or a number or boolean rather than a string."""
    text, data = raw["transaction_id"], as_column(data)
    # Only an id that reads like one of these is looked at again: quoted, it does not parse as such a type.
    typed = [F.from_json(data, f"transaction_id {kind}", JSON_OPTIONS)["transaction_id"].isNotNull() for kind in ("double", "boolean")]
    bare = F.when(text.rlike(BARE_VALUE), typed[0] | typed[1]) \
        .when(text.isin(*NOT_NUMBERS), data.rlike(r'"transaction_id"\s*:\s*[-+]?[NI]')).otherwise(F.lit(False))
    return is_missing(data, raw, "transaction_id") | bare


def amount_value(text: Column) -> Column:
    """The amount as a double, or null when the text is not a finite decimal number."""
    value = F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def timestamp_value(text: Column) -> Column:
    """The event time as a timestamp, or null when the text is not a real UTC instant in the wire shape."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def lenient_timestamp_value(text: Column) -> Column:
    """As :func:`timestamp_value`, for the wider wire shape; a time without an offset is UTC."""
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(LENIENT_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def flag_value(text: Column) -> Column:
    """The fraud flag as a boolean, or null when it is not true/false."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def reject_reason(data: Column | str, raw: Column, timestamp: Callable[[Column], Column] = timestamp_value) -> Column:
    """The first quarantine reason that applies to a payload, or null when it is a valid transaction.

    ``timestamp`` is the rule that reads event times.
    """
    d = as_column(data)
    others = [f for f in PAYLOAD_FIELDS if f != "transaction_id"]
    missing_other = None
    for f in others:
        m = is_missing(d, raw, f)
        missing_other = m if missing_other is None else (missing_other | m)
    return (
        F.when(is_malformed(d, raw), F.lit("malformed_json"))
        .when(is_missing_id(d, raw), F.lit("missing_id"))
        .when(missing_other, F.lit("missing_field"))
        .when(amount_value(raw["amount"]).isNull(), F.lit("bad_amount"))
        .when(timestamp(raw["timestamp"]).isNull(), F.lit("bad_timestamp"))
        .when(flag_value(raw["is_fraud_candidate"]).isNull(), F.lit("bad_flag"))
    )
