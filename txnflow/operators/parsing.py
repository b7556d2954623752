"""Payload parsing of landed messages: typed transactions, rejected messages, and id extraction.

One ``from_json`` per row feeds both the typed fields and the rejection reason,
so a parsed-and-split bronze batch reads and parses each payload once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import payload as P
from txnflow.schemas import BRONZE, PARSED

RAW = "_payload"
REASON = "reason"

ON_ERROR = ("fail", "quarantine")


def computed_once(df: DataFrame, columns: dict) -> DataFrame:
    """Adds ``columns`` through a one-row generator, so each is computed exactly once per row.

    Catalyst pushes filters below ordinary projections by substituting the
    projected expressions into the filter; for a JSON parse that means parsing
    the payload again for every predicate that reads a parsed field. Generated
    columns are a boundary it does not push through, so a later filter on them
    reads the values computed here.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _parsed(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the payload struct, each payload parsed once."""
    listed = computed_once(bronze, {"_listed": P.listed_payload("data")})
    return computed_once(listed, {RAW: P.raw_payload("data", F.col("_listed"))}).drop("_listed")


def with_payload(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed payload struct and the first rejection reason (null when valid)."""
    parsed = _parsed(bronze)
    return computed_once(parsed, {REASON: P.reject_reason(F.col("data"), F.col(RAW))})


def typed_columns() -> list:
    """The six typed transaction columns, read from the parsed payload of a valid row."""
    raw = F.col(RAW)
    return [
        raw["transaction_id"].alias("transaction_id"),
        raw["user_id"].alias("user_id"),
        P.amount_value(raw["amount"]).alias("amount"),
        raw["merchant"].alias("merchant"),
        P.timestamp_value(raw["timestamp"]).alias("transaction_timestamp"),
        P.flag_value(raw["is_fraud_candidate"]).alias("is_fraud_candidate"),
    ]


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Stop the job at the first row that has a rejection reason.

    The check runs in a generator over exactly the rows given here, so filters
    applied before this call (look-back, id present, id new) always run first
    and a later filter cannot move the check below them.
    """
    renamed = parsed.withColumnRenamed(REASON, "_unchecked")
    message = F.concat(F.lit("invalid payload ("), F.col("_unchecked"), F.lit(") in message "),
                       F.coalesce(F.col("message_id"), F.lit("?")))
    checked = computed_once(renamed, {
        REASON: F.when(F.col("_unchecked").isNotNull(), F.raise_error(message).cast("string")),
    })
    return checked.drop("_unchecked")


def valid_transactions(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed transactions from rows of :func:`with_payload` that have no rejection reason."""
    keep = keep if keep is not None else ["message_id", "publish_time"]
    return parsed.where(F.col(REASON).isNull()).select(*[F.col(c) for c in keep], *typed_columns())


def parse_transactions(bronze: DataFrame, on_error: str = "fail") -> DataFrame:
    """The six payload fields of every usable message, typed, with ``message_id`` and ``publish_time``.

    ``on_error="fail"`` stops the job when any message is unusable;
    ``on_error="quarantine"`` leaves such messages out (:func:`quarantine_bronze` returns them).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    parsed = with_payload(bronze)
    if on_error == "fail":
        parsed = fail_on_invalid(parsed)
    return valid_transactions(parsed).select(PARSED.fieldNames())


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`with_payload` that were rejected: the bronze columns, unchanged, plus ``reason``."""
    return parsed.where(F.col(REASON).isNotNull()).select(*BRONZE.fieldNames(), REASON)


def quarantine_bronze(bronze: DataFrame) -> DataFrame:
    """Every landed message that cannot become a transaction, whole, with the first reason that applies."""
    return quarantine_rows(with_payload(bronze))


def with_payload_id(bronze: DataFrame, name: str = "transaction_id") -> DataFrame:
    """Adds the payload's ``transaction_id`` as sent, null when the payload has none.

    An id is present when the payload is a JSON object whose ``transaction_id`` is
    a string; the empty string counts as present.
    """
    raw, data = F.col(RAW), F.col("data")
    has_id = ~P.is_malformed(data, raw) & ~P.is_missing_id(data, raw)
    parsed = _parsed(bronze)
    return computed_once(parsed, {name: F.when(has_id, raw["transaction_id"])}).drop(RAW)


def drop_missing_id(bronze: DataFrame) -> DataFrame:
    """Messages whose payload carries a transaction id, with that id added as sent."""
    return with_payload_id(bronze).where(F.col("transaction_id").isNotNull())
