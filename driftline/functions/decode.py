"""Decoding and validation of JSON topic messages, entirely as Spark column expressions.

A message is valid when its value is UTF-8 text of one JSON object whose
``user_id`` is a string or an integer, whose ``timestamp`` is ISO-8601 text
(``YYYY-MM-DDTHH:MM:SS``, an optional 1-6 digit fraction, then ``Z`` or ``+HH:MM``)
naming a real instant, and whose ``amount`` is a finite JSON number. The first
failing check gives the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from driftline.schemas import EVENT_PAYLOAD

#: Rejection reasons, in the order the checks are applied.
REASONS = ["not_json", "no_user", "bad_timestamp", "bad_amount"]

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"


def value_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_payloads(text: Column) -> Column:
    """Parse text as the elements of an array of payloads (see ``schemas.EVENT_PAYLOAD``).

    Spark ignores what follows a complete JSON value. Inside an array nothing may follow
    an object but a comma, so text of one object gives one element and text with
    anything after it NULL or several.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(EVENT_PAYLOAD), _JSON_OPTIONS)


def _closes_array(text: Column) -> Column:
    """Whether text ends the array around it early, as ``{...}] {}`` does. Such text is no object member either."""
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant, _corrupt_record string", _JSON_OPTIONS)
    return F.when(text.rlike(r"\}\s*\]"), member["_corrupt_record"].isNotNull()).otherwise(F.lit(False))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def decoded_columns(raw: Column, payloads: Column) -> dict[str, Column]:
    """Typed event fields and the rejection reason (NULL when valid) of one message.

    ``raw`` is the message value as bytes, ``payloads`` what ``parse_payloads`` gives.
    """
    payload = F.get(payloads, F.lit(0))
    text = value_text(raw)
    user_type = _json_type(payload["user_id"])
    ts_type = _json_type(payload["timestamp"])
    amount_type = _json_type(payload["amount"])
    ts_text = F.try_variant_get(payload["timestamp"], "$", "string")
    event_time = F.try_to_timestamp(ts_text, F.lit(TIMESTAMP_FORMAT))
    amount = F.try_variant_get(payload["amount"], "$", "double")

    not_json = (
        raw.isNull()
        | (F.trim(text) == "")
        | payload.isNull()
        | (F.size(payloads) != 1)
        | _closes_array(text)
        | ~F.is_valid_utf8(raw.cast("string"))
        | ~text.rlike(r"\}[ \t\r\n]*$")
    )
    # A number such as 7.0 reads as an integral decimal; only its written token tells
    # it apart from the integer 7, so the token is looked at for those rows alone.
    integral = user_type.rlike(_INTEGER_TYPES) & F.when(
        user_type.startswith("DECIMAL"),
        ~F.coalesce(F.get_json_object(text, "$.user_id"), F.lit("")).rlike("[.eE]"),
    ).otherwise(F.lit(True))
    no_user = user_type.isNull() | ~((user_type == "STRING") | integral)
    bad_timestamp = (
        ts_type.isNull()
        | (ts_type != "STRING")
        | ~F.coalesce(ts_text.rlike(TIMESTAMP_PATTERN), F.lit(False))
        | event_time.isNull()
    )
    bad_amount = (
        amount_type.isNull()
        | ~amount_type.rlike(_NUMBER_TYPES)
        | amount.isNull()
        | F.isnan(amount)
        | (F.abs(amount) == F.lit(float("inf")))
    )
    reason = (
        F.when(not_json, F.lit("not_json"))
        .when(no_user, F.lit("no_user"))
        .when(bad_timestamp, F.lit("bad_timestamp"))
        .when(bad_amount, F.lit("bad_amount"))
    )
    injected = F.when(
        _json_type(payload["injected_anomaly"]) == "BOOLEAN",
        F.try_variant_get(payload["injected_anomaly"], "$", "boolean"),
    )
    return {
        "user_id": F.try_variant_get(payload["user_id"], "$", "string"),
        "event_time": event_time,
        "amount": amount,
        "location": payload["location"],
        "device_id": payload["device_id"],
        "injected_anomaly": injected,
        "reason": reason,
        "raw_value": F.when(raw.isNotNull(), text),
    }
