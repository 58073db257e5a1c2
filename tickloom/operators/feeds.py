"""Decode raw exchange messages into ticks, for both batch and streaming DataFrames.

Each message gets a validation status in ``verdict``: ``empty``, ``not_object`` (not a single valid
JSON object), ``other_type`` (e.g. an acknowledgement or notice), ``bad_field`` or ``accepted``.
Only accepted messages produce ticks; duplicate and late messages are not dropped. The series and
receive time come from the envelope.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import parsing
from tickloom.functions.parsing import JsonField
from tickloom.functions.statistics import all_not_null
from tickloom.operators.frames import tagged_union, with_columns_once
from tickloom.sources import schemas

ACCEPTED = "accepted"

# JSON key to field name mappings for each message type.
_TICKER_FIELDS = (
    JsonField("u", "u"),
    JsonField("b", "bid_px"),
    JsonField("B", "bid_sz"),
    JsonField("a", "ask_px"),
    JsonField("A", "ask_sz"),
)
_TRADE_FIELDS = (
    JsonField("a", "trade_id"),
    JsonField("E", "ts_event_ms"),
    JsonField("T", "ts_trade_ms"),
    JsonField("p", "price"),
    JsonField("q", "qty"),
    JsonField("m", "is_buyer_maker"),
)
_DEPTH_FIELDS = (
    JsonField("e", "event"),
    JsonField("E", "ts_event_ms"),
    JsonField("U", "pu"),
    JsonField("u", "u"),
    JsonField("b", "bid"),
    JsonField("a", "ask"),
)
_DEPTH_EVENT = "depthUpdate"


def decode_quotes(feed: DataFrame) -> DataFrame:
    """Decode each best-quote message into a quote tick. The update id is optional."""
    return _filter_accepted(_validate_quotes(feed)).select(
        *schemas.column_names(schemas.QUOTE_TICKS)
    )


def decode_trades(feed: DataFrame, with_id: bool = False) -> DataFrame:
    """Decode each aggregate-trade message into a tick. ``with_id`` adds a nullable ``trade_id``."""
    notional = F.col("price") * F.col("qty")
    trades = _filter_accepted(_validate_trades(feed)).withColumn(
        "notional_usdt", notional
    )
    columns = schemas.column_names(schemas.TRADE_TICKS)
    return trades.select(*columns, "trade_id") if with_id else trades.select(*columns)


def decode_depth(feed: DataFrame) -> DataFrame:
    """Decode one row per updated level. Skip malformed levels but keep the rest of the message."""

    def parse_side_levels(side: str) -> Column:
        levels = parsing.parse_json_rows(F.col("message")[side])
        return F.struct(F.lit(side).alias("side"), levels.alias("levels"))

    numeric_columns = {
        name: parsing.finite_number(F.get("level", index))
        for index, name in enumerate(("price", "size"))
    }
    marked = with_columns_once(
        feed, {"value": parsing.mark_quoted_lists(F.col("value"))}
    )
    return (
        _filter_accepted(_validate_depth(marked))
        .select(
            "*", F.inline(F.array(parse_side_levels("bid"), parse_side_levels("ask")))
        )
        .withColumn("level", F.explode("levels"))
        .withColumns(numeric_columns)
        .filter((F.size("level") == 2) & all_not_null(numeric_columns))
        .select(*schemas.column_names(schemas.DEPTH_LEVELS))
    )


def extract_event_times(feed: DataFrame) -> DataFrame:
    """Add ``ts_event_ms`` to each envelope, dropping messages without an event time."""
    parsed = _parse_messages(feed, [JsonField("E", "ts_event_ms")])
    timestamped = parsed.withColumns(
        _read_fields(parsing.epoch_ms, "ts_event_ms")
    ).drop("message")
    return timestamped.filter(F.col("ts_event_ms").isNotNull())


def validate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw ``ticker``, ``trade`` and ``depth`` messages, adding a ``verdict`` to each."""
    validators = {
        "ticker": _validate_quotes,
        "trade": _validate_trades,
        "depth": _validate_depth,
    }
    columns = [*schemas.column_names(schemas.FEED), "verdict"]
    validated = {
        name: validators[name](feed).select(*columns) for name, feed in feeds.items()
    }
    return tagged_union(validated, "feed")


def _validate_quotes(feed: DataFrame) -> DataFrame:
    required = _read_fields(
        parsing.finite_number, "bid_px", "bid_sz", "ask_px", "ask_sz"
    )
    is_expected_type = all_not_null(f"message.{name}" for name in required)
    return _validate_messages(
        feed,
        _TICKER_FIELDS,
        is_expected_type,
        required,
        _read_fields(parsing.integer, "u"),
    )


def _validate_trades(feed: DataFrame) -> DataFrame:
    required = _read_fields(parsing.finite_number, "price", "qty") | _read_fields(
        parsing.flag, "is_buyer_maker"
    )
    required |= _read_fields(parsing.epoch_ms, "ts_event_ms", "ts_trade_ms")
    is_expected_type = all_not_null(f"message.{name}" for name in required)
    payload = F.col("value")
    marked = with_columns_once(
        feed, {"value": parsing.mark_quoted_booleans(payload), "received": payload}
    )
    trades = _validate_messages(
        marked,
        _TRADE_FIELDS,
        is_expected_type,
        required,
        _read_fields(parsing.integer, "trade_id"),
    )
    return trades.withColumn("value", F.col("received"))


def _validate_depth(feed: DataFrame) -> DataFrame:
    raw_event_ms = F.col("message.ts_event_ms")
    event_ms = F.when(raw_event_ms.isNull(), F.col("ts_recv_ms")).otherwise(
        parsing.epoch_ms(raw_event_ms)
    )
    is_expected_type = F.col("message.event") == _DEPTH_EVENT
    update_ids = _read_fields(parsing.integer, "u", "pu")
    return _validate_messages(
        feed, _DEPTH_FIELDS, is_expected_type, {"ts_event_ms": event_ms}, update_ids
    )


def _validate_messages(
    feed: DataFrame,
    fields: Sequence[JsonField],
    is_expected_type: Column,
    required: dict[str, Column],
    optional: dict[str, Column],
) -> DataFrame:
    """Add the parsed ``message``, its extracted fields, and the ``verdict``."""
    verdict = (
        F.when(F.col("value").isNull() | (F.col("value") == ""), "empty")
        .when(F.col("message").isNull(), "not_object")
        .when(
            is_expected_type,
            F.when(all_not_null(required), ACCEPTED).otherwise("bad_field"),
        )
        .otherwise("other_type")
    )
    return with_columns_once(
        _parse_messages(feed, fields), required | optional
    ).withColumn("verdict", verdict)


def _parse_messages(feed: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    candidates = with_columns_once(
        feed, {"message": parsing.parse_json_candidates(F.col("value"), fields)}
    )
    return candidates.withColumn(
        "message", parsing.extract_single_object(F.col("message"), F.col("value"))
    )


def _read_fields(parser: Callable[[Column], Column], *names: str) -> dict[str, Column]:
    return {name: parser(F.col(f"message.{name}")) for name in names}


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("verdict") == ACCEPTED).withColumn(
        "symbol", F.upper("symbol")
    )
