"""Tests for decoding raw feed messages. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

from tests.builders import frame
from tests.support import values
from tickloom.jobs.maintenance import audit_feeds
from tickloom.operators import feeds
from tickloom.sources import schemas

QUOTE_JSON_FIELDS = '"b":"99","B":"3","a":"101","A":"1"'
TRADE_JSON_FIELDS = '"E":1003,"T":1000,"p":"10","q":"0.5"'

TICKER_MESSAGES_BY_VERDICT = {
    "accepted": [
        f"{{{QUOTE_JSON_FIELDS}}}",
        ' {\n "A": 1e0, "a": 101.0, "B": "3E0", "b": 99 }\n',
        f'{{"b":"junk",{QUOTE_JSON_FIELDS}}}',
        f'{{"x":{{"b":"0","n":1,"n":2}},"items":[],{QUOTE_JSON_FIELDS}}}',
    ],
    "empty": [None, ""],
    "not_object": [
        " ",
        "null",
        "42",
        '"pong"',
        "ping",
        f"[{{{QUOTE_JSON_FIELDS}}}]",
        f"{{{QUOTE_JSON_FIELDS}",
        f"{{{QUOTE_JSON_FIELDS},}}",
        f"{{{QUOTE_JSON_FIELDS}}}junk",
        f"{{{QUOTE_JSON_FIELDS}}}{{{QUOTE_JSON_FIELDS}}}",
        f"{{{QUOTE_JSON_FIELDS}}},{{{QUOTE_JSON_FIELDS}}}",
        f"{{{QUOTE_JSON_FIELDS}}}]}}",
        f'{{{QUOTE_JSON_FIELDS}}}],"x":[1',
        f'{{{QUOTE_JSON_FIELDS}}}],"closed":true}}junk',
        f'{{{QUOTE_JSON_FIELDS}}}],"items":[{{}},{{{QUOTE_JSON_FIELDS}}}',
        f'{{}}],"items":[{{"seal":"a"}},{{{QUOTE_JSON_FIELDS}}},{{"seal":"a"}}],"x":[1',
        f'{{{QUOTE_JSON_FIELDS},"x":NaN}}',
        f'{{{QUOTE_JSON_FIELDS},"x":01}}',
        "{" + QUOTE_JSON_FIELDS.replace('"', "'") + "}",
    ],
    "other_type": [
        "{}",
        '{"result":null,"id":1}',
        f'{{"data":{{{QUOTE_JSON_FIELDS}}}}}',
        '{"b":"99","b":"3","a":"101","A":"1"}',
        f'{{{QUOTE_JSON_FIELDS},"b":null}}',
    ],
    "bad_field": [
        f'{{{QUOTE_JSON_FIELDS},"b":{bad}}}'
        for bad in (
            '"n/a"',
            '""',
            '"12,5"',
            '"NaN"',
            '"Infinity"',
            "1e999",
            '"1d"',
            "true",
            "[1]",
        )
    ],
}


def feed(spark, messages):
    rows = [
        (recv_ms, "venue", "aaa", payload) for recv_ms, payload in enumerate(messages)
    ]
    return frame(spark, rows, schemas.FEED)


def test_ticker_validation_assigns_expected_verdicts(spark):
    cases = [
        (verdict, payload)
        for verdict, payloads in TICKER_MESSAGES_BY_VERDICT.items()
        for payload in payloads
    ]
    feed_df = feed(spark, [payload for _, payload in cases])
    validated_df = feeds.validate_feeds({"ticker": feed_df})
    assert [
        row[1:] for row in values(validated_df, "ts_recv_ms", "verdict", "value")
    ] == cases
    decoded_rows = values(
        feeds.decode_quotes(feed_df), "symbol", "bid_px", "bid_sz", "ask_px", "ask_sz"
    )
    assert decoded_rows == [("AAA", 99.0, 3.0, 101.0, 1.0)] * len(
        TICKER_MESSAGES_BY_VERDICT["accepted"]
    )


def test_update_id_is_null_unless_valid_int64(spark):
    expected_ids = {
        "7": 7,
        '"8"': 8,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.5": None,
    }
    expected_ids |= {'"none"': None, "null": None}
    decoded_df = feeds.decode_quotes(
        feed(
            spark, [f'{{"u":{raw_id},{QUOTE_JSON_FIELDS}}}' for raw_id in expected_ids]
        )
    )
    assert values(decoded_df, "ts_recv_ms", "u") == list(
        enumerate(expected_ids.values())
    )


def test_trades_require_json_boolean_and_valid_epoch_millis(spark):
    feed_df = feed(
        spark,
        [
            f'{{{TRADE_JSON_FIELDS},"m":false,"M":true,"a":"5"}}',
            f'{{{TRADE_JSON_FIELDS},"m":true,"E":"1004"}}',
            f'{{{TRADE_JSON_FIELDS},"m":"true"}}',
            f'{{{TRADE_JSON_FIELDS},"m":1}}',
            f'{{{TRADE_JSON_FIELDS},"m":true,"T":-5}}',
            f'{{{TRADE_JSON_FIELDS},"m":true,"T":12345678901234}}',
            f'{{{TRADE_JSON_FIELDS},"m":null}}',
            f'{{{TRADE_JSON_FIELDS},"M":true}}',
        ],
    )
    decoded_df = feeds.decode_trades(feed_df, with_id=True)
    assert values(
        decoded_df, "ts_event_ms", "is_buyer_maker", "notional_usdt", "trade_id"
    ) == [
        (1003, False, 5.0, 5),
        (1004, True, 5.0, None),
    ]
    verdicts = values(feeds.validate_feeds({"trade": feed_df}), "ts_recv_ms", "verdict")
    assert [v for _, v in verdicts] == ["accepted"] * 2 + ["bad_field"] * 4 + [
        "other_type"
    ] * 2


def test_non_boolean_flag_is_bad_field_and_raw_message_is_preserved(spark):
    invalid_flags = [
        '{"x":1,"x":2}',
        '"false"',
        r'"\u0074rue"',
        r'"f\u0061lse"',
        "[true]",
    ]
    messages = [f'{{{TRADE_JSON_FIELDS},"m":{flag}}}' for flag in invalid_flags]
    validated_df = feeds.validate_feeds({"trade": feed(spark, messages)})
    assert values(validated_df, "verdict", "value") == [
        ("bad_field", message) for message in sorted(messages)
    ]


def test_malformed_depth_levels_are_skipped_individually(spark):
    messages = [
        '{"e":"depthUpdate","E":1000,"U":5,"u":7,"a":[[101,2e0]],'
        '"b":[["99","0"],["98"],["97","1","1"],["x","1"],null,"96",{"p":1},[[1],1],[true,1]]}',
        '{"e":"depthUpdate","E":null,"b":[["95","1"]],"a":"[[1,2]]"}',
        '{"e":"depthUpdate","E":"soon","b":[["94","1"]]}',
        '{"e":"depthupdate","E":1000,"b":[["93","1"]]}',
        '{"e":"depthUpdate","E":1000}',
        '{"e":"depthUpdate","E":5,"b":[["1","2"],{"x":1,"x":2}],"a":[["3","4"]]}',
        r'{"e":"depthUpdate","E":6,"b":["[1,2]"," \u005B1,2]",[5,6]],"a":"\n[[1,2]]"}',
    ]
    decoded_df = feeds.decode_depth(feed(spark, messages))
    assert values(decoded_df, "ts_event_ms", "side", "price", "size", "u", "pu") == [
        (1, "bid", 95.0, 1.0, None, None),
        (5, "ask", 3.0, 4.0, None, None),
        (5, "bid", 1.0, 2.0, None, None),
        (6, "bid", 5.0, 6.0, None, None),
        (1000, "ask", 101.0, 2.0, 7, 5),
        (1000, "bid", 99.0, 0.0, 7, 5),
    ]
    validated_df = feeds.validate_feeds({"depth": feed(spark, messages[-2:])})
    assert values(validated_df, "verdict") == ["accepted"] * 2


def test_optimized_plan_parses_json_once(spark, small_tables):
    decoded_df = feeds.decode_quotes(
        spark.read.parquet(f"{small_tables}/ticker_feed.parquet")
    )
    assert (
        decoded_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_rejected_messages_are_quarantined_unchanged(spark, tmp_path):
    feed_df = feed(spark, [f"{{{QUOTE_JSON_FIELDS}}}", None, "ping"])
    summary_df = audit_feeds(
        {"ticker": feed_df.union(feed_df).coalesce(1)}, str(tmp_path)
    )
    assert values(summary_df, "symbol", "verdict", "messages") == [
        ("AAA", "accepted", 2),
        ("AAA", "empty", 2),
        ("AAA", "not_object", 2),
    ]
    quarantined_rows = values(
        spark.read.parquet(str(tmp_path)),
        "ts_recv_ms",
        "symbol",
        "value",
        "feed",
        "verdict",
    )
    assert (
        quarantined_rows
        == [(1, "aaa", None, "ticker", "empty")] * 2
        + [(2, "aaa", "ping", "ticker", "not_object")] * 2
    )
