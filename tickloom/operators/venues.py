"""Consolidated best bid and offer (BBO) per symbol across exchanges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.operators.bars import QUOTE_COLUMNS
from tickloom.operators.execution import join_quote_as_of, filter_valid_quotes
from tickloom.operators.frames import broadcast_if_small
from tickloom.settings import SERIES, Fees
from tickloom.sources.workspace import materialize


def consolidate_quotes(quotes: DataFrame, fees: Fees = Fees()) -> DataFrame:
    """Compute the best bid and ask across exchanges at each millisecond with a quote update.

    Stale and invalid quotes are excluded. Price ties go to the first exchange alphabetically.
    ``beats_fees`` flags books crossed by more than twice the taker fee.
    """
    valid_quotes = filter_valid_quotes(quotes)
    update_keys = ["symbol", "ts_recv_ms"]
    update_times = valid_quotes.select(
        "symbol", F.unix_millis("ts").alias("ts_recv_ms")
    ).distinct()
    listings = broadcast_if_small(materialize(valid_quotes.select(*SERIES).distinct()))
    spine = update_times.join(listings, "symbol")
    as_of_quotes = join_quote_as_of(
        spine, F.col("ts_recv_ms"), valid_quotes, fields=QUOTE_COLUMNS
    )
    window = Window.partitionBy(*update_keys)
    with_best_prices = as_of_quotes.filter(F.col("bid").isNotNull()).withColumns(
        {"best_bid": F.max("bid").over(window), "best_ask": F.min("ask").over(window)}
    )

    def when_best_price(side: str, column: str) -> Column:
        return F.when(F.col(side) == F.col(f"best_{side}"), F.col(column))

    spread = prices.spread_bps(F.col("best_bid"), F.col("best_ask"))
    sides = ("bid", "ask")
    consolidated = with_best_prices.groupBy(*update_keys, "best_bid", "best_ask").agg(
        F.count("*").cast("int").alias("n_exchanges"),
        *(
            F.sum(when_best_price(side, f"{side}_qty")).alias(f"{side}_qty")
            for side in sides
        ),
        *(
            F.min(when_best_price(side, "exchange")).alias(f"{side}_exchange")
            for side in sides
        ),
    )
    return consolidated.select(
        *update_keys,
        "n_exchanges",
        *(
            template.format(side)
            for template in ("best_{}", "{}_qty", "{}_exchange")
            for side in sides
        ),
        spread.alias("spread_bps"),
        (spread < -2 * fees.taker_bps).alias("beats_fees"),
    )
