"""Fill simulation for resting limit orders, based on queue position and recorded trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import prices, trading
from tickloom.operators.execution import join_quote_as_of, filter_valid_quotes
from tickloom.operators.flow import trade_bucket
from tickloom.operators.frames import with_columns_once
from tickloom.operators.ordered import TICK_BLOCK_MS, OrderedFrame
from tickloom.settings import SERIES, SIGNAL_THRESHOLD, BarSpec, Fees

# Allow for floating-point error: sizes that exactly fill an order may sum to slightly less.
_FULL_FILL_THRESHOLD = 0.999999

_BOOK_SIDE_KEY = (*SERIES, "side")


def build_resting_orders(
    scored_bars: DataFrame,
    threshold: float = SIGNAL_THRESHOLD,
    min_edge_bps: float = 0.01,
) -> DataFrame:
    """Build an order at the best price, behind the displayed size, per valid bar passing the gates."""
    side = trading.apply_threshold(
        trading.signal(threshold), F.abs(prices.micro_edge_bps()), min_edge_bps
    )

    def select_by_side(bid_col: str, ask_col: str) -> Column:
        return F.when(F.col("side") == 1, F.col(bid_col)).otherwise(F.col(ask_col))

    signals = (
        filter_valid_quotes(scored_bars).withColumn("side", side).filter("side != 0")
    )
    queue_qty = F.greatest(select_by_side("bid_qty", "ask_qty"), F.lit(0.0)).alias(
        "queue_qty"
    )
    return signals.select(
        *_BOOK_SIDE_KEY, "ts", select_by_side("bid", "ask").alias("limit_px"), queue_qty
    )


def simulate_queue_fills(
    orders: DataFrame,
    trades: DataFrame,
    quotes: DataFrame,
    order_usdt: float = 50.0,
    spec: BarSpec = BarSpec(),
    fees: Fees = Fees(),
) -> DataFrame:
    """Simulate each order's fill ratio and time to fill within the horizon, and PnL on a taker exit.

    Trades at the limit price consume the queue first; a trade through it fills the order completely.
    Orders are simulated independently. ``net_bps`` is computed even for unfilled orders.
    """
    with_trades = _with_opposing_trades(orders, trades, spec)
    with_fills = with_columns_once(
        with_trades, {"fill": _accumulate_fill(order_usdt, spec)}
    )
    fills = with_fills.select(
        *_BOOK_SIDE_KEY, "ts", "limit_px", "queue_qty", "fill.share", "fill.wait_ms"
    )
    with_exit_quotes = join_quote_as_of(
        fills, F.unix_millis("ts") + spec.horizon_ms, quotes
    )
    exit_px = F.when(F.col("side") == 1, F.col("bid")).otherwise(F.col("ask"))
    gross_bps = trading.gross_bps(
        prices.simple_return(exit_px, F.col("limit_px")), F.col("side")
    )
    net_bps = gross_bps - (fees.maker_bps + fees.taker_bps)
    return with_exit_quotes.select(
        *SERIES,
        "ts",
        "side",
        "limit_px",
        "queue_qty",
        F.col("share").alias("fill_share"),
        F.col("wait_ms").alias("fill_ms"),
        exit_px.alias("exit_px"),
        net_bps.alias("net_bps"),
        (order_usdt * F.col("share") * net_bps / prices.BPS).alias("pnl_usdt"),
    )


def _with_opposing_trades(
    orders: DataFrame, trades: DataFrame, spec: BarSpec
) -> DataFrame:
    """Add ``hits``: the time-ordered trades against each order's side in the horizon's buckets.

    Trades are summed by millisecond and price and collected into one array per bucket, so each is
    shuffled once rather than once per matching order.
    """
    side = F.when(F.col("is_buyer_maker"), 1).otherwise(-1).alias("side")
    valid_trades = trades.filter("price > 0 AND qty > 0")
    trade_totals = valid_trades.groupBy(*SERIES, side, "ts_trade_ms", "price").agg(
        F.sum("qty").alias("qty")
    )
    trade_struct = F.struct("ts_trade_ms", "price", "qty").alias("hit")
    events = trade_totals.select(
        *_BOOK_SIDE_KEY, trade_bucket(spec.width_ms), trade_struct
    ).unionByName(orders, allowMissingColumns=True)
    buckets = events.groupBy("ts", *_BOOK_SIDE_KEY).agg(
        F.sort_array(F.collect_list("hit")).alias("hits"),
        *(F.max(name).alias(name) for name in ("limit_px", "queue_qty")),
    )

    def collect_forward_trades(df: DataFrame, window: WindowSpec) -> DataFrame:
        trade_arrays = F.collect_list("hits").over(
            window.rangeBetween(0, spec.horizon_ms - 1)
        )
        return df.withColumn("hits", F.flatten(trade_arrays))

    ordered = OrderedFrame.by_time(buckets, _BOOK_SIDE_KEY, block_ms=TICK_BLOCK_MS)
    with_trades = ordered.over_clock(
        collect_forward_trades, ahead_ms=spec.horizon_ms
    ).rows()
    return with_trades.filter(F.col("limit_px").isNotNull())


def _accumulate_fill(order_usdt: float, spec: BarSpec) -> Column:
    limit_px = F.col("limit_px")

    def build_state(traded_qty: Column, fill_ratio: Column, wait_ms: Column) -> Column:
        return F.struct(
            traded_qty.alias("traded"),
            fill_ratio.alias("share"),
            wait_ms.alias("wait_ms"),
        )

    def apply_trade(acc: Column, trade: Column) -> Column:
        elapsed_ms = trade["ts_trade_ms"] - F.unix_millis("ts")
        traded_qty = acc["traded"] + F.when(
            trade["price"] == limit_px, trade["qty"]
        ).otherwise(0.0)
        traded_through = (F.col("side") * (limit_px - trade["price"]) > 0).cast(
            "double"
        )
        queue_fill_ratio = F.least(
            (traded_qty - F.col("queue_qty")) * limit_px / order_usdt, F.lit(1.0)
        )
        fill_ratio = F.greatest(acc["share"], traded_through, queue_fill_ratio)
        wait_ms = F.coalesce(
            acc["wait_ms"], F.when(fill_ratio >= _FULL_FILL_THRESHOLD, elapsed_ms)
        )
        return F.when(elapsed_ms > spec.horizon_ms, acc).otherwise(
            build_state(traded_qty, fill_ratio, wait_ms)
        )

    return F.aggregate(
        "hits",
        build_state(F.lit(0.0), F.lit(0.0), F.lit(None).cast("long")),
        apply_trade,
    )
