"""Ingest captures, including arbitrarily late data, and keep quote and trade features up to date.

New files are detected with tick store manifests, which are saved only after the features are
written. Every earlier step is idempotent, so the next run completes an interrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.trading import forward_notional_column
from tickloom.jobs.features import refresh_date_partitions, filter_to_partitions
from tickloom.operators import flow
from tickloom.operators.bars import PROVENANCE_COLUMNS, quote_features
from tickloom.operators.frames import BAR_KEY, empty_dataframe
from tickloom.operators.neighbours import find_affected_partitions
from tickloom.settings import SERIES, BarSpec
from tickloom.sources.features import (
    FEATURE_PARTITION_COLUMNS,
    FeatureStore,
    with_resample_column,
)
from tickloom.sources.listing import FileListing
from tickloom.sources.manifest import Inspection, Manifest
from tickloom.sources.quotes import select_files_for_date, read_quotes
from tickloom.sources.store import DAILY_PARTITION_COLUMNS, ParquetStore
from tickloom.sources.ticks import QUOTES, TRADES
from tickloom.sources.versions import open_features
from tickloom.sources.workspace import materialize
from tickloom.streaming import job
from tickloom.streaming.ingest import ingest_quotes, ingest_trades

_DAILY_TOTALS_SCHEMA = (
    "exchange string, symbol string, date string, n_ticks bigint, n_trades bigint, n_bars bigint, "
    "n_up bigint, n_down bigint, bid_fwd_sum double, ask_fwd_sum double"
)


@dataclass(frozen=True)
class IncrementalLoader:
    """Maintains two append-only tick stores and the feature store derived from them."""

    spark: SparkSession
    quotes: str
    trades: str
    features: str
    spec: BarSpec = BarSpec()

    @classmethod
    def below(
        cls, spark: SparkSession, output: str, spec: BarSpec = BarSpec()
    ) -> IncrementalLoader:
        return cls(
            spark,
            f"{output}/quotes",
            f"{output}/trades",
            f"{output}/trade_features",
            spec,
        )

    @property
    def store(self) -> FeatureStore:
        return open_features(self.spark, self.features)

    def run(
        self,
        ticker_feed: DataFrame,
        trade_feed: DataFrame,
        collect_seconds: float = 0.0,
    ) -> None:
        """Ingest the messages received on both streams since the last run, then `refresh`."""
        streams = [
            ingest_quotes(ticker_feed, self.quotes),
            ingest_trades(trade_feed, self.trades),
        ]
        job.run(streams, collect_seconds)
        self.refresh()

    def refresh(self) -> None:
        """Sync the features with all stored ticks, rewriting only the dates affected by new files.

        This includes earlier dates whose labels or forward sums extend into a new file's date.
        """
        quote_inspection = self._inspect(
            "quotes", select_files_for_date(FileListing.of(self.spark, self.quotes))
        )
        trade_inspection = self._inspect(
            "trades", FileListing.of(self.spark, self.trades)
        )
        affected_dfs = (
            self._add_quotes(quote_inspection),
            self._add_trades(trade_inspection),
        )
        stale_partitions = [
            df.select(*FEATURE_PARTITION_COLUMNS)
            for df in affected_dfs
            if df is not None
        ]
        if stale_partitions and not self._bars.is_empty():
            self._rebuild(
                materialize(reduce(DataFrame.union, stale_partitions).distinct())
            )
        quote_inspection.save()
        trade_inspection.save()

    def stored_days(self) -> DataFrame:
        """Return each store's row count, label counts and 5 s forward flow per series and date."""
        one = F.lit(1)
        label = F.col(self.spec.label_column)
        bar_metrics = [
            one.alias("n_bars"),
            (label == 1).cast("int").alias("n_up"),
            (label == -1).cast("int").alias("n_down"),
            *(
                F.col(forward_notional_column(side, 5)).alias(f"{side}_fwd_sum")
                for side in flow.BOOK_SIDES
            ),
        ]
        dfs = [
            empty_dataframe(self.spark, _DAILY_TOTALS_SCHEMA),
            QUOTES.store(self.spark, self.quotes)
            .read()
            .select(*DAILY_PARTITION_COLUMNS, one.alias("n_ticks")),
            TRADES.store(self.spark, self.trades)
            .read()
            .select(*DAILY_PARTITION_COLUMNS, one.alias("n_trades")),
        ]
        if not self.store.is_empty():
            dfs.append(
                self.store.bars(self.spec).select(
                    *DAILY_PARTITION_COLUMNS, *bar_metrics
                )
            )
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return materialize(
            combined.groupBy(*DAILY_PARTITION_COLUMNS)
            .sum()
            .toDF(*combined.columns)
            .fillna(0)
        )

    @property
    def _bars(self) -> FeatureStore:
        """Intermediate store of quote-only features, with provenance columns and nulls preserved."""
        return FeatureStore(self.spark, self._state_path("bars"))

    @property
    def _buckets(self) -> ParquetStore:
        """Intermediate store of trade flow, also partitioned by trade store date (``announced``).

        Each partition therefore depends on a single trade store date, even for late trades.
        """
        partition_columns = (*FEATURE_PARTITION_COLUMNS, "announced")
        return ParquetStore(
            self.spark, self._state_path("buckets"), partition_columns, ("ts",)
        )

    def _state_path(self, name: str) -> str:
        return FeatureStore(self.spark, self.features).state_path(
            f"{self.spec.resample}/{name}"
        )

    def _inspect(self, name: str, listing: FileListing) -> Inspection:
        return Manifest(self.spark, self._state_path(name)).inspect(listing)

    def _add_quotes(self, inspection: Inspection) -> DataFrame | None:
        """Merge ticks from new files into the bars and return the potentially affected dates."""
        quotes = read_quotes(inspection.listing.with_columns(wanted=inspection.is_new))
        if quotes is None:
            return None
        if self._bars.is_empty():
            initial_bars = with_resample_column(
                quote_features(quotes, self.spec), self.spec
            )
            return self._bars.replace_dates(initial_bars).read()
        return refresh_date_partitions(self._bars, quotes, self.spec)

    def _add_trades(self, inspection: Inspection) -> DataFrame | None:
        """Re-aggregate the dates that have new files and return the potentially affected dates."""
        files = inspection.listing.files
        changed_dates = files.filter(inspection.is_new).select(*DAILY_PARTITION_COLUMNS)
        if changed_dates.isEmpty():
            return None
        hourly_partitions = files.join(
            changed_dates, list(DAILY_PARTITION_COLUMNS), "semi"
        )
        trades = TRADES.store(self.spark, self.trades).read_folders(hourly_partitions)
        bucket_keys = (
            F.col("date").alias("announced"),
            flow.trade_bucket(self.spec.width_ms),
        )
        aggregated = trades.groupBy(*SERIES, *bucket_keys).agg(
            *flow.side_notional_aggs()
        )
        buckets = materialize(
            with_resample_column(
                aggregated.withColumn("date", utc_date("ts")), self.spec
            )
        )
        self._buckets.overwrite(buckets)
        return self._in_reach(self._bucket_counts(), buckets).filter(
            "changed OR before"
        )

    def _rebuild(self, stale_partitions: DataFrame) -> None:
        if self._buckets.is_empty():
            forward_sums = flow.compute_forward_flow(
                empty_dataframe(self.spark, TRADES.schema), self.spec
            )
        else:
            row_counts = materialize(self._bucket_counts())
            partitions_to_read = filter_to_partitions(
                row_counts,
                self._in_reach(row_counts, stale_partitions).filter("changed OR after"),
            )
            notional_columns = [f"hit_{side}_notional" for side in flow.BOOK_SIDES]
            buckets = (
                self._buckets.read_folders(partitions_to_read)
                .groupBy(*BAR_KEY)
                .sum(*notional_columns)
            )
            forward_sums = flow.with_forward_sums(
                buckets.toDF(*BAR_KEY, *notional_columns), self.spec
            )
        bars = self._bars.read_folders(stale_partitions).drop(*PROVENANCE_COLUMNS)
        self.store.replace_dates(
            flow.attach_flow(bars, forward_sums).fillna(0.0), self.spec
        )

    def _bucket_counts(self) -> DataFrame:
        """Count rows per partition, which reads only file footers."""
        return self._buckets.read().groupBy(*self._buckets.partitions).count()

    def _in_reach(self, row_counts: DataFrame, changed: DataFrame) -> DataFrame:
        max_span = max(flow.get_forward_spans(self.spec).values())
        return find_affected_partitions(
            row_counts, changed, [*SERIES, "resample"], ["date"], max_span
        )
