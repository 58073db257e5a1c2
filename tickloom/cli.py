"""Command-line interface. Run with ``python -m tickloom <command>`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import evaluation, features, maintenance, models
from tickloom.jobs.comparison import CLASSIFIERS, compare_classifiers
from tickloom.jobs.daily import run_daily_build
from tickloom.jobs.history import summarize_version_changes
from tickloom.jobs.intake import IncrementalLoader
from tickloom.jobs.release import rank_features, release, trade_released
from tickloom.jobs.repair import repair_labels
from tickloom.jobs.research import run_depth_research, run_research
from tickloom.learning.directions import Learner
from tickloom.operators.barriers import BarrierConfig, compute_barrier_labels
from tickloom.operators.bars import preview
from tickloom.operators.depth import preview_markouts
from tickloom.operators.feeds import decode_depth, decode_quotes, decode_trades
from tickloom.operators.flow import preview_flow
from tickloom.operators.normalize import normalize_quotes
from tickloom.operators.sweeps import Strategy
from tickloom.session import build_session
from tickloom.settings import DEPTH_BARS, LOGISTIC_FOLDS, BarSpec, Fees, Folds
from tickloom.sources import reports, schemas
from tickloom.sources.commits import WriteConflict
from tickloom.sources.features import FeatureStore
from tickloom.sources.quotes import LATEST_DATE, Series
from tickloom.sources.store import ROWS_PER_FILE
from tickloom.sources.tables import FILES_PER_BATCH, read_file_stream
from tickloom.sources.ticks import DEPTH, QUOTES, TRADES
from tickloom.sources.versions import VersionedStore, open_features
from tickloom.sources.workspace import materialize
from tickloom.streaming import ingest, job
from tickloom.streaming.bars import live_bars, live_book, live_flow
from tickloom.streaming.signals import live_features

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_TICK_KINDS = {"quotes": QUOTES, "trades": TRADES, "depth": DEPTH}
_INGESTORS = {
    "quotes": ingest.ingest_quotes,
    "trades": ingest.ingest_trades,
    "depth": ingest.ingest_depth,
}
_LIVE_TABLES = {
    "bars": lambda feed, root: live_bars(normalize_quotes(decode_quotes(feed)), root),
    "features": lambda feed, root: live_features(
        normalize_quotes(decode_quotes(feed)), root
    ),
    "flow": lambda feed, root: live_flow(decode_trades(feed), root),
    "book": lambda feed, root: live_book(decode_depth(feed), root),
    "distinct-trades": ingest.distinct_trades,
}
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(build_session(args.master), args)
    except (FileNotFoundError, ValueError, WriteConflict) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.orderBy(*result.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw messages into a tick store partitioned by hour."""
    feed = _feed(spark, args, args.feed)
    job.run([_INGESTORS[args.kind](feed, args.store, args.rows_per_file)], args.seconds)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a raw feed, including arbitrarily late messages."""
    feed = _feed(spark, args, args.feed)
    job.run([_LIVE_TABLES[args.table](feed, args.store)], args.seconds)


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new and late-arriving quotes and trades, and update the affected features."""
    loader = IncrementalLoader.below(spark, args.output, _parse_bar_spec(args))
    loader.run(
        _feed(spark, args, args.quotes), _feed(spark, args, args.trades), args.seconds
    )
    return loader.stored_days()


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catalog a quote store's new files and build features for each series' latest date."""
    return run_daily_build(
        spark, args.ticks, _open_target_store(spark, args), _parse_bar_spec(args)
    )


def _quote_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build labelled top-of-book bars from quote ticks."""
    spec = _parse_bar_spec(args)
    target = _open_target_store(spark, args)
    store = features.build_quote_features(
        spark, args.ticks, target, spec, args.date, args.series
    )
    return preview(store.bars(spec, args.series), spec) if args.preview else None


def _depth_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build top-of-book bars with markouts from depth updates."""
    sources = [args.levels, *args.fallback]
    spec = BarSpec.parse(args.width)
    store = features.build_depth_features(
        spark, sources, _open_target_store(spark, args), spec, args.series
    )
    return preview_markouts(store.bars(spec, args.series)) if args.preview else None


def _trade_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Add trade flow to stored quote features."""
    quote_store = open_features(spark, args.features)
    spec = _parse_bar_spec(args)
    target = _open_target_store(spark, args)
    store = features.build_trade_features(
        quote_store, args.trades, target, spec, args.series
    )
    return preview_flow(store.bars(spec, args.series), spec) if args.preview else None


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recompute stored quote feature labels across date boundaries for one horizon."""
    return repair_labels(open_features(spark, args.store), _parse_bar_spec(args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update stored quote features with new and late-arriving ticks."""
    quotes = normalize_quotes(QUOTES.read(spark, args.ticks))
    changes = features.refresh_quote_features(
        open_features(spark, args.store), quotes, _parse_bar_spec(args)
    )
    return changes.groupBy("change").count()


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarize the changes in one version of a quote feature store."""
    store = VersionedStore(spark, args.store)
    daily_changes = summarize_version_changes(
        store, [args.version or store.version], _parse_bar_spec(args)
    )
    return daily_changes.filter("n_new + n_changed > 0")


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a feature store by republishing an earlier version."""
    VersionedStore(spark, args.store).roll_back(args.version)


def _barriers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label stored quote bars by the first price barrier hit."""
    barrier_config = BarrierConfig(args.move_bps, args.limit_ms, args.silence_ms)
    compute_barrier_labels(_bars(spark, args), barrier_config).write.parquet(
        args.output
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare classifiers on the taker model's cross-validation folds and publish the results."""
    bars_df = _bars(spark, args)
    spec = _parse_bar_spec(args)
    classifiers = {name: CLASSIFIERS[name]() for name in args.classifiers}
    return compare_classifiers(
        bars_df, classifiers, args.metrics, spec, _parse_fees(args), _folds(args, spec)
    )


def _importance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank a model's features by out-of-fold permutation importance and publish the ranking."""
    bars_df = _bars(spark, args)
    spec = _parse_bar_spec(args)
    return rank_features(
        bars_df,
        args.mode,
        args.metrics,
        spec,
        _folds(args, spec),
        **_classifier_override(args),
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune each series' entry thresholds by cross-validation and save them with a final model."""
    bars_df = _bars(spark, args)
    spec = _parse_bar_spec(args)
    release(
        bars_df,
        args.mode,
        args.output,
        spec,
        _parse_fees(args),
        _folds(args, spec),
        **_classifier_override(args),
    )


def _forward_test(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Forward-test a release's models and entry thresholds on post-release bars."""
    result = trade_released(
        _bars(spark, args),
        args.mode,
        args.output,
        _parse_bar_spec(args),
        **_classifier_override(args),
    )
    return result.write.parquet(args.save) if args.save else result


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate a model on stored features and publish its metrics."""
    spec = DEPTH_BARS if args.model == "baseline" else _parse_bar_spec(args)
    bars_df = open_features(spark, args.features).bars(spec, args.series)
    fees = _parse_fees(args)
    learner_kwargs = _classifier_override(args)
    if args.model == "taker":
        grid = evaluation.evaluate_taker(
            bars_df, spec, fees, _folds(args, spec), **learner_kwargs
        )
        return evaluation.publish_grid(grid, Strategy.taker(spec, fees), args.metrics)
    if args.model == "maker":
        grid = evaluation.evaluate_maker(
            bars_df, spec, fees, _folds(args, spec), **learner_kwargs
        )
        return evaluation.publish_grid(grid, Strategy.maker(spec, fees), args.metrics)
    if args.model == "baseline":
        folds = _folds(args, spec, Folds().embargo)
        report = evaluation.evaluate_baseline(bars_df, fees, folds, **learner_kwargs)
    else:
        folds = _folds(args, BarSpec(spec.width_ms, 1), LOGISTIC_FOLDS.embargo)
        report = evaluation.evaluate_logistic(
            bars_df, spec.width_ms, fees, folds, **learner_kwargs
        )
    report = materialize(report)
    reports.publish(report, args.metrics, f"{args.model}_folds", reports.utc_stamp())
    return report


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a final logistic model per series."""
    models.fit_direction_models(
        _bars(spark, args), args.store, _parse_bar_spec(args).width_ms
    )


def _research(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the research pipeline from quote and trade feeds to taker and maker grid searches."""
    quotes = _feed(spark, args, args.quotes)
    trades = _feed(spark, args, args.trades)
    spec = _parse_bar_spec(args)
    folds = _folds(args, spec)
    return run_research(
        quotes, trades, args.output, spec, _parse_fees(args), folds, args.seconds
    )


def _depth_research(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a depth feed and test whether book pressure features improve the baseline model."""
    feed = _feed(spark, args, args.feed)
    folds = _folds(args, DEPTH_BARS, Folds().embargo)
    return run_depth_research(
        feed, args.store, args.output, _parse_fees(args), folds, args.seconds
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a replayed quote feed into a tick store."""
    ticks_df = decode_quotes(spark.read.schema(schemas.FEED).parquet(args.feed))
    return (
        maintenance.merge_quote_ticks(ticks_df, args.store, args.series)
        .groupBy("action")
        .count()
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a tick store's small files into fewer, larger files."""
    maintenance.compact(
        spark, _TICK_KINDS[args.kind], args.store, args.into, args.only_date
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query on a directory of tables."""
    result = args.query(spark, args.tables)
    return result.write.parquet(args.save) if args.save else result


def _feed(spark: SparkSession, args: argparse.Namespace, path: str) -> DataFrame:
    return read_file_stream(spark, path, schemas.FEED, args.files_per_batch)


def _bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_features(spark, args.features).bars(_parse_bar_spec(args), args.series)


def _open_target_store(spark: SparkSession, args: argparse.Namespace) -> FeatureStore:
    return (VersionedStore if args.versioned else open_features)(spark, args.store)


def _classifier_override(args: argparse.Namespace) -> dict[str, Learner | Estimator]:
    return {"learner": CLASSIFIERS[args.classifier]()} if args.classifier else {}


def _parse_bar_spec(args: argparse.Namespace) -> BarSpec:
    return BarSpec.parse(args.width, args.horizon)


def _parse_fees(args: argparse.Namespace) -> Fees:
    return Fees(args.taker_fee, args.maker_fee)


def _folds(
    args: argparse.Namespace, spec: BarSpec, default_embargo: int | None = None
) -> Folds:
    return Folds.for_bars(
        spec, args.folds, default_embargo if args.embargo is None else args.embargo
    )


def _parse_series(text: str) -> Series:
    exchange, _, symbol = text.partition(":")
    if not symbol:
        raise argparse.ArgumentTypeError(f"expected EXCHANGE:SYMBOL, got {text!r}")
    return exchange, symbol.upper()


def _resolve_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = text.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tickloom.plans.{module}.queries"), name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {text!r}") from None


_OPTIONS = {
    "query": {
        "type": _resolve_query,
        "help": "module and name, such as market.trade_markouts",
    },
    "table": {"choices": list(_LIVE_TABLES)},
    "kind": {"choices": list(_TICK_KINDS)},
    "model": {"choices": ["baseline", "logistic", "taker", "maker"]},
    "mode": {"choices": ["taker", "maker"]},
    "version": {"type": int},
    "--version": {"type": int, "help": "the newest unless given"},
    "--versioned": {
        "action": "store_true",
        "help": "make a new store one that keeps versions",
    },
    "--classifier": {
        "choices": list(CLASSIFIERS),
        "help": "instead of the model's usual one",
    },
    "--classifiers": {
        "choices": list(CLASSIFIERS),
        "nargs": "+",
        "default": list(CLASSIFIERS),
    },
    "--move-bps": {
        "type": float,
        "default": BarrierConfig.move_bps,
        "help": "distance of the barriers",
    },
    "--limit-ms": {
        "type": int,
        "default": BarrierConfig.limit_ms,
        "help": "longest holding time",
    },
    "--silence-ms": {
        "type": int,
        "default": BarrierConfig.silence_ms,
        "help": "longest final gap",
    },
    "--series": {
        "type": _parse_series,
        "nargs": "+",
        "default": [],
        "metavar": "EXCHANGE:SYMBOL",
        "help": "only these series",
    },
    "--width": {
        "default": BarSpec().resample,
        "help": "bar width, such as 200ms or 1s",
    },
    "--horizon": {
        "type": int,
        "default": BarSpec().horizon_s,
        "help": "label horizon in seconds",
    },
    "--date": {"default": LATEST_DATE, "help": "latest, YYYY-MM-DD, or * for all"},
    "--fallback": {
        "nargs": "+",
        "default": [],
        "help": "where to look if there are no files",
    },
    "--taker-fee": {
        "type": float,
        "default": Fees().taker_bps,
        "help": "in basis points",
    },
    "--maker-fee": {
        "type": float,
        "default": Fees().maker_bps,
        "help": "in basis points",
    },
    "--folds": {"type": int, "default": Folds().count, "help": "number of test blocks"},
    "--embargo": {"type": int, "help": "rows kept out of training around a test block"},
    "--seconds": {"type": float, "default": 0.0, "help": "run live this long, or inf"},
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files per flush",
    },
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "most rows per shard",
    },
    "--preview": {
        "action": "store_true",
        "help": "show the store's first bars of each series",
    },
    "--only-date": {"metavar": "YYYY-MM-DD", "help": "leave all other dates alone"},
    "--save": {"help": "write the result to this new folder instead of showing it"},
    "--into": {
        "help": "write a compact copy of the shards here instead of changing the store"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Microstructure research jobs."
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *arguments: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        subparser.set_defaults(command=command, **defaults)

    bar_opts = ("--width", "--horizon")
    barrier_opts = ("--move-bps", "--limit-ms", "--silence-ms")
    cv_opts = ("--folds", "--embargo")
    eval_opts = ("--taker-fee", "--maker-fee", *cv_opts)
    research_opts = (*bar_opts, *eval_opts)
    stream_opts = ("--seconds", "--files-per-batch")
    feature_opts = ("--series", "--preview", "--versioned")
    model_opts = ("--series", "--classifier")
    quote_opts = ("--date", *feature_opts)
    depth_opts = ("--fallback", "--width", *feature_opts)
    add_command(
        "ingest", _ingest, "kind", "feed", "store", "--rows-per-file", *stream_opts
    )
    add_command("live", _live, "table", "feed", "store", *stream_opts)
    add_command(
        "intake", _intake, "quotes", "trades", "output", *stream_opts, *bar_opts
    )
    add_command("daily", _daily, "ticks", "store", "--versioned", *bar_opts)
    add_command(
        "quote-features", _quote_features, "ticks", "store", *quote_opts, *bar_opts
    )
    add_command(
        "depth-features",
        _depth_features,
        "levels",
        "store",
        *depth_opts,
        width=DEPTH_BARS.resample,
    )
    add_command(
        "trade-features",
        _trade_features,
        "features",
        "trades",
        "store",
        *feature_opts,
        *bar_opts,
    )
    add_command("repair", _repair, "store", *bar_opts)
    add_command("refresh", _refresh, "ticks", "store", *bar_opts)
    add_command("changes", _changes, "store", "--version", *bar_opts)
    add_command("roll-back", _roll_back, "store", "version")
    add_command(
        "barriers",
        _barriers,
        "features",
        "output",
        "--series",
        *barrier_opts,
        *bar_opts,
    )
    add_command(
        "evaluate",
        _evaluate,
        "model",
        "features",
        "metrics",
        *model_opts,
        *research_opts,
    )
    add_command(
        "compare",
        _compare,
        "features",
        "metrics",
        "--series",
        "--classifiers",
        *research_opts,
    )
    add_command(
        "importance",
        _importance,
        "mode",
        "features",
        "metrics",
        *model_opts,
        *cv_opts,
        *bar_opts,
    )
    add_command(
        "release", _release, "mode", "features", "output", *model_opts, *research_opts
    )
    add_command(
        "forward-test",
        _forward_test,
        "mode",
        "features",
        "output",
        *model_opts,
        "--save",
        *bar_opts,
    )
    add_command("fit", _fit, "features", "store", "--series", *bar_opts)
    add_command(
        "research",
        _research,
        "quotes",
        "trades",
        "output",
        *stream_opts,
        *research_opts,
    )
    add_command(
        "depth-research",
        _depth_research,
        "feed",
        "store",
        "output",
        *stream_opts,
        *eval_opts,
    )
    add_command("backfill", _backfill, "feed", "store", "--series")
    add_command("compact", _compact, "kind", "store", "--into", "--only-date")
    add_command("query", _query, "query", "tables", "--save")
    return parser
