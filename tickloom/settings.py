"""Research parameters: bar width, label horizon, fees, folds and decision thresholds."""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass

SERIES = ("exchange", "symbol")

# Quotes older than this are stale, and longer feed gaps count as outages.
STALE_THRESHOLD_MS = 5000

_WIDTH_PATTERN = re.compile(r"(\d+)\s*(ms|s)?")


@dataclass(frozen=True)
class BarSpec:
    """Bar width in milliseconds and label horizon in seconds."""

    width_ms: int = 200
    horizon_s: int = 2

    def __post_init__(self) -> None:
        if self.width_ms < 1 or self.horizon_s < 1:
            raise ValueError(f"bar width and horizon must be positive, got {self}")

    @classmethod
    def parse(cls, width: str | int, horizon_s: int = 2) -> BarSpec:
        """Parse a width such as ``200``, ``"200ms"`` or ``"1s"``, ignoring case and padding."""
        match = _WIDTH_PATTERN.fullmatch(str(width).strip().lower())
        if match is None:
            raise ValueError(
                f"cannot read {width!r} as a bar width; try '200ms' or '1s'"
            )
        amount, unit = match.groups()
        return cls(int(amount) * (1000 if unit == "s" else 1), horizon_s)

    @property
    def resample(self) -> str:
        """The bar width as formatted in partition paths and reports."""
        return f"{self.width_ms}ms"

    @property
    def return_column(self) -> str:
        return f"ret_{self.horizon_s}s"

    @property
    def label_column(self) -> str:
        return f"dir_{self.horizon_s}s"

    def rows(self, seconds: int) -> int:
        """Convert a duration to a bar count: whole bars per second times ``seconds``, at least 1."""
        return max(1, (1000 // self.width_ms) * seconds)

    @property
    def horizon_rows(self) -> int:
        return self.rows(self.horizon_s)

    @property
    def horizon_ms(self) -> int:
        return self.horizon_s * 1000

    @property
    def exit_rows(self) -> int:
        """Bars until a maker exits. May differ from `horizon_rows` unless the width divides 1 s."""
        return max(1, round(self.horizon_ms / self.width_ms))


DEPTH_BARS = BarSpec(width_ms=1000, horizon_s=1)


@dataclass(frozen=True)
class Fees:
    """Exchange fees per execution, in basis points."""

    taker_bps: float = 5.0
    maker_bps: float = 1.0


@dataclass(frozen=True)
class Folds:
    """Contiguous test folds, with ``embargo`` rows on either side excluded from training.

    With ``walk_forward``, each fold trains on earlier rows only.
    """

    count: int = 5
    embargo: int = 10
    walk_forward: bool = False

    def __post_init__(self) -> None:
        if self.count < 2 or self.embargo < 0:
            raise ValueError(
                f"need at least two folds and no negative embargo, got {self}"
            )

    @classmethod
    def for_bars(
        cls, spec: BarSpec, num_folds: int = 5, embargo: int | None = None
    ) -> Folds:
        """Configure folds for ``spec``. The embargo defaults to 10 rows at 200 ms, otherwise 20."""
        if embargo is None:
            embargo = 10 if spec.width_ms == 200 else 20
        if embargo < spec.horizon_rows:
            warnings.warn(
                f"an embargo of {embargo} rows is shorter than the {spec.horizon_rows}-row label, "
                "so training labels overlap the test block",
                stacklevel=2,
            )
        return cls(num_folds, embargo)


LOGISTIC_FOLDS = Folds(embargo=20)


@dataclass(frozen=True)
class Gates:
    """A parameter grid of minimum confidences, micro-edges (bps) and fill notionals (USDT).

    An empty tuple disables the corresponding filter.
    """

    thresholds: tuple[float, ...]
    edges: tuple[float, ...] = ()
    fills: tuple[int, ...] = ()


SIGNAL_THRESHOLD = 0.60

# Parameter grids for the standard evaluations.
BASELINE_GATES = Gates(thresholds=(0.55,))
ROUND_TRIP_GATES = Gates(thresholds=(0.55, 0.60, 0.65, 0.70))
TAKER_GATES = Gates(thresholds=(0.60, 0.65, 0.70), edges=(0.0, 0.05, 0.10))
MAKER_GATES = Gates(
    thresholds=(0.60, 0.65, 0.70), edges=(0.0, 0.01, 0.02), fills=(25, 50, 100)
)
SEARCH_GATES = Gates(
    thresholds=(0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95),
    edges=TAKER_GATES.edges,
)
