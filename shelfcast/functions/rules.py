"""Rules and messages for restock, spike, drop and real-time surge alerts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import relative_change

# Downstream consumers of the alert tables depend on these exact types, severity and messages.
RESTOCK = "RESTOCK"
SPIKE = "SPIKE"
DROP = "DROP"
NORMAL = "NORMAL"
REALTIME_SPIKE = "REALTIME_SPIKE"
CRITICAL = "CRITICAL"
MESSAGES = {
    RESTOCK: "High demand predicted (%.1f). Check stock levels.",
    SPIKE: "Demand Spike: %.1f%% increase expected.",
    DROP: "Demand Drop: %.1f%% decrease expected.",
    REALTIME_SPIKE: "Real-time surge! %d items sold in last minute.",
}

BATCH_ALERT_TYPES = (RESTOCK, SPIKE, DROP)


@dataclass(frozen=True)
class DemandRules:
    """Thresholds for classifying daily demand against a baseline. All comparisons are strict.

    Pass a column instead of a constant to use a per-row threshold.
    """

    stock_limit: float | Column = 500.0
    baseline_gate: float | Column = 10.0
    change: float | Column = 0.30

    def needs_restock(self, demand: Column) -> Column:
        """Check whether demand exceeds ``stock_limit``."""
        return demand > self.stock_limit

    def is_spike(self, demand: Column, baseline: Column) -> Column:
        """Check for a relative increase over ``change`` from a baseline above ``baseline_gate``."""
        return (baseline > self.baseline_gate) & (
            relative_change(demand, baseline) > self.change
        )

    def is_drop(self, demand: Column, baseline: Column) -> Column:
        """Check for a relative decrease over ``change`` from a baseline above ``baseline_gate``."""
        return (baseline > self.baseline_gate) & (
            relative_change(demand, baseline) < -self.change
        )

    def classify(self, demand: Column, baseline: Column) -> Column:
        """Return the alert type. Restock takes precedence because stockouts matter most."""
        return (
            F.when(self.needs_restock(demand), RESTOCK)
            .when(self.is_spike(demand, baseline), SPIKE)
            .when(self.is_drop(demand, baseline), DROP)
            .otherwise(NORMAL)
        )


def demand_message(alert_type: Column, demand: Column, baseline: Column) -> Column:
    """Format a batch alert message, or null for normal demand. Drop percentages are negative."""
    pct_change = relative_change(demand, baseline) * 100
    return (
        F.when(alert_type == RESTOCK, F.format_string(MESSAGES[RESTOCK], demand))
        .when(alert_type == SPIKE, F.format_string(MESSAGES[SPIKE], pct_change))
        .when(alert_type == DROP, F.format_string(MESSAGES[DROP], pct_change))
    )


@dataclass(frozen=True)
class SurgeRule:
    """A surge is more than ``threshold`` units of one product in one store within one window."""

    threshold: int = 50
    window_seconds: int = 60
    slide_seconds: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")

    def window(self, event_time: str = "event_time") -> Column:
        """Return the sliding windows containing an event (start inclusive, end exclusive)."""
        return F.window(
            event_time,
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )

    def spanning(self, num_windows: int) -> "SurgeRule":
        """Return a rule whose windows each span ``num_windows`` consecutive windows of this one."""
        span_seconds = self.window_seconds + (num_windows - 1) * self.slide_seconds
        return SurgeRule(self.threshold, span_seconds, num_windows * self.slide_seconds)

    def first_to_close(self, event_time: str = "event_time") -> Column:
        """Return the tumbling window, one slide long, that contains an event.

        It is aligned to end at the same time as the event's earliest sliding window.
        """
        slide = self.slide_seconds
        offset = self.window_seconds % self.slide_seconds
        return F.window(
            event_time, f"{slide} seconds", f"{slide} seconds", f"{offset} seconds"
        )

    def is_surge(self, units_col: str) -> Column:
        """Check whether a total exceeds the threshold. A null total evaluates to false."""
        return F.coalesce(F.col(units_col) > self.threshold, F.lit(False))


def surge_message(units_col: Column | str) -> Column:
    """Format a real-time alert message."""
    return F.format_string(MESSAGES[REALTIME_SPIKE], units_col)
