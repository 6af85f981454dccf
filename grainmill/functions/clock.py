"""Evaluation ticks over UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

# Upper bound on how far a timestamp can precede the epoch, in seconds.
_ALL_HISTORY_S = 10**11


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the epoch. Casting to a zoned timestamp would shift times in a DST gap."""
    return (
        (_column(timestamp) - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the epoch to a timestamp. Inverse of `epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to the timestamp."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def period_index(
    timestamp: Column | str, period_s: int, offset_micros: int = 0
) -> Column:
    """Return the number of whole `period_s`-second periods since the epoch plus `offset_micros`."""
    # Shift the origin far before the epoch so that the truncating cast and division always round down.
    shift_periods = _ALL_HISTORY_S // period_s
    origin = from_epoch_micros(
        F.lit(offset_micros - shift_periods * period_s * MICROS_PER_SECOND)
    )
    return (
        F.call_function(
            "div", (_column(timestamp) - origin).cast("long"), F.lit(period_s)
        )
        - shift_periods
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return period_index(timestamp, SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return from_epoch_micros(hour.cast("long") * (SECONDS_PER_HOUR * MICROS_PER_SECOND))


@dataclass(frozen=True)
class WindowSchedule:
    """Sliding windows covering (tick - window, tick], with a tick every `step_s` seconds since the epoch.

    Operators identify ticks by the integer column `tick_no`. The step that ends at a tick is
    its *pane*, and each window spans `panes` steps.
    """

    step_s: int = 30
    window_s: int = 300

    def __post_init__(self) -> None:
        if self.step_s <= 0 or self.window_s <= 0 or self.window_s % self.step_s:
            raise ConfigurationError(
                f"the window must be a positive multiple of the step: {self}"
            )

    @property
    def panes(self) -> int:
        """Number of steps per window."""
        return self.window_s // self.step_s

    @property
    def step_micros(self) -> int:
        """Length of a step in microseconds."""
        return self.step_s * MICROS_PER_SECOND

    def tick_of(self, timestamp: Column | str) -> Column:
        """Return the tick whose pane contains the timestamp."""
        return period_index(timestamp, self.step_s, offset_micros=1 - self.step_micros)

    def time_of(self, tick_no: Column | str = "tick_no") -> Column:
        """Return the timestamp of a tick."""
        return from_epoch_micros(_column(tick_no).cast("long") * self.step_micros)

    def hour_of(self, tick_no: int) -> int:
        """Return the epoch hour that contains a tick."""
        return tick_no * self.step_s // SECONDS_PER_HOUR

    def hours_of(self, ticks: Iterable[int], margin: int = 0) -> set[int]:
        """Return the epoch hours covering the given ticks and `margin` ticks on either side of each."""
        return {
            hour
            for tick in ticks
            for hour in range(
                self.hour_of(tick - margin), self.hour_of(tick + margin) + 1
            )
        }


EVALUATION_SCHEDULE = WindowSchedule(step_s=30, window_s=300)
SCRAPE_INTERVAL_S = 5
