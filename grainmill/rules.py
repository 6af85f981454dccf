"""Declarative alert rules. The four default rules are defined in the packaged `alert_rules.json`."""

import json
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.functions.clock import WindowSchedule
from grainmill.sources import files

ERROR_RATE_ALERT = "HighPredictionErrorRate"
EXPORTER_DOWN_ALERT = "ExporterDown"
LATENCY_ALERT = "HighPredictionLatencyP95"
TRAFFIC_DROP_ALERT = "InferenceTrafficDrop"

SIGNALS = ("rate", "latest", "quantile")
COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}


@dataclass(frozen=True)
class Rule:
    """An alert that fires once `signal` of `metric` has breached `threshold` for `hold_s` seconds.

    The signal is a counter's 'rate' or a gauge's 'latest' value per instance, or a histogram's
    'quantile' at `level` per job. If `job` is set, the rule applies only to that job.
    """

    alert: str
    signal: str
    metric: str
    comparison: str
    threshold: float
    hold_s: int
    severity: str
    summary: str
    level: float | None = None
    job: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ConfigurationError(
                f"{self.alert}: the signal must be one of {SIGNALS}"
            )
        if self.comparison not in COMPARISONS:
            raise ConfigurationError(
                f"{self.alert}: the comparison must be one of {list(COMPARISONS)}"
            )
        if self.signal == "quantile" and not 0 < (self.level or 0) < 1:
            raise ConfigurationError(
                f"{self.alert}: a quantile needs a level between 0 and 1"
            )
        if self.signal != "quantile" and self.level is not None:
            raise ConfigurationError(f"{self.alert}: only a quantile has a level")
        if self.hold_s < 0:
            raise ConfigurationError(f"{self.alert}: the hold cannot be negative")

    def watches(self) -> Column:
        """Return a predicate matching the jobs this rule applies to."""
        return F.lit(True) if self.job is None else F.col("job") == self.job

    def is_breached(self, value: Column) -> Column:
        """Return the alert condition, rounding `value` first so floating-point error cannot change the result."""
        return ~F.isnan(value) & COMPARISONS[self.comparison](
            F.round(value, 9), self.threshold
        )


@dataclass(frozen=True)
class RuleSet:
    """Rules that are evaluated together on one schedule."""

    schedule: WindowSchedule
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        names = [rule.alert for rule in self.rules]
        if not names or len(set(names)) < len(names):
            raise ConfigurationError(
                f"expected one or more rules with distinct names, got {names}"
            )
        if conflicts := [
            rule.metric
            for rule in self.rules
            if rule.signal == "rate" and rule.metric in self.histograms
        ]:
            raise ConfigurationError(
                f"a metric is either a counter or a histogram, but {conflicts[0]} is used as both"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "RuleSet":
        """Load a rule set from a JSON file, defaulting to the packaged rules."""
        default_file = resources.files("grainmill") / "alert_rules.json"
        text = (
            files.read_text(spark, path, "rule definition")
            if path
            else default_file.read_text("utf-8")
        )
        try:
            definition = json.loads(text)
            schedule = WindowSchedule(definition["step_s"], definition["window_s"])
            return cls(schedule, tuple(Rule(**rule) for rule in definition["rules"]))
        except (json.JSONDecodeError, KeyError, TypeError) as exc:
            raise ConfigurationError(
                f"invalid rule definition at {path}: {exc!r}"
            ) from exc

    def __getitem__(self, alert: str) -> Rule:
        for rule in self.rules:
            if rule.alert == alert:
                return rule
        raise ConfigurationError(f"there is no rule named {alert}")

    def only(self, *alerts: str) -> "RuleSet":
        """Return a rule set with only the named rules and the same schedule."""
        return RuleSet(self.schedule, tuple(self[alert] for alert in alerts))

    @property
    def metrics(self) -> list[str]:
        """Sorted names of the metrics used by the rules."""
        return sorted({rule.metric for rule in self.rules})

    @property
    def histograms(self) -> list[str]:
        """Sorted names of the histogram metrics used by quantile rules."""
        return sorted({rule.metric for rule in self.rules if rule.signal == "quantile"})

    @property
    def memory_s(self) -> int:
        """Lookback period, in seconds, within which samples can affect an alert's state."""
        step = self.schedule.step_s
        return self.schedule.window_s + step * math.ceil(
            max(rule.hold_s for rule in self.rules) / step
        )

    def by_alert(self, build_expr: Callable[[Rule], Column]) -> Column:
        """Return a column that evaluates `build_expr(rule)` for the rule named in each row's `alert` column."""
        return F.coalesce(
            *[
                F.when(F.col("alert") == rule.alert, build_expr(rule))
                for rule in self.rules
            ]
        )

    def attribute(self, name: str) -> Column:
        """Look up the field `name` on the rule named in each row's `alert` column."""
        return self.by_alert(lambda rule: F.lit(getattr(rule, name))).alias(name)

    def watches(self) -> Column:
        """Return a predicate matching the jobs that at least one rule applies to."""
        return reduce(operator.or_, map(Rule.watches, self.rules))
