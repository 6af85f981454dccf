"""Pure Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from tests.support import read_input, to_records

EPOCH = datetime(1970, 1, 1)
TICK = timedelta(seconds=30)
NOT_JSON = object()


def read_unique_records(data_dir: str, table: str, key: str) -> list[dict]:
    """Read the rows of an input table, deduplicated by `key`."""
    return list(
        {row[key]: row for row in to_records(read_input(data_dir, table))}.values()
    )


def ticks_covering(timestamp: datetime) -> list[datetime]:
    """Return the ten ticks whose five-minute windows contain the timestamp."""
    first_tick = timestamp + (EPOCH - timestamp) % TICK
    return [first_tick + i * TICK for i in range(10)]


def parse_strict_json(text: str | None) -> Any:
    """Parse JSON, returning `NOT_JSON` for invalid input, including NaN and Infinity literals."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return NOT_JSON


class ValidationResult(NamedTuple):
    """The parsed feature rows of a scoring request, or the reason it was rejected."""

    request: dict
    bundle: dict | None
    reason: str | None = None
    first_bad_row: int | None = None
    origin: str | None = None
    rows: tuple[list[float], ...] = ()

    def scores(self) -> list[float]:
        return [
            self.bundle["intercept"] + math.sumprod(row, self.bundle["weights"])
            for row in self.rows
        ]

    def probabilities(self) -> list[float]:
        return [(1 + math.tanh(score / 2)) / 2 for score in self.scores()]

    def predictions(self) -> list[str]:
        return [self.bundle["classes"][score > 0] for score in self.scores()]


def _is_valid_row(row: Any) -> bool:
    return (
        isinstance(row, list)
        and len(row) == 7
        and all(type(x) in (int, float) and math.isfinite(x) for x in row)
    )


def _validate_request(request: dict, bundle: dict | None) -> ValidationResult:
    if bundle is None:
        return ValidationResult(request, bundle, "unknown_bundle")
    body = parse_strict_json(request["body"]) or {}
    if body is NOT_JSON:
        return ValidationResult(request, bundle, "not_json")
    if not isinstance(body, dict):
        return ValidationResult(request, bundle, "bad_structure")

    if body.get("instances") is not None:
        origin, rows = "instances", body["instances"]
    elif "dataframe_split" in body:
        split = body["dataframe_split"]
        origin, rows = "dataframe_split", (
            split.get("data") if isinstance(split, dict) else None
        )
    else:
        origin, rows = "fallback", bundle["fallback_rows"]

    if not isinstance(rows, list):
        return ValidationResult(request, bundle, "bad_structure")
    if not rows:
        return ValidationResult(request, bundle, "no_rows")
    if invalid_indices := [i for i, row in enumerate(rows) if not _is_valid_row(row)]:
        return ValidationResult(request, bundle, "bad_row", invalid_indices[0])
    return ValidationResult(
        request,
        bundle,
        origin=origin,
        rows=tuple([float(x) for x in row] for row in rows),
    )


def validate_requests(data_dir: str) -> dict[int, ValidationResult]:
    """Return the validation result of each request, keyed by request ID."""
    bundles = {
        row["bundle_id"]: row
        for row in to_records(read_input(data_dir, "model_bundles"))
    }
    requests = read_unique_records(data_dir, "scoring_requests", "request_id")
    return {
        request["request_id"]: _validate_request(
            request, bundles.get(request["bundle_id"])
        )
        for request in requests
    }


def expected_responses(data_dir: str) -> list[tuple]:
    """Return the expected status, row count, predictions and probabilities for each request."""
    return [
        (
            (request_id, 500, 0, None, None)
            if result.reason
            else (
                request_id,
                200,
                len(result.rows),
                result.predictions(),
                result.probabilities(),
            )
        )
        for request_id, result in validate_requests(data_dir).items()
    ]


def request_alert_states(data_dir: str) -> list[tuple]:
    """Return traffic metrics and the error rate alert state for each window that contains a request."""
    windows = defaultdict(list)
    for result in validate_requests(data_dir).values():
        for tick in ticks_covering(result.request["received_at"]):
            windows[result.request["job"], result.request["instance"], tick].append(
                result
            )
    rows, active_since = [], {}
    for (job, instance, tick), results in sorted(
        windows.items(), key=lambda item: item[0]
    ):
        n_errors = sum(bool(r.reason) for r in results)
        state = "inactive"
        start = None
        if n_errors > 30:
            start = active_since[job, instance, tick] = active_since.get(
                (job, instance, tick - TICK), tick
            )
            state = "firing" if tick - start >= timedelta(minutes=2) else "pending"
        n_scored_rows = sum(len(r.rows) for r in results)
        rows.append(
            (
                job,
                instance,
                tick,
                len(results),
                n_errors,
                n_scored_rows,
                n_errors / 300,
                state,
                start,
            )
        )
    return rows


_LABEL = re.compile(r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\["\\n])*)"(?:,(?!\Z)|\Z)')
_LINE = re.compile(
    r"([a-zA-Z_:][\w:]*)(?:\{(.*)\})? ([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)",
    re.ASCII,
)


def _parse_sample(line: str) -> tuple[str, dict, float] | None:
    if not (line_match := _LINE.fullmatch(line)):
        return None
    labels, remaining = {}, line_match[2] or ""
    while remaining:
        label_match = _LABEL.match(remaining)
        if not label_match or label_match[1] in labels:
            return None
        labels[label_match[1]] = re.sub(
            r"\\(.)",
            lambda escape: "\n" if escape[1] == "n" else escape[1],
            label_match[2],
        )
        remaining = remaining[label_match.end() :]
    return line_match[1], labels, float(line_match[3])


def scraped_samples(data_dir: str) -> list[tuple]:
    """Return the samples of each scrape, including its `up` sample."""
    rows = []
    for page in read_unique_records(data_dir, "scrape_pages", "scrape_id"):
        lines = enumerate((page["body"] or "").split("\n"), start=1)
        samples = {
            line_no: _parse_sample(line)
            for line_no, line in lines
            if line and line[0] != "#"
        }
        is_up = (
            page["http_status"] == 200
            and page["body"] is not None
            and all(samples.values())
        )
        for line_no, sample in (
            {0: ("up", {}, float(is_up))} | (samples if is_up else {})
        ).items():
            rows.append(
                (
                    page["scrape_id"],
                    line_no,
                    page["job"],
                    page["instance"],
                    page["scraped_at"],
                    *sample,
                )
            )
    return rows


def _parse_time(text: Any) -> datetime | None:
    if not (
        isinstance(text, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text)
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def alert_occurrences(data_dir: str) -> list[tuple]:
    """Return one row per alert occurrence reported in the webhook posts."""
    events_by_occurrence = defaultdict(list)
    for post in to_records(read_input(data_dir, "webhook_posts")):
        match parse_strict_json(post["body"]):
            case {"alerts": list(alerts)}:
                pass
            case _:
                continue
        for alert in alerts:
            match alert:
                case {
                    "status": "firing" | "resolved",
                    "labels": {"alertname": str(name)} as labels,
                }:
                    target = [
                        value if isinstance(value := labels.get(key), str) else ""
                        for key in ("job", "instance")
                    ]
                    if start := _parse_time(alert.get("startsAt")):
                        events_by_occurrence[name, *target, start].append((post, alert))
    rows = []
    for occurrence, events in events_by_occurrence.items():
        post_counts = [
            len({p["post_id"] for p, a in events if a["status"] == status})
            for status in ("firing", "resolved")
        ]
        end_times = [
            _parse_time(alert.get("endsAt"))
            for _, alert in events
            if alert["status"] == "resolved"
        ]
        end = max(filter(None, end_times), default=None)
        duration = end and int((end - occurrence[-1]).total_seconds())
        rows.append(
            (
                *occurrence,
                *post_counts,
                min(post["received_at"] for post, _ in events),
                end,
                duration,
            )
        )
    return rows


def is_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    """Return whether a quantile estimate is within the allowed rank error."""
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def read_measured_calls(data_dir: str) -> list[dict]:
    """Read the deduplicated calls that have a finite, non-negative latency."""
    calls = read_unique_records(data_dir, "serving_log", "call_id")
    return [
        call
        for call in calls
        if call["latency_s"] is not None and 0 <= call["latency_s"] < math.inf
    ]
