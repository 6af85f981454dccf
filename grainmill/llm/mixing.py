"""Mixing a corpus to target weights of domains that documents belong to only in part.

A document with n tokens, posteriors p and rate r is expected to give r * n * p[d] tokens to domain d. The rates
minimize the squared gaps between these totals and the targets, each relative to its domain's supply, under
0 <= r <= max_rate. They are fitted by accelerated projected gradient: the rates stay in a distributed table,
and each step is one aggregation that collects one number per domain. All of it is built-in SQL.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import DOCUMENT_KEY, join_derived_columns, store
from grainmill.llm.domains import DomainClassifier

log = logging.getLogger(__name__)

MAX_STEPS = 100
STEPS_PER_TABLE = 10
# Fitting stops when no domain's total moves by more than this share of all wanted tokens.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class Mixture:
    """Fitted `rates` per document, and the `expected_tokens` that they give each domain."""

    rates: DataFrame
    expected_tokens: dict[str | None, float]

    def resample(self, documents: DataFrame) -> DataFrame:
        """Each row as often as its `n_copies` says, with its `rate` and a `copy_no` from 1.

        Other columns pass through, unless a result column has their name.
        """
        drawn = self.rates.filter("n_copies > 0").select(
            *DOCUMENT_KEY, "rate", "n_copies"
        )
        chosen = join_derived_columns(
            documents,
            drawn,
            lambda found: {"rate": found["rate"], "copy_no": found["n_copies"]},
        )
        return chosen.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copy_no")))


def _domain_tokens(state: DataFrame, rate: Column, n_domains: int) -> list[float]:
    tokens = rate * F.col("n_rows") * F.col("n_tokens")
    totals = (
        F.coalesce(F.sum(tokens * F.col("posteriors")[number]), F.lit(0.0))
        for number in range(n_domains)
    )
    return state.agg(F.array(*totals)).first()[0]


def _optimize_rates(
    state: DataFrame, supply: list[float], wanted: list[float], max_rate: float
) -> tuple[DataFrame, list]:
    """Improve even rates until the totals settle. Dividing the gaps by the supply makes a step of 1 safe."""
    even = min(sum(wanted) / sum(supply), max_rate)
    state = state.withColumns({"rate": F.lit(even), "previous": F.lit(even)})
    totals = before = [even * tokens for tokens in supply]
    for step in range(MAX_STEPS):
        momentum = step / (step + 3)
        gaps = [
            (total + momentum * (total - last) - target) / tokens if tokens else 0.0
            for total, last, target, tokens in zip(
                totals, before, wanted, supply, strict=True
            )
        ]
        gradient = sum(
            F.col("posteriors")[number] * gap for number, gap in enumerate(gaps)
        )
        moved = (
            F.col("rate") + momentum * (F.col("rate") - F.col("previous")) - gradient
        )
        projected = F.least(F.greatest(moved, F.lit(0.0)), F.lit(max_rate))
        state = state.withColumns({"rate": projected, "previous": F.col("rate")})
        if (step + 1) % STEPS_PER_TABLE == 0:
            state = store(state)
        earlier, before, totals = (
            before,
            totals,
            _domain_tokens(state, F.col("rate"), len(supply)),
        )
        # Two steps are compared, because with momentum the totals also stand still where they turn.
        moves = [
            max(three) - min(three)
            for three in zip(totals, before, earlier, strict=True)
        ]
        if max(moves) <= TOLERANCE * sum(wanted):
            break
    else:
        log.warning("mixing rates were still moving after %d steps", MAX_STEPS)
    return state, totals


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Fit rates that give `token_share` times the corpus's tokens, split over domains as the `targets` weigh them.

    `rates` has per document `doc_id`, `text_hash`, `n_tokens`, `posteriors`, the likeliest `domain` (the first of
    tied ones), the `rate`, and `n_copies`: the rate rounded up or down by a hash of the document and the `seed`.
    Repeated rows share one rate and each count towards the totals; ids may be null. Texts without words weigh
    nothing and get the rate of an average document. Targets that the classifier doesn't know are left out, and
    those that `max_rate` puts out of reach are approached. With nothing to aim at, all rates are equal. Other
    columns are ignored, long texts count in full, and an empty table gives no rates.
    """
    if not all(
        0 <= value < math.inf for value in (*targets.values(), token_share, max_rate)
    ):
        raise ConfigurationError(
            "target weights, token_share and max_rate must be finite and not negative"
        )
    state = store(classifier.memberships(documents))
    supply = _domain_tokens(state, F.lit(1.0), len(classifier.domains))
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    if sum(supply) and sum(weights):
        wanted = [
            token_share * sum(supply) * weight / sum(weights) for weight in weights
        ]
        state, totals = _optimize_rates(state, supply, wanted, max_rate)
    else:
        even = float(min(token_share, max_rate))
        state = state.withColumn("rate", F.lit(even))
        totals = [even * tokens for tokens in supply]

    likeliest = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    chance = F.pmod(F.xxhash64(*DOCUMENT_KEY, F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    rates = state.select(
        *DOCUMENT_KEY,
        "n_tokens",
        "posteriors",
        F.get(F.lit(classifier.domains).cast("array<string>"), likeliest).alias(
            "domain"
        ),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("n_copies"),
    )
    return Mixture(rates, dict(zip(classifier.domains, totals, strict=True)))
