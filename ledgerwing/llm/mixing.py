"""Resample a corpus to target domain weights, where a document may belong to several domains.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * t * p[k]`` tokens to domain ``k``. The rates minimise the squared errors between domain totals
and their targets, each divided by the domain's available tokens, subject to ``0 <= r <= max_rate``.
"""

import logging
import math
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.domains import DomainClassifier, domain_posteriors, row_key
from ledgerwing.llm.expressions import carried
from ledgerwing.llm.joins import lookup_join
from ledgerwing.llm.sampling import uniform
from ledgerwing.sources.workspace import checkpoint

log = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 10
MAX_STEP_SIZE = 50.0


@dataclass(frozen=True)
class MixtureConfig:
    """Target token shares per domain and optimiser settings.

    ``weights`` are normalised over the domains that are known to the classifier and have tokens;
    all other domains get a target of 0. ``total_tokens`` defaults to the corpus size, capped by
    what the scarcest domain allows at ``max_rate``. Fitting stops when a step of size 1 changes
    no domain total by more than ``tolerance`` times the overall target, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        values = *self.weights.values(), self.total_tokens or 0, self.max_rate
        if not all(0 <= value < math.inf for value in values) or not any(
            self.weights.values()
        ):
            raise ValueError(
                f"Expected finite amounts, none negative, and some weight: {self}"
            )

    def targets(
        self, domains: list[str | None], available_tokens: list[float]
    ) -> list[float]:
        """Return target tokens per domain, or ``available_tokens`` if no weighted domain has any."""
        weights = [
            self.weights.get(name, 0) * (count >= 1)
            for name, count in zip(domains, available_tokens)
        ]
        if not any(weights):
            return available_tokens
        shares = [weight / sum(weights) for weight in weights]
        max_total = min(
            self.max_rate * count / share
            for count, share in zip(available_tokens, shares)
            if share
        )
        total = (
            min(sum(available_tokens), max_total)
            if self.total_tokens is None
            else self.total_tokens
        )
        if max_total < (self.total_tokens or sum(available_tokens) / 10):
            log.warning(
                "A scarce domain allows these shares for only %.0f tokens", max_total
            )
        return [share * total for share in shares]


def compute_mixture_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``domain``, ``posteriors``, ``rate`` and ``copies`` per input row.

    Tokens are words. ``domain`` is the most likely domain, with ties broken by classifier order.
    ``copies`` is the rate stochastically rounded using a row hash, so it is unbiased and stable
    across task retries. Null or empty text gets rate 0. Duplicate rows are all counted and get the
    same result. Empty input yields empty output. Only ``doc_id`` and ``text`` are read.
    """
    domain_names = F.array(*(F.lit(name).cast("string") for name in classifier.domains))
    argmax_pos = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    domain = F.element_at(domain_names, argmax_pos).alias("domain")
    rates_df = _fit_sampling_rates(docs, classifier, mixture)
    exploded_df = rates_df.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded_df.select(
        "key.doc_id", "n_tokens", domain, "posteriors", "rate", "copies"
    )


def resample_to_mixture(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Emit each row ``copies`` times (see ``compute_mixture_rates``), preserving all columns."""
    copies_df = (
        _fit_sampling_rates(docs, classifier, mixture)
        .filter("copies > 0")
        .select("key", "copies")
    )
    joined_df = lookup_join(
        docs.select(row_key(), carried(docs.columns)), copies_df, ["key"]
    )
    return joined_df.select(F.inline(F.array_repeat("carried", F.col("copies"))))


def _fit_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    posteriors_df = checkpoint(domain_posteriors(docs, classifier))
    rounding_noise = uniform("key", F.lit(mixture.seed))
    rates_df = _run_gradient_descent(posteriors_df, classifier.domains, mixture)
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + rounding_noise).cast("int")
    )


def _run_gradient_descent(
    posteriors_df: DataFrame, domains: list[str | None], mixture: MixtureConfig
) -> DataFrame:
    """Run projected gradient descent from rate 1, aggregating the domain totals once per step.

    Under a token-weighted distance between rates, a document's gradient is the dot product of its
    posteriors and the domain residuals relative to available tokens, and a step of size 1 never
    increases the loss. The curvature observed in one step sets the next step size (Barzilai and
    Borwein). A larger step is rejected if its loss exceeds the maximum of the last few losses.
    """
    rate = F.col("rate")
    posteriors = F.col("posteriors")
    tokens = F.col("n_tokens") * F.col("n_rows")
    max_rate = F.when(tokens > 0, float(mixture.max_rate)).otherwise(0.0)

    def compute_step_stats(df: DataFrame) -> list[float]:
        """Return the squared norm of the last step, followed by the expected tokens per domain."""
        step_norm_sq = F.sum(tokens * F.pow(rate - F.col("before"), 2))
        domain_sums = (
            F.sum(rate * tokens * posteriors[k]) for k in range(len(domains))
        )
        return [total or 0.0 for total in df.agg(step_norm_sq, *domain_sums).first()]

    def squared_distance(left: list[float], right: list[float]) -> float:
        return sum(
            (a - b) ** 2 / count
            for a, b, count in zip(left, right, available_tokens)
            if count
        )

    rates_df = posteriors_df.withColumns({"rate": F.lit(1.0), "before": F.lit(1.0)})
    totals = available_tokens = compute_step_stats(rates_df)[1:]
    targets = mixture.targets(domains, available_tokens)
    step_size, recent_losses = 1.0, deque(maxlen=5)
    for step in range(1, mixture.max_steps + 1):
        if step % STEPS_PER_CHECKPOINT == 0:
            rates_df = checkpoint(rates_df)
        residuals = [
            (total - target) / (count or 1)
            for total, target, count in zip(totals, targets, available_tokens)
        ]
        updated_rate = rate - sum(
            posteriors[k] * (step_size * residual)
            for k, residual in enumerate(residuals)
        )
        projected_rate = F.least(F.greatest(updated_rate, F.lit(0.0)), max_rate)
        candidate_df = rates_df.withColumns({"rate": projected_rate, "before": rate})
        step_norm_sq, *candidate_totals = compute_step_stats(candidate_df)
        if step_size > 1 and squared_distance(candidate_totals, targets) > max(
            recent_losses
        ):
            step_size = 1.0
            continue
        rates_df, prev_totals, totals = candidate_df, totals, candidate_totals
        max_change = (
            max(abs(total - prev) for total, prev in zip(totals, prev_totals))
            / step_size
        )
        if max_change <= mixture.tolerance * sum(targets):
            break
        recent_losses.append(squared_distance(totals, targets))
        step_size = min(
            max(step_norm_sq / squared_distance(prev_totals, totals), 1.0),
            MAX_STEP_SIZE,
        )
    log.info(
        "Domains %s: tokens expected %s for the targets %s", domains, totals, targets
    )
    return rates_df.drop("before")
