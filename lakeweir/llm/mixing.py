"""Downsample and upsample documents so that each domain gets its target share of the tokens.

Domain membership is soft (a document can partly belong to several domains), so a per-domain rate lookup is not
enough. Instead, each document gets its own sampling rate, fitted by projected gradient descent on

    sum over domains of (expected tokens - target tokens)^2 / tokens available,  with 0 <= rate <= max_rate.

The rates stay on the executors. Each step runs one aggregation that collects one value per domain to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from lakeweir.llm.corpus import join_annotations, places, materialize_stage
from lakeweir.llm.domains import DomainClassifier
from lakeweir.storage import LoopCheckpointer

_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: relative ``weights`` by domain, and output ``size`` as a multiple of the input token count.

    ``max_rate`` caps the expected number of copies of a document. Fitting stops when no domain's token count
    changes by more than ``tolerance`` times the target total in one step, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 8.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < float("inf") for value in (*self.weights.values(), self.size)
        ):
            raise ValueError("Weights and size must be finite and not negative")


def plan_mixture(
    docs: DataFrame,
    domain_labels: DataFrame,
    config: MixtureConfig,
    examples_per_domain: int = 1000,
) -> DataFrame:
    """Add ``n_tokens``, the ``posterior`` by domain, the fitted sampling ``rate`` and the number of ``copies``.

    ``domain_labels`` maps some ``doc_id``s to a ``domain``; the classifier trains on at most
    ``examples_per_domain`` of each. Tokens are words. ``copies`` is the rate stochastically rounded using a
    hash of ``doc_id``, so it is unbiased and deterministic across runs.

    The weight of a domain without examples is redistributed to the others. If no weight remains, every document
    with words has rate 1. Infeasible targets are approximated as closely as ``max_rate`` allows. A text without
    words has rate 0. A row with a null ``doc_id`` gets one copy and nulls in the other added columns.
    """
    classifier = DomainClassifier.fit(
        docs, domain_labels, sorted(config.weights), examples_per_domain
    )
    weights = [config.weights[domain] for domain in classifier.domains]
    rates = fit_rates(materialize_stage(classifier.predict(docs)), weights, config)
    uniform_draw = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 32) / 2**32
    plan = rates.select(
        "doc_id",
        (col("tokens") / col("rows")).cast("long").alias("n_tokens"),
        map_from_arrays(
            lit(classifier.domains).cast("array<string>"), "posterior"
        ).alias("posterior"),
        "rate",
        floor(col("rate") + uniform_draw).alias("copies"),
    )
    return join_annotations(docs, plan).withColumn("copies", coalesce("copies", lit(1)))


def apply_mixture(plan: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows, with a zero-based ``copy`` index."""
    return plan.withColumn("copy", explode(places(col("copies").cast("int"))))


def fit_rates(
    memberships: DataFrame, weights: Sequence[float], config: MixtureConfig
) -> DataFrame:
    """Fit a sampling ``rate`` for each row of ``tokens`` and ``posterior`` to match the target domain weights.

    Dividing each document's gradient by its token count makes the problem's largest curvature exactly 1, so a
    unit step is always stable, and converges in one step for hard memberships. Nesterov momentum speeds up
    convergence for soft memberships, at no extra cost since the totals are linear in the rates.
    """
    has_tokens = (col("tokens") > 0).cast("double")
    rates = memberships.withColumns({"rate": has_tokens, "previous_rate": has_tokens})
    if sum(weights) == 0:
        return rates.drop("previous_rate")
    available_tokens = previous_tokens = current_tokens = expected_tokens(
        rates, len(weights)
    )
    target_total = config.size * sum(available_tokens)
    targets = [target_total * weight / sum(weights) for weight in weights]

    checkpointer = LoopCheckpointer(memberships.sparkSession)
    for step in range(1, config.max_steps + 1):
        momentum = (step - 1) / (step + 2)
        lookahead_tokens = [
            curr + momentum * (curr - prev)
            for curr, prev in zip(current_tokens, previous_tokens)
        ]
        residuals = [
            (target - tokens) / available
            for target, tokens, available in zip(
                targets, lookahead_tokens, available_tokens
            )
        ]
        rate = col("rate")
        updated_rate = (
            rate
            + momentum * (rate - col("previous_rate"))
            + has_tokens * _posterior_weighted_sum(residuals)
        )
        projected_rate = least(greatest(updated_rate, lit(0.0)), lit(config.max_rate))
        rates = rates.withColumns({"rate": projected_rate, "previous_rate": rate})
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = checkpointer.save(rates)
        previous_tokens, current_tokens = current_tokens, expected_tokens(
            rates, len(weights)
        )
        if all(
            abs(curr - prev) <= config.tolerance * target_total
            for curr, prev in zip(current_tokens, previous_tokens)
        ):
            break
    return rates.drop("previous_rate")


def expected_tokens(rates: DataFrame, num_domains: int) -> list[float]:
    """Return the expected token count per domain when sampling at the given rates."""
    sampled_tokens = col("rate") * col("tokens")
    return list(
        rates.agg(
            *[F.sum(sampled_tokens * col("posterior")[i]) for i in range(num_domains)]
        ).first()
    )


def _posterior_weighted_sum(values: Sequence[float]) -> Column:
    return sum(col("posterior")[i] * value for i, value in enumerate(values))
