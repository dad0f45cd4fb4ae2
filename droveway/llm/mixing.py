"""Resample a corpus to target domain weights under soft domain assignments, in pure Spark SQL.

A document sampled at rate ``r`` adds ``r * n_tokens * posterior`` expected tokens to each domain. Rates are fitted by
projected gradient descent to minimise the squared errors between those totals and the targets, each divided by the
domain's size. Scaled by a document's token count, the gradient is its posterior-weighted mean of the domains' relative
errors, and a step size of 1 never overshoots. Each step is one aggregation over a narrow table that returns one value
per domain; no domain or source is ever shuffled into a single task.
"""

import logging
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.frames.scratch import as_parquet
from droveway.llm.domains import DomainModel, predict_domains
from droveway.llm.expressions import uniform, row_as_struct

logger = logging.getLogger(__name__)

# The rate expression grows with each step, so it is materialised after this many steps to keep the plan small.
_CHECKPOINT_INTERVAL = 8


class Mixture(NamedTuple):
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors`` in the order of ``domains``, ``rate`` and ``copies``,
    which is the rate after unbiased stochastic rounding. ``converged`` is false if gradient descent hit the
    step limit while the totals were still changing.
    """

    rates: DataFrame
    domains: list[str]
    target_tokens: list[float]
    expected_tokens: list[float]
    converged: bool = True


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
    keep_unlisted: bool = False,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that split ``budget`` times the corpus's tokens across domains by ``weights``.

    A domain with no weight has a target of zero or, with ``keep_unlisted``, keeps its current share of the tokens, and
    the weights divide the remainder. Weights for domains not in the model are ignored. An infeasible target is
    approached as closely as the rates allow. Descent stops once no total changes by more than ``tolerance`` times the
    token budget. If no known domain has a weight or no text has any words, every document keeps the uniform rate
    ``min(budget, max_rate)``. Documents with equal posteriors get equal rates, and empty input gives no rates. See
    ``predict_domains`` for how null texts and duplicate rows are handled.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), budget, max_rate)
    ):
        raise ValueError(
            "Weights, budget and max_rate must be finite and not negative."
        )
    domains = model.domains
    posteriors_df = as_parquet(predict_domains(docs, model))
    uniform_rate = float(min(budget, max_rate))
    sizes = _domain_tokens(posteriors_df, F.lit(1.0), len(domains))
    rate, expected = F.lit(uniform_rate), [uniform_rate * size for size in sizes]

    total_weight = sum(weights.get(domain, 0) for domain in domains)
    token_budget = budget * sum(sizes)
    unlisted_targets = {
        domain: budget * size
        for domain, size in zip(domains, sizes)
        if keep_unlisted and domain not in weights
    }
    tokens_per_weight = (token_budget - sum(unlisted_targets.values())) / (
        total_weight or 1
    )
    allocations = [
        unlisted_targets.get(domain, tokens_per_weight * weights.get(domain, 0))
        for domain in domains
    ]
    targets = allocations if total_weight else expected
    converged = True
    for step in range(1, max_steps + 1):
        if math.dist(expected, targets) <= tolerance * token_budget:
            break
        relative_errors = [
            (current - target) / size if size else 0.0
            for current, target, size in zip(expected, targets, sizes)
        ]
        gradient = sum(
            F.col("posteriors")[i] * error for i, error in enumerate(relative_errors)
        )
        rate = F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))
        if step % _CHECKPOINT_INTERVAL == 0:
            posteriors_df = as_parquet(posteriors_df.withColumn("rate", rate))
            rate = F.col("rate")
        previous, expected = expected, _domain_tokens(posteriors_df, rate, len(domains))
        if math.dist(previous, expected) <= tolerance * token_budget:
            break
    else:
        converged = math.dist(expected, targets) <= tolerance * token_budget
    if not converged:
        logger.warning("The mixing rates were still moving after %d steps.", max_steps)

    copies = F.floor(F.col("rate") + uniform("doc_id", F.lit(seed))).cast("int")
    rates_df = posteriors_df.withColumn("rate", rate).withColumn("copies", copies)
    return Mixture(rates_df, domains, targets, expected, converged)


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, unchanged, by the mixture's ``copies`` for its ``doc_id``.

    The join on ``doc_id`` is null-safe, rows with the same id get the same number of copies, and empty input gives no rows.
    """
    copies_df = mixture.rates.filter("copies > 0").select(
        F.col("doc_id").alias("drawn_id"), "copies"
    )
    joined_df = docs.select("doc_id", row_as_struct()).join(
        copies_df.hint("shuffle_hash"), F.expr("doc_id <=> drawn_id")
    )
    return joined_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _domain_tokens(
    posteriors_df: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    if not num_domains:
        return []
    weighted_df = posteriors_df.select(
        "posteriors", (rate * F.col("n_tokens")).alias("tokens")
    )
    totals = weighted_df.agg(
        *(F.sum(F.col("tokens") * F.col("posteriors")[i]) for i in range(num_domains))
    ).first()
    return [total or 0.0 for total in totals]
