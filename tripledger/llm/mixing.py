"""Sample a corpus to match target token shares by source, language and topic.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), keeps one factor per category
and rescales the factors one dimension at a time until every marginal matches its target. A
document's sampling probability is the product of its three factors. It is capped at 1 within each
iteration, so that other cells compensate for a cell that is already fully sampled.
"""

import functools
import logging
import operator
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import unit_hash
from tripledger.llm.topics import fit_topics, compute_text_profile
from tripledger.operators.skew import salted_join
from tripledger.sources.folders import materialize, temporary_table

logger = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
# Limits for raking cells in memory and for inlining factors as query literals.
# Above them, the data stays in DataFrames and is joined, with the same result.
_CELLS_IN_MEMORY = 1 << 18
_MAX_LITERAL_FACTORS = 256
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9
_UNMET_TARGETS_MESSAGE = "the targets cannot all be met; a share is off by %.2g"

Targets = Mapping[str, Mapping[str, float]]
# Maps each dimension to a DataFrame with one row per `category`.
Marginals = dict[str, DataFrame]


def _category(value: Column, target_shares: Mapping[str, float] | None) -> Column:
    """Build the category key. Nulls and values absent from explicit targets get an empty key."""
    value = value.cast("string")
    label = (
        value
        if target_shares is None
        else F.when(value.isin(list(target_shares)), value)
    )
    return F.coalesce(F.concat(F.lit("="), label), F.lit(""))


def _compute_marginal(
    cells: DataFrame,
    column: str,
    target_shares: Mapping[str, float] | None,
    smoothing: float,
) -> DataFrame:
    """Compute each category's token `supply` and `weight` (target share or smoothed supply)."""
    supply_df = cells.groupBy(F.col(column).alias("category")).agg(
        F.sum("tokens").alias("supply")
    )
    if target_shares is None:
        return supply_df.withColumn("weight", F.pow("supply", F.lit(smoothing)))
    shares = {"": 1 - sum(target_shares.values())} | {
        f"={value}": share for value, share in target_shares.items()
    }
    weights = F.lit(
        [float(share) if share > _TOLERANCE else 0.0 for share in shares.values()]
    )
    position = F.array_position(F.lit(list(shares)), F.col("category")).cast("int")
    return supply_df.withColumn("weight", weights[position - 1])


def _with_quotas(
    marginals: Marginals, requested_tokens: float, max_shortfalls: Mapping[str, float]
) -> tuple[float, Marginals]:
    """Return the feasible token budget and the marginals with each category's `quota` of it.

    A quota is the weight times a scale, capped at the category's supply. The budget is at most
    `requested_tokens`, and is capped where the exhausted categories' share of a dimension's weight
    would exceed that dimension's maximum shortfall.
    """
    budget, curves = requested_tokens, {}
    for dim, marginal in marginals.items():
        # Equal supplies are exhausted at the same scale, so n tokens give at most sqrt(2n) rows.
        breakpoints = marginal.filter("weight > 0").groupBy(
            F.expr("supply / weight AS scale")
        )
        breakpoints = breakpoints.sum("supply", "weight").toArrow().sort_by("scale")
        scales, supplies, weights = (
            np.append(0, column) for column in breakpoints.columns
        )
        cum_weights = np.cumsum(weights)
        sizes = np.cumsum(supplies) + scales * (cum_weights[-1] - cum_weights)
        budget = min(
            budget,
            sizes[np.argmax(cum_weights > max_shortfalls[dim] * cum_weights[-1])],
        )
        curves[dim] = sizes, scales
    if budget < requested_tokens * (1 - _TOLERANCE):
        logger.warning(
            "scarce values limit the mix to %.0f of %.0f tokens",
            budget,
            requested_tokens,
        )
    quotas = {}
    for dim, (sizes, scales) in curves.items():
        if np.any(sizes[1:] < budget * (1 - _TOLERANCE)):
            logger.warning(
                "the scarcest values of %s are kept whole but miss their target", dim
            )
        quota = F.least(
            "supply", F.col("weight") * float(np.interp(budget, sizes, scales))
        )
        quotas[dim] = marginals[dim].withColumn("quota", quota).drop("weight")
    return float(budget), quotas


def rake(
    cells: Sequence[np.ndarray],
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    keep_share: float,
    max_iterations: int = _MAX_ITERATIONS,
    tolerance: float = _TOLERANCE,
) -> list[np.ndarray]:
    """Fit each dimension's category factors, given the cells' category indices and token counts.

    Less than `keep_share` of the tokens is kept if a category has too few to fill its share.
    If the targets conflict, logs a warning and returns the factors from the last iteration.
    """
    supplies = [
        np.bincount(codes, tokens, len(target)) for codes, target in zip(cells, shares)
    ]
    shares = [
        np.where((s > 0) & (t > tolerance), t, 0) for s, t in zip(supplies, shares)
    ]
    if not all(target.any() for target in shares):
        return [np.zeros(len(target)) for target in shares]
    shares = [target / target.sum() for target in shares]
    limits = (np.min(s[t > 0] / t[t > 0]) for s, t in zip(supplies, shares))
    budget = min(keep_share * tokens.sum(), *limits)

    # Start fully sampled categories at the maximum factor, since they converge to it only slowly.
    saturated = [t * budget > s * (1 - tolerance) for s, t in zip(supplies, shares)]
    factors = [
        np.where(mask, 1 / tolerance, target > 0)
        for mask, target in zip(saturated, shares)
    ]
    for _ in range(max_iterations):
        error = 0.0
        for codes, target, factor in zip(cells, shares, factors):
            probabilities = np.minimum(
                1, np.prod([f[c] for f, c in zip(factors, cells)], axis=0)
            )
            expected = np.bincount(codes, tokens * probabilities, len(target)) / budget
            error = max(error, np.abs(expected - target).max())
            factor *= np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            factor.clip(max=1 / tolerance, out=factor)
        if error < tolerance:
            break
    else:
        logger.warning(_UNMET_TARGETS_MESSAGE, error)
    return factors


def _rake_in_memory(cells: DataFrame, quotas: Marginals, budget: float) -> Marginals:
    """Run `rake` on the driver and return the marginals with a `factor` column."""
    table = cells.toArrow()
    marginals = {dim: df.toArrow() for dim, df in quotas.items()}
    codes = [
        np.asarray(pc.index_in(table[d], m["category"])) for d, m in marginals.items()
    ]
    tokens = table["tokens"].to_numpy()
    targets = [m["quota"].to_numpy() for m in marginals.values()]
    factors = rake(codes, tokens, targets, budget / max(tokens.sum(), 1))
    return {
        dim: cells.sparkSession.createDataFrame(
            marginal.append_column("factor", pa.array(factor))
        )
        for (dim, marginal), factor in zip(marginals.items(), factors)
    }


def _rake_by_joins(cells: DataFrame, quotas: Marginals, budget: float) -> Marginals:
    """Add a `factor` column to the marginals, using joins to scale the `rake` algorithm."""
    quota = F.col("quota")
    expected = F.col("expected")
    max_factor = F.lit(1 / _TOLERANCE)
    is_saturated = quota > F.col("supply") * (1 - _TOLERANCE)
    initial_factor = F.when(is_saturated, max_factor).otherwise(
        (quota > 0).cast("double")
    )
    rescaled = F.col("factor") * F.coalesce(F.try_divide(quota, expected), F.lit(1.0))
    updates = {
        "factor": F.least(max_factor, rescaled),
        "error": F.abs(expected - quota) / (budget or 1),
    }
    factors = {
        dim: df.withColumn("factor", initial_factor) for dim, df in quotas.items()
    }
    lookups = {dim: _FactorLookup(df) for dim, df in factors.items()}
    with ExitStack() as stack:
        table_stacks = {dim: stack.enter_context(ExitStack()) for dim in DIMENSIONS}
        for _ in range(_MAX_ITERATIONS):
            error = 0.0
            for dim in DIMENSIONS:
                probs_df = _with_chance(
                    cells, lookups, {d: F.col(d) for d in DIMENSIONS}, DIMENSIONS
                )
                expected_tokens = F.sum(F.col("tokens") * F.col("_chance")).alias(
                    "expected"
                )
                totals_df = probs_df.groupBy(F.col(dim).alias("category")).agg(
                    expected_tokens
                )
                updated_df = (
                    factors[dim]
                    .drop("expected")
                    .join(totals_df, "category")
                    .withColumns(updates)
                )
                with table_stacks[dim].pop_all():
                    factors[dim] = table_stacks[dim].enter_context(
                        temporary_table(updated_df)
                    )
                lookups[dim] = _FactorLookup(factors[dim])
                error = max(error, factors[dim].agg(F.max("error")).first()[0])
            if error < _TOLERANCE:
                break
        else:
            logger.warning(_UNMET_TARGETS_MESSAGE, error)
        return {dim: materialize(df) for dim, df in factors.items()}


class _FactorLookup:
    """Looks up category factors for one dimension. Unknown categories get null."""

    def __init__(self, marginal: DataFrame) -> None:
        self._table = marginal.select("category", "supply", "factor")
        self._first = self._table.take(_MAX_LITERAL_FACTORS + 1)

    def add_to(
        self, df: DataFrame, column: str, category: Column, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Add the factor as `column`. If a join is needed, salt hot keys by `salt_columns`."""
        if len(self._first) <= _MAX_LITERAL_FACTORS:
            keys = F.lit([row.category for row in self._first]).cast("array<string>")
            factors = F.lit([row.factor for row in self._first]).cast("array<double>")
            return df.withColumn(column, F.map_from_arrays(keys, factors)[category])
        keyed_df = df.withColumn("_category", category)
        lookup_df = self._table.toDF("_category", "_supply", column)
        joined_df = salted_join(
            keyed_df, lookup_df, ["_category"], "_supply", salt_columns
        )
        return joined_df.drop("_category", "_supply")


def _with_chance(
    df: DataFrame,
    factors: Mapping[str, _FactorLookup],
    categories: Mapping[str, Column],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add each row's sampling probability as `_chance`."""
    columns = [f"_{dim}_factor" for dim in DIMENSIONS]
    for dim, column in zip(DIMENSIONS, columns):
        df = factors[dim].add_to(df, column, categories[dim], salt_columns)
    product = F.coalesce(
        functools.reduce(operator.mul, map(F.col, columns)), F.lit(0.0)
    )
    return df.withColumn("_chance", F.least(F.lit(1.0), product)).drop(*columns)


def _profiles(documents: DataFrame, topic_column: str | None) -> DataFrame:
    dim_columns = {"source": "source", "lang": "lang"}
    if topic_column:
        dim_columns["topic"] = topic_column
    dim_exprs = (
        F.col(column).cast("string").alias(dim) for dim, column in dim_columns.items()
    )
    profiled_df = documents.select(
        "doc_id", *dim_exprs, compute_text_profile().alias("profile")
    )
    return materialize(profiled_df.select("doc_id", *dim_columns, "profile.*"))


class Mixture:
    """Fits sampling probabilities so that a corpus sample matches its target token shares.

    `targets` specifies token shares by dimension and value. Unlisted values split the remaining
    share, and the share of a value absent from the corpus is redistributed to the others. An
    unlisted dimension uses the observed shares raised to the power `smoothing`, which flattens the
    distribution. Without a `topic_column`, documents are grouped into `topics` clusters.

    In an unlisted dimension, every value has its own target, regardless of size or cardinality. If
    a value has too few tokens to meet it, the sample shrinks below `keep_share` and a warning is
    logged. To stop one outlier document from collapsing the sample, the rarest values are instead
    kept in full as long as their targets sum to at most `max_shortfall`. This is also logged; set
    `max_shortfall` to 0 to disable it.

    Null counts as a value but cannot be listed in `targets`. A null or empty text counts as one
    token, and long texts count in full. Sampling hashes `doc_id` and `seed`, so retries and
    duplicate rows get the same decision. Empty input gives an empty plan and sample.
    """

    def __init__(
        self,
        documents: DataFrame,
        targets: Targets | None = None,
        keep_share: float = 0.6,
        smoothing: float = 0.7,
        topic_column: str | None = None,
        topics: int = 8,
        seed: int = 0,
        max_shortfall: float = 0.001,
    ) -> None:
        targets = targets or {}
        if unknown := set(targets) - set(DIMENSIONS):
            raise ValueError(
                f"there are no targets for {sorted(unknown)}, only for {DIMENSIONS}"
            )
        if not 0 < keep_share <= 1:
            raise ValueError("keep_share must be above 0 and at most 1")
        if not 0 <= max_shortfall < 1:
            raise ValueError("max_shortfall must be at least 0 and below 1")
        profiles = _profiles(documents, topic_column)
        if topic_column:
            self._own_topic = F.col(topic_column)
        else:
            languages = sorted(
                row[0] for row in profiles.select("lang").dropna().distinct().collect()
            )
            position = F.array_position(
                F.lit(languages).cast("array<string>"), F.expr("string(lang)")
            )
            language_id = F.coalesce(position, F.lit(0)).cast("int")
            topic_model = fit_topics(profiles, language_id, len(languages) + 1, topics)
            self._own_topic = topic_model.of_text("text", language_id)
            topic = topic_model.of_sketch("sketch", language_id).cast("string")
            profiles = materialize(profiles.withColumn("topic", topic).drop("sketch"))

        self._documents = documents
        self._profiles = profiles
        self._targets = targets
        self._seed = seed
        categories = (_category(F.col(d), targets.get(d)).alias(d) for d in DIMENSIONS)
        cells = materialize(
            profiles.groupBy(*categories).agg(F.sum("tokens").alias("tokens"))
        )
        num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        marginals = {
            d: _compute_marginal(cells, d, targets.get(d), smoothing)
            for d in DIMENSIONS
        }
        max_shortfalls = {
            d: max_shortfall if targets.get(d) is None else 0 for d in DIMENSIONS
        }
        budget, quotas = _with_quotas(
            marginals, keep_share * (total_tokens or 0), max_shortfalls
        )
        fit = _rake_in_memory if num_cells <= _CELLS_IN_MEMORY else _rake_by_joins
        self._factors = {
            dim: _FactorLookup(df) for dim, df in fit(cells, quotas, budget).items()
        }

    def _with_chance(self, df: DataFrame, topic: Column) -> DataFrame:
        values = zip(DIMENSIONS, [F.col("source"), F.col("lang"), topic])
        categories = {
            dim: _category(value, self._targets.get(dim)) for dim, value in values
        }
        return _with_chance(df, self._factors, categories, ["doc_id"])

    def _is_drawn(self) -> Column:
        return unit_hash("doc_id", F.lit(self._seed)) < F.col("_chance")

    def plan(self) -> DataFrame:
        """Return each row's `doc_id`, three dimensions, `tokens`, `probability` and `sampled`."""
        df = self._with_chance(self._profiles, F.col("topic"))
        sampling_columns = F.col("_chance").alias(
            "probability"
        ), self._is_drawn().alias("sampled")
        return df.select("doc_id", *DIMENSIONS, "tokens", *sampling_columns)

    def sample(self) -> DataFrame:
        """Return the sampled documents with all their original columns.

        Text is shuffled only if a dimension's factor table is too large to broadcast.
        """
        df = self._with_chance(self._documents, self._own_topic)
        return df.filter(self._is_drawn()).drop("_chance")
