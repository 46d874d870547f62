"""Hierarchical empirical Bayes priors for a document, estimated from other documents on the same path and host.

Each host's rate has a beta prior centred on the corpus rate, and each path's rate has one centred on its host's rate.
Prior strength is estimated from the data by comparing between-group and within-group variance. Small groups are
therefore shrunk towards their parent, while large groups stay close to their observed rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

# Bounds on prior strength, as a pseudo-count of documents. The maximum applies when between-group variance is zero.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1e12


def with_group_priors(df: DataFrame, rate_cols: Sequence[str]) -> DataFrame:
    """Add ``<rate>_host`` and ``<rate>_path``: the posterior mean of each rate for the row's ``host`` and ``path``.

    Rate columns must hold values from 0 to 1. To avoid double counting, the host mean excludes the current path and
    the path mean excludes the current row. A null host or path forms its own group. ``df`` is scanned twice, so it
    should be materialized.
    """
    sums = [F.sum(rate).alias(f"{rate}_sum") for rate in rate_cols]
    squares = [F.sum(F.col(rate) ** 2).alias(f"{rate}_squares") for rate in rate_cols]
    paths_df = materialize(
        df.groupBy("host", "path").agg(F.count("*").alias("rows"), *sums, *squares),
        "paths",
    )
    hosts_df = materialize(
        paths_df.groupBy("host").agg(*_build_host_aggregates(rate_cols)), "hosts"
    )
    totals = hosts_df.agg(*_build_corpus_aggregates(rate_cols)).first()

    groups_df = materialize(null_safe_join(paths_df, hosts_df, ["host"]), "groups")
    priors = {}
    for rate in rate_cols:
        mean, host_strength, path_strength = _estimate_hyperparameters(totals, rate)
        path_sum = F.col(f"{rate}_sum")
        host_sum = F.col(f"{rate}_host_sum")
        host_mean = _posterior_mean(
            host_sum - path_sum,
            F.col("host_rows") - F.col("rows"),
            F.lit(mean),
            host_strength,
        )
        priors[f"{rate}_host"] = host_mean
        priors[f"{rate}_path"] = _posterior_mean(
            path_sum - F.col(rate), F.col("rows") - 1, host_mean, path_strength
        )
    return (
        null_safe_join(df, groups_df, ["host", "path"])
        .withColumns(priors)
        .select(*df.columns, *priors)
    )


def _posterior_mean(
    total: Column, row_count: Column, prior_mean: Column, prior_strength: float
) -> Column:
    return (total + prior_strength * prior_mean) / (row_count + prior_strength)


def _build_host_aggregates(rate_cols: Sequence[str]) -> list[Column]:
    aggregates = [
        F.sum("rows").alias("host_rows"),
        F.count("*").alias("paths"),
        F.sum(F.col("rows") ** 2).alias("path_sizes"),
    ]
    for rate in rate_cols:
        aggregates += [
            F.sum(f"{rate}_sum").alias(f"{rate}_host_sum"),
            F.sum(f"{rate}_squares").alias(f"{rate}_by_row"),
            F.sum(F.col(f"{rate}_sum") ** 2 / F.col("rows")).alias(f"{rate}_by_path"),
        ]
    return aggregates


def _build_corpus_aggregates(rate_cols: Sequence[str]) -> list[Column]:
    """Build the counts and uncorrected sums of squares for a nested ANOVA."""
    exprs = {
        "rows": F.col("host_rows"),
        "hosts": F.lit(1),
        "paths": F.col("paths"),
        "host_sizes": F.col("host_rows") ** 2,
        "path_sizes": F.col("path_sizes"),
        "path_sizes_in_host": F.col("path_sizes") / F.col("host_rows"),
    }
    for rate in rate_cols:
        exprs[f"{rate}_sum"] = F.col(f"{rate}_host_sum")
        exprs[f"{rate}_by_row"] = F.col(f"{rate}_by_row")
        exprs[f"{rate}_by_path"] = F.col(f"{rate}_by_path")
        exprs[f"{rate}_by_host"] = F.col(f"{rate}_host_sum") ** 2 / F.col("host_rows")
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in exprs.items()
    ]


def _estimate_hyperparameters(totals: Row, rate: str) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths by the method of moments."""
    n_rows = totals["rows"]
    n_hosts = totals["hosts"]
    n_paths = totals["paths"]
    rate_sum = totals[f"{rate}_sum"]
    ss_row, ss_path, ss_host = (
        totals[f"{rate}_by_{level}"] for level in ("row", "path", "host")
    )
    within_var = _nonnegative_ratio(ss_row - ss_path, n_rows - n_paths)
    path_var = _nonnegative_ratio(
        ss_path - ss_host - (n_paths - n_hosts) * within_var,
        n_rows - totals["path_sizes_in_host"],
    )
    path_contribution = (
        totals["path_sizes_in_host"] - _nonnegative_ratio(totals["path_sizes"], n_rows)
    ) * path_var
    host_var = _nonnegative_ratio(
        ss_host
        - _nonnegative_ratio(rate_sum**2, n_rows)
        - (n_hosts - 1) * within_var
        - path_contribution,
        n_rows - _nonnegative_ratio(totals["host_sizes"], n_rows),
    )
    mean = (rate_sum + 0.5) / (n_rows + 1)
    bernoulli_var = mean * (1 - mean)
    return (
        mean,
        _estimate_prior_strength(bernoulli_var, host_var),
        _estimate_prior_strength(bernoulli_var - host_var, path_var),
    )


def _nonnegative_ratio(numerator: float, denominator: float) -> float:
    return max(numerator, 0.0) / denominator if denominator > 0 else 0.0


def _estimate_prior_strength(bernoulli_var: float, group_var: float) -> float:
    """Return alpha + beta for a beta prior with variance ``group_var``, given the Bernoulli variance at its mean."""
    return (
        min(max(bernoulli_var / group_var - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
        if group_var
        else MAX_PRIOR_STRENGTH
    )
