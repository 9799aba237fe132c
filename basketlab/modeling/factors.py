"""Sparse matrix factorization and top-k retrieval over the resulting latent vectors."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED, uniform
from basketlab.functions.numeric import dot_product, double_array
from basketlab.plans.joins import join_lookup, join_summary
from basketlab.plans.ranking import get_top_k_per_group
from basketlab.plans.sizing import (
    ROWS_PER_TASK,
    repartition_by_keys,
    compute_task_count,
)
from basketlab.plans.staging import materialize

RANK = 16
BLOCK_SIZE = 2048

_RELATIVE_TOLERANCE = 1e-12


def factorize(
    entries: DataFrame, rank: int = RANK, passes: int = 3, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Compute latent vectors for the rows and columns of a sparse matrix using truncated SVD.

    ``entries`` has a row id, a column id and a positive weight, and should be materialized.
    Each result has the id column and ``vector``. Rows are weighted equally regardless of their
    number of entries, and the column vectors are scaled by the singular values.

    Uses the randomized subspace iteration of Halko, Martinsson and Tropp, "Finding Structure
    with Randomness" (2011). It needs only joins and sums with map-side aggregation, whereas ALS
    collects all entries of a column, such as a best seller's buyers, in a single task.
    The entries are partitioned by row id once and persisted to avoid reshuffling on each pass.
    """
    row_id = entries.columns[0]
    num_partitions = compute_task_count(
        entries.sparkSession, entries.count(), ROWS_PER_TASK
    )
    partitioned = (
        entries.repartition(num_partitions, row_id)
        .sortWithinPartitions(row_id)
        .persist()
    )
    try:
        return _iterate_subspace(partitioned, rank, passes, seed)
    finally:
        partitioned.unpersist()


def _iterate_subspace(
    entries: DataFrame, rank: int, passes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    row_id, column_id, weight_col = entries.columns

    def compute_row_vectors(basis: DataFrame) -> DataFrame:
        return (
            join_lookup(entries, basis, column_id)
            .groupBy(row_id)
            .agg(
                _weighted_sum(weight_col, rank),
                F.sum(F.col(weight_col) ** 2).alias("squares"),
            )
            .select(
                row_id,
                F.transform("vector", lambda x: x / F.col("squares")).alias("vector"),
            )
        )

    initial_vector = F.transform(
        F.sequence(F.lit(1), F.lit(rank)),
        lambda axis: uniform("first basis", [column_id, axis], seed) - 0.5,
    )
    basis = materialize(
        entries.select(column_id).distinct().withColumn("vector", initial_vector)
    )
    for _ in range(passes):
        raw_basis = materialize(
            entries.join(compute_row_vectors(basis), row_id)
            .groupBy(column_id)
            .agg(_weighted_sum(weight_col, rank))
        )
        to_orthonormal, singular_values = _compute_principal_axes(raw_basis, rank)
        basis = _project_vectors(raw_basis, to_orthonormal)
    column_vectors = _project_vectors(raw_basis, to_orthonormal * singular_values)
    return materialize(compute_row_vectors(basis)), column_vectors


def top_k_by_dot_product(
    queries: DataFrame,
    candidates: DataFrame,
    exclusions: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the exact top ``k`` candidates by dot product for each query, within its pool.

    ``queries`` has ``pool``, ``seeker_id`` and ``vector``; ``candidates`` has ``pool``,
    ``offer_id`` and ``vector``. ``exclusions`` lists the ``pool``, ``seeker_id`` and ``offer_id``
    of pairs to skip. The result has both ids, ``score`` and ``position``, with ties broken by the
    smaller ``offer_id``.

    Both sides of a pool are hash-partitioned into blocks of about ``block_size`` rows. Each task
    multiplies a query block by a candidate block and emits only ``k`` rows per query.
    """
    # Materialize to get a separate scan: cogroup cannot disambiguate columns shared by both sides.
    candidates = materialize(candidates)
    block_counts = materialize(
        _count_blocks(queries, "seeker", block_size).join(
            _count_blocks(candidates, "offer", block_size), "pool"
        )
    )
    with_block_counts = partial(
        join_summary, summary=block_counts, on="pool", counted_rows=block_counts.count()
    )
    exclusions_per_block = (
        with_block_counts(exclusions)
        .groupBy("seeker_id", _own_block("offer"))
        .agg(F.collect_list("offer_id").alias("barred"))
    )
    query_blocks = (
        with_block_counts(queries)
        .select(
            "pool",
            _own_block("seeker"),
            _explode_block_ids("offer"),
            "seeker_id",
            "vector",
        )
        .join(exclusions_per_block, ["seeker_id", "offer_block"], "left")
        .withColumn("barred", F.coalesce("barred", F.array()))
    )
    candidate_blocks = with_block_counts(candidates).select(
        "pool", _explode_block_ids("seeker"), _own_block("offer"), "offer_id", "vector"
    )

    def compute_block_top_k(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values("offer_id")
        candidate_ids = pd.Index(candidate_pdf["offer_id"])
        scores = (
            np.stack(query_pdf["vector"], dtype=float)
            @ np.stack(candidate_pdf["vector"]).T
        )
        excluded_rows = np.repeat(
            np.arange(len(query_pdf)), query_pdf["barred"].map(len)
        )
        excluded_columns = candidate_ids.get_indexer(
            np.concatenate(query_pdf["barred"].to_list())
        )
        in_block = excluded_columns >= 0
        scores[excluded_rows[in_block], excluded_columns[in_block]] = -np.inf

        row_idx, results = np.arange(len(query_pdf)), []
        for _ in range(k):
            best_idx = scores.argmax(axis=1)
            match = {
                "offer_id": candidate_ids[best_idx],
                "score": scores[row_idx, best_idx],
            }
            results.append(query_pdf[["seeker_id"]].assign(**match))
            scores[row_idx, best_idx] = -np.inf
        matches = pd.concat(results)
        return matches[np.isfinite(matches["score"])]

    block_keys = ["pool", "seeker_block", "offer_block"]
    block_top_k = (
        repartition_by_keys(query_blocks, *block_keys)
        .groupBy(*block_keys)
        .cogroup(
            repartition_by_keys(candidate_blocks, *block_keys).groupBy(*block_keys)
        )
        .applyInPandas(
            compute_block_top_k, "seeker_id long, offer_id long, score double"
        )
    )
    return get_top_k_per_group(
        block_top_k, ["seeker_id"], [F.desc("score"), "offer_id"], k
    )


def _weighted_sum(weight_col: str, rank: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``weight_col * vector``."""
    components = ", ".join(
        f"sum(`{weight_col}` * vector[{axis}])" for axis in range(rank)
    )
    return F.expr(f"array({components})").alias("vector")


def _compute_principal_axes(
    vectors: DataFrame, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that orthonormalizes the components, and the singular values.

    Both come from the ``rank`` by ``rank`` Gram matrix. Axes with negligible eigenvalues map to 0.
    """
    components = vectors.select(
        "vector", F.posexplode("vector").alias("axis", "component")
    )
    gram = np.zeros((rank, rank))
    for axis, sums in (
        components.groupBy("axis").agg(_weighted_sum("component", rank)).collect()
    ):
        gram[axis] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * _RELATIVE_TOLERANCE
    norms = np.sqrt(np.where(is_nonzero, eigenvalues, 1.0))
    return eigenvectors * is_nonzero / norms, np.sqrt(norms)


def _project_vectors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    axes = F.array([double_array(axis) for axis in matrix.T])
    return vectors.withColumn(
        "vector", F.transform(axes, lambda axis: dot_product(axis, "vector"))
    )


def _count_blocks(df: DataFrame, prefix: str, block_size: int) -> DataFrame:
    return df.groupBy("pool").agg(
        F.ceil(F.count("*") / block_size).alias(f"{prefix}_blocks")
    )


def _own_block(prefix: str) -> Column:
    return F.pmod(F.xxhash64(f"{prefix}_id"), F.col(f"{prefix}_blocks")).alias(
        f"{prefix}_block"
    )


def _explode_block_ids(prefix: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{prefix}_blocks") - 1)).alias(
        f"{prefix}_block"
    )
