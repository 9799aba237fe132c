"""Find document boundaries and token counts in unindexed flat token files.

Each file is a sequence of little-endian token ids, with a separator id after each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from basketlab.functions.numeric import zero_if_null
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize


@dataclass(frozen=True)
class TokenFileLayout:
    """The document separator id, the bytes per token, and the tokens a task reads per block.

    A file's blocks are enumerated and merged in groups ("stretches") of ``stretch_blocks``.
    """

    separator: int
    token_bytes: int = 2
    block_tokens: int = 1 << 20
    stretch_blocks: int = 4096


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``length`` of files in a directory or glob, without opening them."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark URI, which is not percent-encoded."""
    scheme, separator, rest = location.partition(":/")
    return fs.FileSystem.from_uri(scheme + separator + quote(rest, safe="/:@"))


def count_document_tokens(files: DataFrame, layout: TokenFileLayout) -> DataFrame:
    """Return ``path``, ``position``, ``start``, ``n_tokens`` and ``terminated`` for each document.

    ``files`` has each file's ``path``, on a filesystem PyArrow supports, and ``length`` in bytes.
    ``position`` is the document's index within its file and ``start`` is its token offset, both
    zero-based. ``n_tokens`` excludes the separator.

    Blocks are scanned independently, so a single large file can use the whole cluster. A prefix
    scan over one summary row per block then computes how many documents ended before each block
    and where the last one ended, which handles documents spanning any number of blocks. The prefix
    scan has two levels so that no single task processes all blocks of a file.

    Adjacent separators produce a document of 0 tokens. Tokens after the last separator form a
    document with ``terminated`` false; trailing bytes shorter than a token are ignored. Empty
    files, null paths or lengths, and empty input produce no rows. Files are deduplicated by path,
    and other columns are ignored.
    """
    file_sizes = (
        files.filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.expr(f"max(length) div {layout.token_bytes}").alias("tokens"))
        .filter(F.col("tokens") > 0)
    )
    block_summaries = materialize(
        _blocks(file_sizes, layout).mapInArrow(
            lambda batches: _scan_blocks(batches, layout),
            "path string, tokens long, stretch long, offset long,"
            " n_ends long, last_end long, ends array<long>",
        )
    )

    previous_ends = F.slice(
        F.concat(F.array("previous_end"), "ends"), 1, F.size("ends")
    )
    boundaries = F.posexplode(
        F.arrays_zip(previous_ends.alias("after"), F.col("ends").alias("end"))
    )
    start = F.col("limits.after") + 1
    end = F.col("limits.end")
    return (
        block_summaries.join(
            _compute_block_offsets(block_summaries), ["path", "offset"]
        )
        .select("path", "tokens", "ended_before", boundaries.alias("number", "limits"))
        .select(
            "path",
            (F.col("ended_before") + F.col("number")).alias("position"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("tokens")).alias("terminated"),
        )
    )


def _blocks(file_sizes: DataFrame, layout: TokenFileLayout) -> DataFrame:
    """Return one row per block, with its token ``offset`` and that of its group (``stretch``)."""
    group_tokens = layout.block_tokens * layout.stretch_blocks
    last_token = F.col("tokens") - 1
    group_offsets = F.sequence(F.lit(0).cast("long"), last_token, F.lit(group_tokens))
    group_last_token = F.least(last_token, F.col("stretch") + group_tokens - 1)
    block_offsets = F.sequence("stretch", group_last_token, F.lit(layout.block_tokens))
    block_groups = file_sizes.withColumn("stretch", F.explode(group_offsets))
    return repartition_by_keys(
        block_groups.withColumn("offset", F.explode(block_offsets)), "path", "offset"
    )


def _compute_block_offsets(block_summaries: DataFrame) -> DataFrame:
    """Compute how many of a file's documents end before each block, and where the last one ends."""

    def preceding_rows_window(order_col: str, *partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    doc_count = F.sum("n_ends")
    last_end = F.max("last_end")
    group_window = preceding_rows_window("stretch", "path")
    block_window = preceding_rows_window("offset", "path", "stretch")
    group_prefix_totals = (
        block_summaries.groupBy("path", "stretch")
        .agg(doc_count.alias("n_ends"), last_end.alias("last_end"))
        .select(
            "path", "stretch", doc_count.over(group_window), last_end.over(group_window)
        )
        .toDF("path", "stretch", "carried_count", "carried_end")
    )
    return block_summaries.join(group_prefix_totals, ["path", "stretch"]).select(
        "path",
        "offset",
        (
            zero_if_null("carried_count") + zero_if_null(doc_count.over(block_window))
        ).alias("ended_before"),
        F.coalesce(last_end.over(block_window), "carried_end", F.lit(-1)).alias(
            "previous_end"
        ),
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row for each block in which at least one document ends."""
    token_bytes = layout.token_bytes
    for block in (block for batch in batches for block in batch.to_pylist()):
        offset = block["offset"]
        total_tokens = block["tokens"]
        filesystem, path = resolve_filesystem(block["path"])
        count = min(layout.block_tokens, total_tokens - offset)
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(count * token_bytes, offset * token_bytes),
                f"<u{token_bytes}",
                count,
            )
        ends = offset + np.flatnonzero(tokens == layout.separator)
        if offset + count == total_tokens and tokens[-1] != layout.separator:
            ends = np.append(ends, total_tokens)
        if len(ends):
            summary = {"n_ends": len(ends), "last_end": ends[-1], "ends": ends}
            yield pa.RecordBatch.from_pylist([block | summary])
