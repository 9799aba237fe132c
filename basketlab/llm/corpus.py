"""Corpus table schemas and DataFrame helpers that avoid shuffling large text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketlab.llm.sieve import MAX_SIEVE_IDS, build_id_prefilter
from basketlab.llm.words import RaggedArray
from basketlab.plans.joins import MAX_BROADCAST_ROWS
from basketlab.schemas import conform_to_schema

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Process text in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and conform it to its schema in :data:`TABLE_SCHEMAS`."""
    path = f"{folder}/{name}.parquet"
    return conform_to_schema(
        spark.read.parquet(path), StructType.fromDDL(TABLE_SCHEMAS[name]), path
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to :data:`SLICE_BYTES` of ``column``, plus at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def with_text_columns(
    df: DataFrame,
    text: Column | str,
    schema: str,
    compute_fn: Callable[[pa.Array], Iterable],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each slice of texts.

    Only the text is sent to the Python workers. Existing columns with the same names are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for text_slice in iter_text_slices([pa.record_batch({"text": texts})], "text"):
            results = zip(compute_fn(text_slice["text"]), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a downstream
    # filter on its result.
    compute_udf = F.arrow_udf(compute_columns, output_schema).asNondeterministic()
    struct_col = unique_column_name(df, "derived")
    text = F.col(text) if isinstance(text, str) else text
    return (
        df.withColumn(struct_col, compute_udf(text.cast("string")))
        .withColumns({name: F.col(struct_col)[name] for name in output_schema.names})
        .drop(struct_col)
    )


def join_on_doc_id(
    documents: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow table on ``doc_id`` (``inner``, ``left`` or ``left_anti``).

    ``lookup_df`` is counted first to choose the join strategy, which never affects the result. A
    small table is broadcast, so documents are not shuffled. Otherwise documents are prefiltered on
    its ids, and only possible matches go through a shuffle hash join, which avoids a sort. If there
    are too many ids for the prefilter, all documents are shuffled.
    """
    row_count = lookup_df.count()
    if row_count <= MAX_BROADCAST_ROWS:
        return documents.join(F.broadcast(lookup_df), "doc_id", how)
    may_match = (
        build_id_prefilter(lookup_df, row_count)
        if row_count <= MAX_SIEVE_IDS
        else F.lit(True)
    )
    joined_df = documents.where(may_match).join(
        lookup_df.hint("shuffle_hash"), "doc_id", how
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(documents.where(~may_match), allowMissingColumns=True)


def count_feature_buckets(
    df: DataFrame, features: Callable[[pa.Array], RaggedArray], num_buckets: int
) -> np.ndarray:
    """Count occurrences of each feature bucket in ``text``, grouped by ``flag`` (0 or 1).

    Each task pre-aggregates its partition and emits one row per bucket, so neither the shuffle nor
    the returned ``2 x num_buckets`` array grows with the vocabulary.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, num_buckets), dtype=np.int64)
        for text_slice in iter_text_slices(batches, "text"):
            bucket_ids = features(text_slice["text"])
            offsets = np.repeat(
                text_slice["flag"].to_numpy() * num_buckets, bucket_ids.sizes
            )
            np.add.at(totals.ravel(), bucket_ids.values + offsets, 1)
        nonzero = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {"bucket": nonzero, "off": totals[0, nonzero], "on": totals[1, nonzero]}
        )

    aggregated = (
        df.select(F.col("text").cast("string"), F.col("flag").cast("long"))
        .mapInArrow(count_partition, "bucket long, off long, on long")
        .groupBy("bucket")
        .agg(F.sum("off").alias("off"), F.sum("on").alias("on"))
        .toArrow()
    )
    counts = np.zeros((2, num_buckets), dtype=np.int64)
    counts[:, aggregated["bucket"].to_numpy()] = (
        aggregated["off"].to_numpy(),
        aggregated["on"].to_numpy(),
    )
    return counts
