"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated once per allowed epoch, and
split into blocks. Output slots go to the highest quotients ``target / (2 * seats + 1)``, where
``seats`` is the number of slots already allocated to the source. Adding slots never reduces a
source's allocation, so every contiguous range of slots is also proportional, and splitting the
slots into shards gives each shard an integer quota per source. Each source's seats are then filled
by seeded sampling of its blocks. Only built-in DataFrame functions are used, and no source is
collected into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED, random_bits
from basketlab.functions.numeric import double_array, zero_if_null
from basketlab.llm.words import WORD_PATTERN
from basketlab.plans.ordered import with_running_totals
from basketlab.plans.staging import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``volume`` scales the corpus word count, and ``max_epochs`` caps repetition."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 256
    blocks_per_shard: int = 4096
    seed: int = DEFAULT_SEED


def round_robin_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that assigns ``weights`` round-robin in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return double_array(weights)[source_index % len(weights)]

    return get_weight


class SourceMix:
    """A weighted mix of ``documents`` (``doc_id``, ``source``, ``text``; other columns ignored).

    ``weight_fn`` maps the source column of a DataFrame with one row per source to weights. Each
    source's target is its weighted share of the volume, capped at ``max_epochs`` times its size.
    Any shortfall is redistributed to the other sources. A source ends up within about one block of
    its target, and repeats words only after all of its blocks have been used once.

    Null sources and null IDs are treated as ordinary values. Null and empty texts have size 0 and
    are never sampled; long texts span multiple blocks. Duplicate rows count once. A null or
    non-positive weight gives a target of 0. Ties between quotients are broken by source sort order.
    Empty input produces an empty mix, and the result is deterministic for the same rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: Callable[[Column], Column],
        config: MixConfig = MixConfig(),
    ) -> None:
        self._plan = config
        doc_hash = random_bits("document", ["doc_id", "source", "text"], config.seed)
        # A single non-null key both identifies a document and defines the seeded sort order.
        doc_key = F.concat_ws(":", F.hex(doc_hash), "doc_id").alias("document")
        self._texts = documents.select(doc_key, "doc_id", "source", "text")
        word_count = zero_if_null(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
            "long"
        )
        doc_sizes = materialize(
            self._texts.withColumn("size", word_count).drop("text").distinct()
        )
        self._sources = materialize(self._targets(doc_sizes, weight_fn))
        source_lookup = self._sources.withColumnRenamed("source", "name")
        self._sized = doc_sizes.join(
            source_lookup, F.col("source").eqNullSafe(F.col("name"))
        )

        self._pieces = self._cut_into_blocks()
        blocks = self._pieces.filter("opens_block").select(
            "source_no", "target", "epoch", "block"
        )
        self._seats = materialize(
            self._apportion(blocks).join(self._select(blocks), ["source_no", "seat"])
        )

    def shard_quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        quotas = self._seats.groupBy("shard", "source_no").agg(
            F.count("*").alias("blocks")
        )
        return quotas.join(self._sources, "source_no").select(
            "shard", "source", "blocks"
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        All amounts are word counts. ``taken`` includes repeats, and ``target`` is per source.
        """
        sampled_counts = (
            self._taken_pieces().groupBy("document").agg(F.sum("words").alias("taken"))
        )
        return self._sized.join(sampled_counts, "document", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
        )

    def excerpts(self) -> DataFrame:
        """Return the mixed corpus, with one row per document segment in a selected block.

        The columns are ``doc_id``, ``source``, ``shard``, ``slot``, ``offset``, ``epoch``,
        ``first_word``, ``taken`` and ``text``. Sort by ``slot`` and ``offset`` (the segment's
        position in its block) to get the mixed stream. Whitespace between words is preserved.
        """
        fields = [
            "shard",
            "slot",
            "offset",
            "epoch",
            "first_word",
            F.col("words").alias("taken"),
        ]
        segments = self._taken_pieces().groupBy("document")
        segments = segments.agg(F.collect_list(F.struct(*fields)).alias("pieces"))
        spaced_words = F.regexp_extract_all(
            "text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )

        def add_text(segment: Column) -> Column:
            start = (segment["first_word"] + 1).cast("int")
            length = segment["taken"].cast("int")
            return segment.withField(
                "text", F.array_join(F.slice("words", start, length), "")
            )

        return (
            self._texts.dropDuplicates(["document"])
            .join(segments.hint("shuffle_hash"), "document")
            # The explode prevents the optimizer from re-tokenizing the text for every segment.
            .withColumn("words", F.explode_outer(F.array(spaced_words)))
            .select("doc_id", "source", F.inline_outer(F.transform("pieces", add_text)))
        )

    def _targets(
        self, doc_sizes: DataFrame, weight_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute each source's target word count by weighted water-filling, up to its capacity.

        Sources are ordered by how soon they saturate. Assuming all preceding sources are saturated,
        the remaining volume gives a candidate level (words per unit weight) for the rest. The final
        level is the maximum candidate. The unpartitioned windows see only one row per source.
        """
        weight = F.col("weight")
        capacity = (F.col("source_size") * self._plan.max_epochs).cast("double")
        window = Window.orderBy(
            F.try_divide(capacity, weight).asc_nulls_last(), "source_no"
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        all_sources = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        volume = self._plan.volume * F.sum("source_size").over(all_sources)
        level = F.try_divide(
            volume - zero_if_null(F.sum(capacity).over(preceding)),
            F.sum(weight).over(all_sources)
            - zero_if_null(F.sum(weight).over(preceding)),
        )
        target = F.least(
            capacity, zero_if_null(weight * F.max("level").over(all_sources))
        )
        return (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn(
                "weight",
                F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0)),
            )
            .withColumn(
                "source_no", F.rank().over(Window.orderBy(F.asc_nulls_last("source")))
            )
            .withColumn("level", level)
            .select("source", "source_no", "source_size", target.alias("target"))
        )

    def _cut_into_blocks(self) -> DataFrame:
        """Split documents at block boundaries, returning one row per document, epoch and block."""
        block_size = self._plan.block_words
        non_empty = self._sized.filter(F.col("size") > 0).select(
            "source_no",
            "source_size",
            "target",
            "document",
            "size",
            F.col("size").alias("end"),
        )
        offsets = materialize(
            with_running_totals(non_empty, ["source_no"], ["document"], ["end"])
        )
        epochs = F.sequence(F.lit(0), F.lit(self._plan.max_epochs - 1))
        block_ids = F.expr(
            f"sequence(start div {block_size}, (end - 1) div {block_size})"
        )
        block_start = F.col("block") * block_size
        segment_start = F.greatest("start", block_start)
        return (
            offsets.withColumn("epoch", F.explode(epochs))
            .withColumn("end", F.col("end") + F.col("epoch") * F.col("source_size"))
            .withColumn("start", F.col("end") - F.col("size"))
            .withColumn("block", F.explode(block_ids))
            .withColumns(
                {
                    "opens_block": segment_start == block_start,
                    "offset": segment_start - block_start,
                    "first_word": segment_start - F.col("start"),
                    "words": F.least("end", block_start + block_size) - segment_start,
                }
            )
        )

    def _apportion(self, blocks: DataFrame) -> DataFrame:
        """Assign each allocated ``seat`` a ``slot`` and ``shard``, using one quotient per block."""
        num_slots = round(
            (self._sources.agg(F.sum("target")).first()[0] or 0)
            / self._plan.block_words
        )
        quotients = blocks.filter(F.col("target") > 0).select(
            F.lit(0).alias("house"),
            (-F.col("target") / (2 * F.col("block") + 1)).alias("negated_quotient"),
            "source_no",
            F.col("block").alias("seat"),
            F.lit(1).alias("rank"),
        )
        ranked = with_running_totals(
            quotients, ["house"], ["negated_quotient", "source_no"], ["rank"]
        )
        return ranked.filter(F.col("rank") <= num_slots).select(
            "source_no",
            "seat",
            F.expr(f"(rank - 1) div {self._plan.blocks_per_shard}").alias("shard"),
            (F.col("rank") - 1).alias("slot"),
        )

    def _select(self, blocks: DataFrame) -> DataFrame:
        """Assign a ``block`` to each ``seat`` of a source, by epoch and then in seeded order."""
        sort_key = random_bits("block", ["source_no", "block"], self._plan.seed)
        keyed = blocks.drop("target").withColumns({"draw": sort_key, "rank": F.lit(1)})
        ranked = with_running_totals(
            keyed, ["source_no"], ["epoch", "draw", "block"], ["rank"]
        )
        return ranked.select("source_no", "block", (F.col("rank") - 1).alias("seat"))

    def _taken_pieces(self) -> DataFrame:
        return self._pieces.join(self._seats, ["source_no", "block"])
