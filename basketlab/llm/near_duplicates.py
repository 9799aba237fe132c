"""Cluster near-duplicate documents with a Chosen Path similarity join on word shingles.

1. Compute a fingerprint and a MinHash signature per text in one pass. Deduplicate identical sets.
2. Route the sets down the trees of :mod:`basketlab.llm.chosen_path`, pruning singleton nodes.
3. Compare each set with the top-ranked hub it frequently collides with, and add it to that hub's
   star cluster if they are similar. This resolves most of a near-duplicate group with one
   comparison per member.
4. In nodes that still span several clusters, compare the unresolved sets with all others by
   signature. Nodes with too many unresolved sets are split further first.
5. Verify the candidates on the full shingle sets, comparing blocks of similar documents.

No pairs are generated within a cluster, and only texts that have a candidate are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.chosen_path import SIGNATURE_LENGTH, ChosenPathForest
from basketlab.llm.corpus import join_on_doc_id, iter_text_slices, with_text_columns
from basketlab.llm.words import (
    WHITESPACE_TOKEN_CLASSES,
    RaggedArray,
    TextBuffer,
    expand_runs,
    mix64,
)
from basketlab.operators.network import connected_components
from basketlab.plans.joins import join_summary, union_all
from basketlab.plans.staging import materialize

_ROWS_PER_BATCH = 2_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and converted to sets of
    ``shingle_words``-word shingles. A shorter text forms a single shingle. Two documents are linked
    if the Jaccard similarity of their full sets is at least the forest's threshold.
    ``component_id`` is the smallest ID in the connected component, and the document with that ID
    is marked as ``kept``.

    Null texts and texts without words have no shingles or links. Rows that share an ID are treated
    as one document, which can be linked through any of its texts. Rows with a null ID have no
    component and are kept. Other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(_compute_signatures(texts, shingle_words, forest))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        )
    )
    canonical_ids = unique_sets.select("fingerprint", F.col("doc_id").alias("original"))
    exact_edges = valid_sketches.join(canonical_ids, "fingerprint").select(
        "doc_id", "original"
    )

    fuzzy_edges = _SimilarityJoin(
        texts, unique_sets.drop("fingerprint"), shingle_words, forest
    ).links()
    components = connected_components(exact_edges.union(fuzzy_edges)).toDF(
        "doc_id", "smallest"
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("smallest").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    If several rows share a kept ID, only the one whose text sorts first is retained.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, forest)
    affected = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = join_on_doc_id(rows, affected.select("doc_id"), "left_anti").select("row")
    duplicate_ids = affected.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        first_row = F.min_by("row", F.struct("text")).alias("row")
        deduped = deduped.union(
            join_on_doc_id(rows, duplicate_ids)
            .groupBy("doc_id")
            .agg(first_row)
            .select("row")
        )
    return deduped.select("row.*")


def build_shingle_sets(strings: pa.Array, shingle_words: int) -> RaggedArray:
    """Return a sorted set of shingle hashes for each text."""
    return (
        TextBuffer.of(strings)
        .lower()
        .tokens(WHITESPACE_TOKEN_CLASSES)
        .padded(shingle_words)
        .ngrams(shingle_words)
        .distinct()
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: ChosenPathForest
) -> DataFrame:
    def sketch_batch(strings: pa.Array) -> list:
        sets = build_shingle_sets(strings, shingle_words)
        fingerprints = np.column_stack(
            [sets.sums(sets.values), sets.sums(mix64(sets.values))]
        )
        packed = [
            [row.tobytes() for row in rows]
            for rows in (fingerprints, forest.signatures(sets))
        ]
        return [sets.sizes, *packed]

    schema = "n_shingles long, fingerprint binary, signature binary"
    return with_text_columns(texts, "text", schema, sketch_batch).drop("text")


class _SimilarityJoin:
    """Run steps 2 to 5 on deduplicated ``sets`` (``doc_id``, ``signature``).

    The ``home`` column is a blocking key. A block holds up to roughly ``leaf_size`` documents that
    are in the same cluster (``star``) or that all failed to match the same hub. A probe
    (``doc_id``, ``home``) looks up which documents in a block are similar to the given document.
    Comparisons are partitioned into tiles of at most about ``leaf_size`` probe-side (``guest``) and
    build-side (``host``) rows each, regardless of node or group size.
    """

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        shingle_words: int,
        forest: ChosenPathForest,
    ) -> None:
        self._texts = texts
        self._sets = sets
        self._width = shingle_words
        self._forest = forest

    def links(self) -> DataFrame:
        """Return edges that form the same connected components as all similar pairs would."""
        roots = F.sequence(F.lit(1), F.lit(self._forest.trees)).cast("array<long>")
        members = self._branch(self._sets.withColumn("nodes", roots))

        probes = materialize(self._hub_visits(members))
        hubs = probes.select(F.col("home").alias("doc_id"), "home").distinct()
        hub_edges = materialize(self._confirm(probes, hubs))

        assignments = materialize(self._residents(members, hub_edges, probes))
        doc_blocks = assignments.select("doc_id", "home")
        block_pairs = union_all(
            self._neighboring_homes(members, assignments)
        ).distinct()
        probes = block_pairs.join(
            doc_blocks.withColumnRenamed("home", "origin"), "origin"
        ).drop("origin")
        return hub_edges.union(self._confirm(materialize(probes), doc_blocks))

    def _blocks(self, size_col: str) -> Column:
        return F.ceil(F.col(size_col) / self._forest.leaf_size)

    def _own_block(self, size_col: str, key_col: str = "doc_id") -> Column:
        return F.pmod(F.xxhash64(key_col), self._blocks(size_col))

    def _all_blocks(self, size_col: str) -> Column:
        return F.sequence(F.lit(0), self._blocks(size_col) - 1)

    def _branch(self, sets: DataFrame) -> DataFrame:
        """Descend one pass from ``nodes``; return ``node``, ``doc_id`` and ``size`` if size > 1."""
        forest = self._forest

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    rows = pa.table(batch.slice(start, _ROWS_PER_BATCH))
                    signatures = _signature_matrix(rows["signature"].to_pylist())
                    row_indices, nodes = forest.descend(
                        signatures, RaggedArray.from_arrow(rows["nodes"])
                    )
                    doc_ids = rows["doc_id"].to_numpy()[row_indices]
                    yield pa.record_batch(
                        {"node": nodes.view(np.int64), "doc_id": doc_ids}
                    )

        frontier = sets.select("doc_id", "signature", "nodes")
        members = frontier.mapInArrow(descend, "node long, doc_id long")
        node_sizes = members.groupBy("node").agg(F.count("*").alias("size"))
        shared_nodes = materialize(node_sizes.filter(F.col("size") > 1))
        return materialize(members.join(shared_nodes.hint("shuffle_hash"), "node"))

    def _hub_visits(self, members: DataFrame) -> DataFrame:
        """Return at most one probe per set. A node's hub is the member with the most collisions."""
        total_collisions = F.sum("size").over(Window.partitionBy("doc_id"))
        ranked = members.withColumn(
            "hub", F.struct(total_collisions.alias("company"), "doc_id")
        )
        hubs = ranked.groupBy("node").agg(F.max("hub").alias("hub"))
        return (
            join_summary(members, hubs, "node")
            .filter(F.col("doc_id") != F.col("hub.doc_id"))
            .repartition("doc_id")
            .groupBy("doc_id", "hub")
            .count()
            # A pair at the similarity threshold collides once per tree on average.
            .filter(F.col("count") >= self._forest.trees / 3)
            .groupBy("doc_id")
            .agg(F.max("hub")["doc_id"].alias("home"))
        )

    def _residents(
        self, members: DataFrame, hub_edges: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Return ``doc_id``, ``signature``, ``star`` and ``home`` for the sets in shared nodes."""
        clusters = hub_edges.toDF("doc_id", "star").distinct()
        group_key = F.xxhash64("home", F.col("star").isNull()).alias("crowd")
        probe_docs = probes.join(clusters, "doc_id", "left").select(
            "doc_id", "star", group_key
        )
        group_sizes = probe_docs.groupBy("crowd").count()
        probe_docs = join_summary(
            probe_docs, group_sizes, "crowd", counted_rows=probes.count()
        ).select(
            "doc_id",
            "star",
            F.xxhash64("crowd", self._own_block("count")).alias("home"),
        )
        return (
            self._sets.join(members, "doc_id", "left_semi")
            .join(probe_docs, "doc_id", "left")
            .withColumns(
                {name: F.coalesce(name, "doc_id") for name in ("star", "home")}
            )
        )

    def _neighboring_homes(
        self, members: DataFrame, assignments: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the candidate block pairs (``origin``, ``home``) from each pass's small nodes.

        A node's unresolved sets (counted in ``unsettled``) are those outside its largest cluster.
        """
        clusters = assignments.select("doc_id", "star")
        num_sets = assignments.count()
        for passes_left in reversed(range(self._forest.passes)):
            clustered = join_summary(members, clusters, "doc_id", counted_rows=num_sets)
            largest_cluster = F.max(F.struct("count", "star"))
            mixed_nodes = (
                clustered.groupBy("node", "star")
                .count()
                .groupBy("node")
                .agg(
                    largest_cluster["star"].alias("main"),
                    (F.sum("count") - largest_cluster["count"]).alias("unsettled"),
                )
                .filter(F.col("unsettled") > 0)
            )
            members = materialize(join_summary(clustered, mixed_nodes, "node"))
            is_large = F.col("unsettled") > self._forest.leaf_size
            if not passes_left or members.filter(is_large).isEmpty():
                yield self._compare_signatures(members, assignments)
                return
            yield self._compare_signatures(members.filter(~is_large), assignments)
            large_nodes_by_doc = members.filter(is_large).groupBy("doc_id")
            frontier = large_nodes_by_doc.agg(F.collect_set("node").alias("nodes"))
            members = self._branch(frontier.join(assignments, "doc_id"))

    def _compare_signatures(
        self, members: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Compare each node's unresolved sets (probe side) with all of its sets (build side)."""
        is_probe = F.col("is_guest")
        is_resolved = F.col("star") == F.col("main")
        sides = F.when(is_resolved, F.lit([False])).otherwise(F.lit([False, True]))
        # Replicate probes across one row of the node's tile grid, and build rows down one column.
        replicas = F.when(is_probe, self._all_blocks("size")).otherwise(
            self._all_blocks("unsettled")
        )
        tile_row = F.when(is_probe, self._own_block("unsettled", "home")).otherwise(
            F.col("line")
        )
        tile_col = F.when(is_probe, F.col("line")).otherwise(
            self._own_block("size", "home")
        )
        tiled_df = (
            members.join(assignments.drop("star"), "doc_id")
            .withColumn("is_guest", F.explode(sides))
            .withColumn("line", F.explode(replicas))
            .withColumns(
                {"tile": F.xxhash64("node", tile_row, tile_col), "settled": is_resolved}
            )
            .select("tile", "is_guest", "star", "settled", "home", "signature")
        )
        min_agreement = self._forest.min_agreement
        return _partition_by_tile(tiled_df).mapInArrow(
            lambda batches: _iter_pair_batches(
                _find_candidate_blocks(batches, min_agreement), "origin", "home"
            ),
            "origin long, home long",
        )

    def _confirm(self, probes: DataFrame, doc_blocks: DataFrame) -> DataFrame:
        """Verify probes on the full sets and return edges connecting each to all its matches."""
        probe_counts = probes.groupBy("home").agg(F.count("*").alias("guests"))
        both_sides = union_all(
            side.withColumn("is_guest", F.lit(side is probes))
            for side in (doc_blocks, probes)
        )
        probe_salt = F.array(self._own_block("guests"))
        all_salts = self._all_blocks("guests")
        tiled_df = materialize(
            join_summary(both_sides, probe_counts, "home", counted_rows=probes.count())
            .withColumn(
                "lane",
                F.explode(F.when(F.col("is_guest"), probe_salt).otherwise(all_salts)),
            )
            .select("doc_id", F.xxhash64("home", "lane").alias("tile"), "is_guest")
        )
        shingle_words = self._width
        threshold_pct = self._forest.percent
        return _partition_by_tile(join_on_doc_id(self._texts, tiled_df)).mapInArrow(
            lambda batches: _iter_pair_batches(
                _find_similar_pairs(batches, shingle_words, threshold_pct),
                "guest",
                "host",
            ),
            "guest long, host long",
        )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "is_guest")


def _signature_matrix(signatures: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )


def _iter_pair_batches(
    pairs: Iterator[tuple[int, int]], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(pairs, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(ids, pa.int64()) for ids in zip(*chunk)], column_names
        )


def _find_candidate_blocks(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[tuple[int, int]]:
    """Yield each tile's distinct (probe, build) block pairs whose signatures agree enough."""
    records = (record for batch in batches for record in batch.to_pylist())
    for _, tile in groupby(records, itemgetter("tile")):
        sides = {
            side: list(rows) for side, rows in groupby(tile, itemgetter("is_guest"))
        }
        build_rows, block_pairs = sides.get(False, []), set()
        signatures = _signature_matrix(row["signature"] for row in build_rows)
        cluster_ids, block_ids, is_resolved = (
            np.array([row[name] for row in build_rows], dtype=np.int64)
            for name in ("star", "home", "settled")
        )
        for probe in sides.get(True, []):
            agreement = (signatures == _signature_matrix([probe["signature"]])).sum(
                axis=1
            )
            # Unresolved sets appear on both sides, so keep only one direction of each such pair.
            is_candidate = (agreement >= min_agreement) & (
                (is_resolved == 1) | (cluster_ids > probe["star"])
            )
            block_pairs.update(
                (probe["home"], block_id)
                for block_id in set(block_ids[is_candidate].tolist())
            )
        yield from block_pairs


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar (probe, build) document pairs in each tile."""

    def iter_records() -> Iterator[tuple[int, bool, int, np.ndarray]]:
        for chunk in iter_text_slices(batches, "text"):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            keys = zip(
                *(chunk[name].to_pylist() for name in ("tile", "is_guest", "doc_id"))
            )
            yield from ((*key, sets[i]) for i, key in enumerate(keys))

    for _, tile in groupby(iter_records(), itemgetter(0)):
        block_index = None
        for is_probe, rows in groupby(tile, itemgetter(1)):
            if not is_probe:
                block_index = _BlockIndex(*list(zip(*rows))[2:])
            elif block_index:
                for _, _, probe_id, shingles in rows:
                    yield from (
                        (probe_id, match_id)
                        for match_id in block_index.receive(shingles, threshold_pct)
                    )


class _BlockIndex:
    """An inverted index of a tile's build-side sets that tracks the components probes connect."""

    def __init__(self, doc_ids: tuple[int, ...], sets: tuple[np.ndarray, ...]) -> None:
        self._leaders = np.array(doc_ids)
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._shingles = shingles[order]
        self._holders = np.repeat(np.arange(len(doc_ids), dtype=np.int32), self._sizes)[
            order
        ]

    def receive(self, shingles: np.ndarray, threshold_pct: int) -> list[int]:
        """Return one document ID per component with a similar set, and merge those components."""
        starts = np.searchsorted(self._shingles, shingles)
        list_indices, offsets = expand_runs(
            np.searchsorted(self._shingles, shingles, side="right") - starts
        )
        overlap = np.bincount(
            self._holders[starts[list_indices] + offsets], minlength=len(self._sizes)
        )
        is_similar = 100 * overlap >= threshold_pct * (
            self._sizes + len(shingles) - overlap
        )
        component_ids = np.unique(self._leaders[is_similar])
        if len(component_ids) > 1:
            self._leaders[np.isin(self._leaders, component_ids)] = component_ids[0]
        return component_ids.tolist()
