"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are sorted into a global order, rarest first, which is range-partitioned into fragments.
Each document's shingle set is split into one segment per fragment. Partial overlaps are counted
per fragment and summed per pair (Rong et al., ICDE 2017), so no task needs both sets in full.

Candidate pairs are pruned first, using filters that produce no false negatives:

- a document must have enough shingles that also occur in other documents;
- documents with identical sets are deduplicated to one representative;
- two sets must share a prefix shingle, with enough shingles left in both (prefix and positional
  filtering);
- the Hamming distance of their parity bitmaps must not exceed the allowed symmetric difference.

Shingles are compared by hash, using at least 57 bits.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from wakeline.functions import sql_columns
from wakeline.llm.arrays import TokenizedBatch, hash_windows, map_batches, split_batches
from wakeline.llm.repeats import find_earlier_occurrences
from wakeline.llm.tables import lean_scratch, deduplicate_by_id
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.graphs import connected_components
from wakeline.storage.workspace import Scratch, materialize

_BITMAP_LONGS = 16
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "bitmap": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked when their shingle sets have ``100 * intersection >= percent * union``.
    A set holds the distinct sequences of ``width`` consecutive words, with A-Z lowercased. A text
    with fewer words is a single shingle; null or blank text has no shingles and is never linked.
    ``fragments`` (the number of vertical partitions) and ``tile`` (the number of sets along each
    side of a comparison tile) affect how the work is partitioned, not the result.
    """

    width: int = 5
    percent: int = 75
    fragments: int = 8
    tile: int = 2_048


def near_duplicate_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles`` and ``component_id`` per ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component.

    A large group of near-duplicates has quadratically many links, but few are needed to connect it.
    The first pass compares each document with the hub (best candidate) of each of its prefix
    shingles. The second pass compares all candidate pairs that are still in different groups.

    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    with lean_scratch(docs.sparkSession) as scratch:
        index = _PrefixIndex(docs, config, scratch)
        initial_groups = connected_components(index.links(index.hub_pairs()))
        cross_links = index.links(index.pairs_across(initial_groups)).select(
            "source", "target"
        )
        groups = connected_components(cross_links.union(initial_groups)).toDF(
            "representative_id", "component"
        )
        labelled = index.members.join(groups, "representative_id", "left")
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, representative_id) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping of documents to those sets.

    Links have ``source < target``, ``n_shared`` and ``n_union``. Their endpoints reference
    ``representative_id`` in the second DataFrame, which has one row per ``doc_id``. Null and
    duplicate ids are handled as in :func:`near_duplicate_groups`, which is far cheaper if only the
    groups are needed.
    """
    with lean_scratch(docs.sparkSession) as scratch:
        index = _PrefixIndex(docs, config, scratch)
        empty_groups = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component"
        )
        return materialize(index.links(index.pairs_across(empty_groups))), materialize(
            index.members
        )


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count the other documents linked to each ``doc_id`` as ``n_links``, including duplicates.

    Takes the two outputs of :func:`find_similar_pairs`. Documents with identical shingle sets are
    counted without being expanded into pairs.
    """
    copy_counts = materialize(
        members.groupBy("representative_id").agg(expr("count(*) AS copies"))
    )
    directed_links = links.selectExpr(
        "stack(2, source, target, target, source) AS (own, representative_id)"
    )
    neighbour_counts = directed_links.join(copy_counts, "representative_id").select(
        "own", "copies"
    )
    grouped = copy_counts.union(neighbour_counts).groupBy("representative_id")
    totals = materialize(grouped.agg(expr("sum(copies) - 1 AS n_links")))
    return members.join(totals, "representative_id").select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and rows with a null id."""
    groups = near_duplicate_groups(docs, config)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    return deduplicated.to(docs.schema)


class _PrefixIndex:
    """Intermediate tables for the join, covering the distinct sets that could have a link.

    ``_prefixes`` has one row per prefix shingle (``rank``) of each set. ``reach`` is the size of
    the largest set that it can link to if that shingle is the first one they share.
    """

    def __init__(self, docs: DataFrame, config: JaccardConfig, scratch: Scratch):
        self._percent = config.percent
        self._tile = config.tile
        self._stage = scratch.materialize
        sets = self._stage(
            self._sets(deduplicate_by_id(docs, "doc_id", "text"), config.width)
        )
        candidates = sets.filter("digest IS NOT NULL")
        min_ids = self._stage(
            candidates.groupBy("digest").agg(expr("min(doc_id) AS lowest"))
        )
        candidate_members = candidates.join(min_ids, "digest").select(
            "doc_id", "size", "lowest"
        )
        singletons = sets.filter("digest IS NULL").select("doc_id", "size", "doc_id")
        self.members = candidate_members.union(singletons).toDF(
            "doc_id", "n_shingles", "representative_id"
        )
        self._bitmaps = candidates.select("doc_id", "bitmap")

        representatives = broadcast_if_small(min_ids.selectExpr("lowest AS doc_id"))
        ordered_sets = self._stage(
            self._in_global_order(candidates.join(representatives, "doc_id"))
        )
        self._segments = self._stage(_segments(ordered_sets, config.fragments))
        self._prefixes = self._stage(self._prefix_rows(ordered_sets))

    def hub_pairs(self) -> DataFrame:
        """Pair each set with the hub of each prefix shingle, at most once per prefix row."""
        eligible = self._prefixes.filter("reach >= hub.size AND hub.reach >= size")
        return eligible.selectExpr(
            "doc_id", "hub.doc_id AS other_id", "size + hub.size AS sizes"
        )

    def pairs_across(self, groups: DataFrame) -> DataFrame:
        """Return all candidate pairs that pass the filters and belong to different groups.

        One side of each pair must be outside the largest group in the shingle's posting list, so
        members of that group are never compared with each other. Each shingle's comparisons are
        split into tiles to avoid skew: no task gets the whole posting list of a frequent shingle.
        """
        labelled = self._stage(
            self._prefixes.join(
                groups.toDF("doc_id", "component"), "doc_id", "left"
            ).selectExpr(
                "rank",
                "doc_id",
                "size",
                "reach",
                "coalesce(component, doc_id) AS component",
            )
        )
        counts_by_rank = labelled.groupBy("rank", "component").count().groupBy("rank")
        cross_group_ranks = counts_by_rank.agg(
            *sql_columns(
                "max(struct(count, component)).component AS largest",
                f"ceil((sum(count) - max(count)) / {self._tile}) AS lanes",
                f"ceil(sum(count) / {self._tile}) AS bands",
            )
        ).filter("lanes > 0")
        postings = self._stage(
            labelled.join(self._stage(cross_group_ranks), "rank").join(
                self._bitmaps, "doc_id"
            )
        )
        hamming_distance = " + ".join(
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_LONGS)
        )
        join_condition = f"""
            a.rank = b.rank AND a.lane = b.lane AND a.band = b.band
            AND (a.component < b.component OR b.component = b.largest)
            AND a.reach >= b.size AND b.reach >= a.size
            AND ({hamming_distance}) * {100 + self._percent} <= (a.size + b.size) * {100 - self._percent}
        """
        outside_largest = _replicate_to_tiles(
            postings.filter("component != largest"), "lane", "band"
        ).alias("a")
        return outside_largest.join(
            _replicate_to_tiles(postings, "band", "lane").alias("b"),
            expr(join_condition),
        ).selectExpr("a.doc_id", "b.doc_id AS other_id", "a.size + b.size AS sizes")

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, summing overlaps across all fragments."""
        pairs = candidates.filter("doc_id != other_id").selectExpr(
            "least(doc_id, other_id) AS source",
            "greatest(doc_id, other_id) AS target",
            "sizes",
        )
        segment_pairs = (
            self._stage(pairs.distinct())
            .join(self._segments.toDF("source", "fragment", "own"), "source")
            .join(
                self._segments.toDF("target", "fragment", "other"),
                ["target", "fragment"],
            )
        )
        overlaps = segment_pairs.groupBy("source", "target", "sizes").agg(
            expr("sum(size(array_intersect(own, other))) AS n_shared")
        )
        pair_stats = overlaps.selectExpr(
            "source", "target", "n_shared", "sizes - n_shared n_union"
        )
        return pair_stats.filter(f"100 * n_shared >= {self._percent} * n_union")

    def _sets(self, docs: DataFrame, width: int) -> DataFrame:
        """Return each shingle set's ``size``, plus the set if enough of it occurs elsewhere."""
        percent = self._percent

        def hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sets = _shingle_sets(texts, width)
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingles) for shingles in sets]
            )
            return np.concatenate(sets), row_indices, np.zeros_like(row_indices)

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                rows = batch.select(["doc_id", "shared"]).to_pylist()
                for row, shingles in zip(rows, _shingle_sets(batch["text"], width)):
                    row["size"] = len(shingles)
                    if row["shared"] and 100 * row["shared"] >= percent * len(shingles):
                        row |= _summarize_set(shingles)
                yield pa.RecordBatch.from_pylist(rows, _SET_SCHEMA)

        # This is an upper bound: a shingle's first document is counted once per later document.
        occurrences = find_earlier_occurrences(docs, hash_shingles).selectExpr(
            "explode(array(doc_id, earlier_doc_id)) AS doc_id", "hashes"
        )
        shared_counts = self._stage(
            occurrences.groupBy("doc_id").agg(expr("sum(hashes) AS shared"))
        )
        return map_batches(
            docs.join(broadcast_if_small(shared_counts), "doc_id", "left"),
            summarize_batches,
            "doc_id long, size long, digest binary, bitmap array<long>, shingles array<long>",
        )

    def _in_global_order(self, sets: DataFrame) -> DataFrame:
        """Return the sorted ``ranks`` of the shingles that each set shares with any other set.

        A rank is the shingle's hash with its log-scaled frequency in the high bits.
        """
        postings = sets.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
        frequencies = postings.groupBy("shingle").count().filter("count > 1")
        rank_expr = "shiftleft(least(floor(2 * log2(count)), 63), 57) | shiftrightunsigned(shingle, 7)"
        ranked = postings.join(self._stage(frequencies), "shingle").selectExpr(
            "doc_id", "size", f"{rank_expr} AS rank"
        )
        grouped = ranked.repartition("doc_id").groupBy("doc_id", "size")
        ordered_sets = grouped.agg(expr("sort_array(collect_list(rank)) AS ranks"))
        return ordered_sets.filter(f"100L * size(ranks) >= {self._percent} * size")

    def _prefix_rows(self, ordered_sets: DataFrame) -> DataFrame:
        """Return the prefix shingles that could match another set, each with its ``hub``.

        The hub is the set in the shingle's posting list with the highest ``reach / size`` ratio.
        """
        surplus_expr = f"size(ranks) - ({self._percent} * size + 99) div 100"
        reach_expr = (
            f"{100 + self._percent}L * (shared - at) div {self._percent} - size"
        )
        prefixes = ordered_sets.selectExpr(
            *("doc_id", "size", "size(ranks) AS shared"),
            f"slice(ranks, 1, int({surplus_expr}) + 1) AS prefix",
        )
        prefixes = prefixes.selectExpr(
            "doc_id", "size", "shared", "posexplode(prefix) AS (at, rank)"
        )
        prefixes = prefixes.selectExpr(
            "rank", "doc_id", "size", f"{reach_expr} AS reach"
        )
        rank_stats = prefixes.groupBy("rank").agg(
            expr("max(struct(reach / size AS slack, doc_id, size, reach)) AS hub"),
            *sql_columns("min(size) AS smallest", "count(*) AS holders"),
        )
        shared_prefixes = prefixes.join(
            self._stage(rank_stats.filter("holders > 1")), "rank"
        )
        return shared_prefixes.filter("reach >= smallest").drop("smallest", "holders")


def _replicate_to_tiles(
    postings: DataFrame, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each row to one tile on ``hash_axis`` and copy it to all tiles on ``replicate_axis``."""
    return postings.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id), {hash_axis}s) AS {hash_axis}",
        f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
    )


def _segments(ordered_sets: DataFrame, num_fragments: int) -> DataFrame:
    """Split each set into one ``segment`` per ``fragment``, using quantiles to balance the load."""
    ranks = ordered_sets.selectExpr("explode(ranks) AS rank")
    quantiles = [i / num_fragments for i in range(num_fragments)]
    pivots = ranks.select(percentile_approx("rank", quantiles, 100)).first()[0] or []
    boundaries = sorted({-1, *pivots[1:], 2**63 - 1})
    filter_exprs = (
        f"filter(ranks, r -> r > {low}L AND r <= {high}L)"
        for low, high in pairwise(boundaries)
    )
    segments_expr = (
        f"posexplode(array({', '.join(filter_exprs)})) AS (fragment, segment)"
    )
    return ordered_sets.selectExpr("doc_id", segments_expr).filter("size(segment) > 0")


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = hash_windows(word_hashes, width)
    sets = []
    for start, end in pairwise(words.firsts.tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(hash_windows(word_hashes[start:end], max(end - start, 1)))
    return sets


def _summarize_set(shingles: np.ndarray) -> dict:
    """Return the shingles, their digest and a parity bitmap in which each shingle flips one bit."""
    num_bits = 64 * _BITMAP_LONGS
    parity = np.bincount((shingles % num_bits).astype(np.int64), minlength=num_bits) & 1
    return {
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
        "bitmap": np.packbits(parity).view(np.int64),
        "shingles": shingles.view(np.int64),
    }
