"""Mix data sources to target weights using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed
number of words. Each output shard samples how many blocks to draw from each source. A source's
draws are numbered across shards and mapped to block indexes through a per-epoch pseudorandom
permutation, so blocks are sampled without replacement within an epoch. Joining draws to blocks on
the index produces the mixture. Only ids and sizes are shuffled until the text is requested.

All randomness is hash-based, so reruns and task retries produce the same mixture.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

from wakeline.llm.tables import WHITESPACE_PATTERN, WORD_PATTERN, deduplicate_by_id
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.sequences import with_sequential_ids, with_running_total
from wakeline.storage.workspace import materialize

# Null-safe join key for the source column.
_STREAM_KEY_SQL = "coalesce('+' || source, '-') AS stream"
_TICKETS_PER_CELL = 4_096
_SHUFFLE_ROUNDS = 48


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (the word count, 0 for null or blank text).

    A null source is treated as a regular source. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    return materialize(docs.select("doc_id", "source", size))


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, nulls last.
    """
    sources = sizes.select("source").distinct()
    ranked = with_sequential_ids(
        sources, "place", ["source IS NULL", "source"], above=-1
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select("source", weights[col("place") % len(pattern)].alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word count of each ``source``.

    A budget of ``volume`` times the total word count is allocated by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed until no target
    exceeds its cap. Sources missing from ``weights`` get a target of 0.
    """
    source_sizes = sizes.groupBy("source").agg(expr("sum(size) AS source_size"))
    source_weights = weights.groupBy(expr("source AS listed")).agg(
        expr("sum(weight) AS weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, expr("source <=> listed"), "left").selectExpr(
            *("source", "source_size", "double(coalesce(weight, 0)) AS weight"),
            f"{max_epochs}D * source_size AS ceiling",
        )
    )
    # Water-filling: words per unit of weight increase monotonically until no more sources are capped.
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = f"weight * {words_per_weight}D < ceiling"
        budget, uncapped_weight, num_uncapped = sources.selectExpr(
            f"{volume}D * sum(source_size) - sum(if({is_uncapped}, 0, ceiling))",
            f"sum(if({is_uncapped}, weight, 0))",
            f"count_if({is_uncapped})",
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            target_sql = f"least(weight * {words_per_weight}D, ceiling) AS target"
            return sources.selectExpr("source", "source_size", target_sql)
        words_per_weight = max(words_per_weight, budget / uncapped_weight)
        prev_num_uncapped = num_uncapped


def build_mixture(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture, with one row per sampled piece of a document.

    A piece is ``length`` words of ``doc_id``, beginning at word ``start``, sampled in ``epoch``.
    It is located at ``offset`` in the block assigned to ``slot`` of ``shard``. Each shard has about
    ``shard_blocks`` blocks. A source's last block is truncated to match its rounded target exactly.
    Long documents span multiple blocks, and documents with no words are never sampled.
    """
    quotas = targets.selectExpr(
        _STREAM_KEY_SQL, "source_size", "bigint(round(target)) AS words"
    )
    quotas = quotas.filter("words > 0").selectExpr(
        "*", f"(source_size + {block_words - 1}) div {block_words} AS blocks"
    )
    remainder_blocks = f"(words % source_size + {block_words - 1}) div {block_words}"
    quotas = materialize(
        quotas.selectExpr(
            "*", f"words div source_size * blocks + {remainder_blocks} draws"
        )
    )

    draws = _sample_shard_draws(quotas, shard_blocks, seed).selectExpr(
        "*", "draw div blocks AS epoch", "draw % blocks AS place"
    )
    # Keep each source's partial block last so the word count preceding each draw is known.
    num_full_blocks = f"(source_size div {block_words})"
    permuted_index = permutation_sql(
        "place", num_full_blocks, f"xxhash64({seed}, stream, epoch)"
    )
    window_spec = (
        f"PARTITION BY shard ORDER BY xxhash64({seed}, stream, draw), stream, draw"
    )
    slots = draws.selectExpr(
        *("stream", "shard", f"row_number() OVER ({window_spec}) - 1 AS slot", "epoch"),
        f"if(place < {num_full_blocks}, {permuted_index}, place) AS block",
        f"words - epoch * source_size - place * {block_words} AS wanted",
    )
    pieces = materialize(slots).join(
        _split_into_blocks(sizes, block_words, seed), ["stream", "block"]
    )
    return pieces.filter("offset < wanted").selectExpr(
        *("shard", "slot", "offset", "source", "epoch", "doc_id", "start"),
        "least(length, wanted - offset) AS length",
    )


def mixed_documents(
    docs: DataFrame, pieces: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sampled document and ``epoch``.

    Rows also have ``doc_id``, ``text``, ``source`` and the pass-through string columns in
    ``carried``. Fully sampled documents keep their text unchanged. Partially sampled documents
    keep only the words in sampled blocks, each with its trailing whitespace.
    """
    sampled_ranges = pieces.groupBy("doc_id", "epoch").agg(
        expr("sort_array(collect_list(struct(start, length))) AS _parts")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text", "source", *carried)
    words = regexp_extract_all(
        "text",
        lit(f"(?:^{WHITESPACE_PATTERN}+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        0,
    )

    def concat_parts(word_array: Column) -> Column:
        parts = transform(
            "_parts", lambda part: F.slice(word_array, part.start + 1, part.length)
        )
        return array_join(flatten(parts), "")

    # Wrap the words in a single-element array so the text is split once, not once per part.
    text = transform(array(words), concat_parts)[0]
    joined = unique_docs.join(broadcast_if_small(materialize(sampled_ranges)), "doc_id")
    return joined.withColumn("text", text).select(*unique_docs.columns, "epoch")


def permutation_sql(index: str, size: str, key: str) -> str:
    """Return SQL that maps ``index`` through a pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which works for any
    size and needs no sort or lookup table.
    """
    partner = f"pmod(pmod(swap_key, {size}) - at, {size})"
    return f"""aggregate(
        transform(sequence(1, {_SHUFFLE_ROUNDS}), swap -> xxhash64({key}, swap)),
        bigint({index}),
        (at, swap_key) -> if(xxhash64(swap_key, greatest(at, {partner})) < 0, {partner}, at))"""


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document pieces that make up each ``block`` of each source."""
    hashed_docs = sizes.filter("size > 0").selectExpr(
        "*", _STREAM_KEY_SQL, f"xxhash64({seed}, doc_id) AS turn"
    )
    doc_offsets = with_running_total(
        hashed_docs,
        "beyond",
        ["stream"],
        ["turn", "doc_id"],
        "shiftright(turn, 52)",
        "size",
    )
    block_range = (
        f"sequence((beyond - size) div {block_words}, (beyond - 1) div {block_words})"
    )
    piece_start = f"greatest(beyond - size, block * {block_words})"
    return doc_offsets.selectExpr("*", f"explode({block_range}) AS block").selectExpr(
        *("stream", "block", "source", "doc_id"),
        f"{piece_start} - block * {block_words} AS offset",
        f"{piece_start} - (beyond - size) AS start",
        f"least(beyond, (block + 1) * {block_words}) - {piece_start} AS length",
    )


def _sample_shard_draws(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Expand the quotas to one row per ``draw`` of a source, each assigned to a ``shard``.

    Per-shard counts are multinomial: each slot samples a source in proportion to its quota. The
    cumulative counts across shards are then rescaled so each source's total equals its quota.
    """
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 0
    num_shards = max(math.ceil(total_draws / shard_blocks), 1)
    hashed_quotas = quotas.selectExpr(
        "stream", "draws", "0 AS urn", "xxhash64(stream) AS turn"
    )
    source_ranges = with_running_total(
        hashed_quotas,
        "beyond",
        ["urn"],
        ["turn", "stream"],
        "shiftright(turn, 52)",
        "draws",
    )
    bin_bounds = f"(beyond - draws) div {_TICKETS_PER_CELL}, (beyond - 1) div {_TICKETS_PER_CELL}"
    binned_ranges = materialize(
        source_ranges.selectExpr("*", f"explode(sequence({bin_bounds})) AS cell")
    )
    samples = quotas.sparkSession.range(total_draws).selectExpr(
        f"id % {num_shards} AS shard",
        f"pmod(xxhash64({seed}, id), {max(total_draws, 1)}) AS ticket",
    )
    join_condition = f"ticket div {_TICKETS_PER_CELL} = cell AND ticket >= beyond - draws AND ticket < beyond"
    sampled_sources = samples.join(binned_ranges, expr(join_condition)).select(
        "stream", "shard"
    )
    # Add one sample per source so that very small sources are never missed by chance.
    extra_samples = quotas.selectExpr(
        "stream", f"pmod(xxhash64({seed}, stream), {num_shards})"
    )
    counts = (
        sampled_sources.union(extra_samples)
        .groupBy("stream", "shard")
        .agg(expr("count(*) AS picks"))
    )
    counts = materialize(counts)

    running_counts = with_running_total(
        counts, "so_far", ["stream"], ["shard"], "shard div 4096", "picks"
    )
    source_totals = (
        counts.groupBy("stream")
        .agg(expr("sum(picks) AS all_picks"))
        .join(quotas, "stream")
    )
    draw_ranges = running_counts.join(
        broadcast_if_small(source_totals), "stream"
    ).selectExpr(
        *quotas.columns,
        "shard",
        "cast(so_far - picks AS decimal(18)) * draws div all_picks AS first_draw",
        "cast(so_far AS decimal(18)) * draws div all_picks - 1 AS last_draw",
    )
    return draw_ranges.filter("first_draw <= last_draw").selectExpr(
        *quotas.columns, "shard", "explode(sequence(first_draw, last_draw)) AS draw"
    )
