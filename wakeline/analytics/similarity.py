"""Approximate nearest-neighbour search for vessels with similar routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import grid_cell
from wakeline.operators.distribution import repartition_for_parallelism
from wakeline.operators.sequences import window_clause
from wakeline.storage.workspace import materialize

# MinHash signature length. It is prime so that every stride cycles through all positions.
_NUM_HASHES = 61
_KEY_LENGTH = 12

# Visited cells are compared in tiles of 8 by 8 cells, each encoded as a 64-bit mask.
_TILE_COLUMNS = ["tile_x", "tile_y"]


def similar_routes(
    fixes: DataFrame,
    cells_per_degree: int = 20,
    min_cells: int = 5,
    min_similarity: float = 0.5,
    num_orderings: int = 61,
) -> DataFrame:
    """Find each vessel's best match by the Jaccard similarity of their visited grid cells.

    Vessels are sorted by ``num_orderings`` orderings of their MinHash values, which places similar
    vessels next to each other (LSH forest; Bawa, Condie and Ganesan, WWW 2005). Only adjacent
    vessels are compared, so the cost stays linear even when thousands of vessels share a route.
    The search is approximate, but the reported similarity is exact.
    """
    visited_cells = fixes.withColumns(grid_cell(cells_per_degree)).select(
        "mmsi", "cell_x", "cell_y"
    )
    visited_cells = materialize(visited_cells.distinct())
    minhash_sql = ", ".join(
        f"min(hash(xxhash64({i}, cell_x, cell_y)))" for i in range(_NUM_HASHES)
    )
    signatures = visited_cells.groupBy("mmsi").agg(
        *sql_columns("count(*) AS cells", f"array({minhash_sql}) AS signature")
    )
    pairs = _find_candidate_pairs(
        signatures.filter(f"cells >= {min_cells}"), num_orderings
    ).filter(
        f"least(a.cells, b.cells) >= {min_similarity} * greatest(a.cells, b.cells)"
    )
    similar_pairs = _with_similarity(pairs, visited_cells).filter(
        f"similarity >= {min_similarity}"
    )
    matches = similar_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (mmsi, match_mmsi)", "similarity"
    )
    return matches.groupBy("mmsi").agg(
        *sql_columns(
            "min_by(match_mmsi, struct(-similarity, match_mmsi)) AS match_mmsi",
            "max(similarity) AS similarity",
        )
    )


def _find_candidate_pairs(signatures: DataFrame, num_orderings: int) -> DataFrame:
    """Return vessel pairs adjacent in any ordering, as (mmsi, cells) structs ``a`` and ``b``."""
    stride = f"(1 + (ordering + ordering DIV {_NUM_HASHES}) % {_NUM_HASHES - 1})"
    key_parts = (
        f"signature[int((ordering + {i} * {stride}) % {_NUM_HASHES})]"
        for i in range(_KEY_LENGTH)
    )
    keyed_vessels = (
        repartition_for_parallelism(signatures, "mmsi")
        .selectExpr("*", f"explode(sequence(0, {num_orderings - 1})) AS ordering")
        .selectExpr(
            "struct(mmsi, cells) AS vessel",
            "ordering",
            f"array({', '.join(key_parts)}) AS key",
        )
    )
    window = window_clause(
        ["key[0]", "key[1]", "ordering"], ["key", "vessel.cells", "vessel.mmsi"]
    )
    adjacent_pairs = keyed_vessels.selectExpr(
        "vessel", f"lag(vessel) {window} AS other"
    )
    return adjacent_pairs.filter("other IS NOT NULL").selectExpr(
        "least(vessel, other) AS a", "greatest(vessel, other) AS b"
    )


def _with_similarity(pairs: DataFrame, visited_cells: DataFrame) -> DataFrame:
    tiles = visited_cells.groupBy(
        *sql_columns(
            "mmsi", "shiftright(cell_x, 3) AS tile_x", "shiftright(cell_y, 3) AS tile_y"
        )
    ).agg(expr("bit_or(shiftleft(1L, (cell_x & 7) * 8 + (cell_y & 7))) AS mask"))
    pair_sizes = pairs.selectExpr(
        "a.mmsi AS a", "b.mmsi AS b", "a.cells + b.cells AS cells"
    )
    distinct_pairs = pair_sizes.distinct()
    shared_tiles = distinct_pairs.join(
        tiles.toDF("a", *_TILE_COLUMNS, "mask_a"), "a"
    ).join(tiles.toDF("b", *_TILE_COLUMNS, "mask_b"), ["b", *_TILE_COLUMNS])
    intersection_sizes = shared_tiles.groupBy("a", "b", "cells").agg(
        expr("sum(bit_count(mask_a & mask_b)) AS both")
    )
    return intersection_sizes.selectExpr(
        "a", "b", "`both` / (cells - `both`) AS similarity"
    )
