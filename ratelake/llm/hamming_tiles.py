"""Exact Hamming-distance search over 64-bit fingerprints, using tiled pairwise comparison.

Fingerprints are ordered by popcount (number of set bits) and split into tiles. The difference between two popcounts
is a lower bound on the Hamming distance, so a tile is only compared with tiles whose popcounts are within the radius
of its own. Each candidate tile pair is one row, compared using XOR and popcount.

This pruning only reduces the quadratic cost by a constant factor. The corpus is therefore also split into buckets
(the `sheet` column) of roughly fixed size, such that any two fingerprints within the radius share a bucket. No match
is missed, and the work per fingerprint stays nearly constant as the corpus grows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.components import unite
from ratelake.operators.skew import skew_join
from ratelake.session import shuffle_partitions
from ratelake.workspace import ScratchFolder

TILE_SIZE = 8192
BUCKET_SIZE = 65_536

# Number of distances computed per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16
_MAX_MASKS = 256


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchFolder,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`node`, `other`) between distinct `fingerprint` values within Hamming distance `radius`.

    The edges give the same connected components as the full set of matching pairs. Each tile pair emits only a
    spanning forest of its matches, so a dense cluster produces no more rows than it has members. `tile_size` and
    `bucket_size` control how the work is partitioned and don't affect the components.
    """
    masks = build_bucket_masks(fingerprints.count() / bucket_size, radius)
    tiles = scratch.keep(_build_tiles(fingerprints, masks, radius, tile_size))
    return build_tile_pairs(tiles).mapInArrow(
        partial(_compare_pairs, radius), "node bigint, other bigint"
    )


def build_bucket_masks(target_buckets: float, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Each mask yields about `target_buckets` buckets. Given `radius + k` disjoint bit blocks, two such fingerprints
    agree on at least `k`, so there is one mask per combination of `k` blocks. `k` is chosen to minimize the number
    of comparisons; `k = 0` gives a single bucket.
    """
    target_bits = math.ceil(math.log2(max(target_buckets, 1)))

    def block_width(k: int) -> int:
        return min(math.ceil(target_bits / k), 64 // (radius + k)) if k else 0

    candidate_ks = (k for k in range(64) if math.comb(radius + k, k) <= _MAX_MASKS)
    k = min(
        candidate_ks,
        key=lambda k: math.comb(radius + k, k)
        / 2 ** min(k * block_width(k), target_bits),
    )
    block_masks = [
        (1 << block_width(k)) - 1 << block * block_width(k)
        for block in range(radius + k)
    ]
    return [sum(combination) for combination in combinations(block_masks, k)]


def build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return `members` and `partners` for each candidate tile pair. `partners` is null for a self-pair."""
    join_keys = ["sheet", "low", "high"]
    n_partitions = shuffle_partitions(tiles.sparkSession)
    lower = tiles.selectExpr(
        "sheet",
        "tile AS low",
        "explode(sequence(tile, last_partner)) AS high",
        "members",
    )
    upper = tiles.selectExpr(
        "sheet",
        "explode(sequence(first_partner, tile)) AS low",
        "tile AS high",
        "members",
    )
    upper = upper.selectExpr(*join_keys, "if(low < high, members, NULL) AS partners")
    # Tile pairs are CPU-heavy for their size, so use a fixed partition count rather than one based on data size.
    return (
        lower.repartition(n_partitions, *join_keys)
        .join(upper.repartition(n_partitions, *join_keys), join_keys)
        .select("members", "partners")
    )


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], radius: int, tile_size: int
) -> DataFrame:
    """Return each tile's `members` and the range of tiles in its bucket with popcounts within `radius`.

    Only a histogram of at most 65 rows per bucket is sorted. Fingerprints with the same popcount are positioned by
    hash, which splits even a skewed bucket into tiles of about `tile_size`.
    """
    signed_masks = (mask - (mask >> 63 << 64) for mask in masks)
    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in signed_masks
    )
    bucketed_df = fingerprints.selectExpr(
        "fingerprint",
        f"explode(array({bucket_exprs})) AS sheet",
        "bit_count(fingerprint) AS population",
    )

    def cumulative_count(frame_end: int):
        window = (
            Window.partitionBy("sheet")
            .orderBy("population")
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return F.coalesce(F.sum("count").over(window), F.lit(0))

    offset_columns = {
        "below_reach": cumulative_count(-radius - 1),
        "below": cumulative_count(-1),
        "through_reach": cumulative_count(radius),
    }
    histogram = (
        bucketed_df.groupBy("sheet", "population").count().withColumns(offset_columns)
    )
    return (
        skew_join(bucketed_df, histogram, ["sheet", "population"], "inner")
        .groupBy(
            "sheet",
            F.expr(
                f"(below + pmod(xxhash64(fingerprint), count)) div {tile_size} AS tile"
            ),
        )
        .agg(
            F.expr("collect_list(fingerprint) AS members"),
            F.expr(f"min(below_reach) div {tile_size} AS first_partner"),
            F.expr(f"(max(through_reach) - 1) div {tile_size} AS last_partner"),
        )
    )


def _compare_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["members"], batch["partners"]):
            tiles = [
                _sort_by_popcount(tile.values.to_numpy().view(np.uint64))
                for tile in pair
                if tile.is_valid
            ]
            nodes = np.concatenate(tiles).view(np.int64)
            order = np.argsort(nodes)
            ranks = np.argsort(order)
            roots = np.arange(len(nodes))
            for left_indices, right_indices in _find_neighbor_indices(
                tiles[0], tiles[-1], radius
            ):
                unite(
                    roots,
                    ranks[left_indices],
                    ranks[right_indices + len(nodes) - len(tiles[-1])],
                )
            is_non_root = roots != np.arange(len(nodes))
            if is_non_root.any():
                yield pa.record_batch(
                    {
                        "node": nodes[order[is_non_root]],
                        "other": nodes[order[roots[is_non_root]]],
                    }
                )


def _find_neighbor_indices(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of pairs within `radius`, in chunks. Each chunk is also pruned by popcount."""
    left_popcounts = np.bitwise_count(left).astype(int)
    right_popcounts = np.bitwise_count(right)
    starts = (
        np.arange(len(left)) + 1
        if left is right
        else np.searchsorted(right_popcounts, left_popcounts - radius)
    )
    stops = np.searchsorted(right_popcounts, left_popcounts + radius, "right")
    chunk_size = max(1, _CELLS_PER_CHUNK // len(right))
    for offset in range(0, len(left), chunk_size):
        chunk = left[offset : offset + chunk_size]
        start = starts[offset]
        stop = stops[offset + len(chunk) - 1]
        matches = np.flatnonzero(
            np.bitwise_count(chunk[:, None] ^ right[start:stop]) <= radius
        )
        if len(matches):
            rows, columns = np.divmod(matches, stop - start)
            yield rows + offset, columns + start


def _sort_by_popcount(tile: np.ndarray) -> np.ndarray:
    return tile[np.argsort(np.bitwise_count(tile), kind="stable")]
