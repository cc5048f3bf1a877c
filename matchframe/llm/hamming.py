"""Link 64-bit values within a small Hamming distance using meet-in-the-middle ball hashing.

Two values at most r bits apart share a variant within ceil(r / 2) bit flips of both. Each value
emits all variants in that Hamming ball, the variants are shuffled, and colliding values are linked.

A ball is large (2,081 variants for r = 3), so it is packed for the shuffle. Variants are
partitioned by their bit prefix, or *cell*. All of a value's variants in one cell are encoded as one
row, which the receiving task expands. Hot cells are split using longer prefixes, up to all 64 bits.
"""

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches
from matchframe.llm.components import EDGE_SCHEMA, compute_star_edges
from matchframe.llm.staging import split_hot_keys

MAX_RADIUS = 4
MAX_CELL_VARIANTS = 500_000

# Number of suffix bits excluded from the cell prefix, from the coarsest cells to single variants.
_OPEN_BITS = (52, 40, 28, 16, 0)


def find_near_duplicate_edges(
    values: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return edges (a, b) connecting distinct `value`s within Hamming distance `radius`.

    The edges have the same connected components as the full set of matching pairs, but are far
    fewer: values that share a variant are verified against one representative instead of pairwise,
    and each task reduces its edges to star graphs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"ball hashing is practical for radii from 0 to {MAX_RADIUS}")
    max_flips = (radius + 1) // 2
    rows_by_level, prev_suffix_bits = [], 64
    hot_rows = values.select("value", F.col("value").alias("variant"))
    for suffix_bits in _OPEN_BITS:
        rows = _expand_bit_flips(
            hot_rows, range(suffix_bits, prev_suffix_bits), max_flips
        )
        ball_sizes = [
            sum(comb(suffix_bits, k) for k in range(n_flips + 1))
            for n_flips in range(max_flips + 1)
        ]
        variant_count = F.sum(F.lit(ball_sizes)[_remaining_flips(max_flips)])
        regular_rows, hot_rows = (
            split_hot_keys(rows, "cell", variant_count, max_cell_variants)
            if suffix_bits
            else (rows, None)
        )
        rows_by_level.append(
            regular_rows.select("cell", "value", F.lit(suffix_bits).alias("open_bits"))
        )
        if hot_rows is None:
            break
        prev_suffix_bits = suffix_bits

    def kernel(batch):
        yield compute_star_edges(
            *_link_collisions(*_enumerate_variants(batch, max_flips), radius)
        )

    return map_batches(
        reduce(DataFrame.union, rows_by_level), kernel, EDGE_SCHEMA, group="cell"
    ).distinct()


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view("i8")


def _remaining_flips(max_flips: int) -> Column:
    return max_flips - F.bit_count(F.col("value").bitwiseXOR(F.col("variant")))


def _expand_bit_flips(rows: DataFrame, bits: range, max_flips: int) -> DataFrame:
    """Apply every combination of the remaining flips to `bits`, leaving lower bits unexpanded."""
    mask_literals = (
        ",".join(f"{m}L" for m in _flip_masks(bits, n_flips))
        for n_flips in range(max_flips + 1)
    )
    masks = F.array(*(F.expr(f"array({masks})") for masks in mask_literals))
    exploded = rows.select(
        "value", "variant", F.explode(masks[_remaining_flips(max_flips)]).alias("mask")
    )
    variant = F.col("variant").bitwiseXOR(F.col("mask"))
    cell = F.shiftright(variant, bits.start)
    return exploded.select("value", variant.alias("variant"), cell.alias("cell"))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _enumerate_variants(batch, max_flips: int) -> tuple[np.ndarray, np.ndarray]:
    """Expand packed rows into all their variants and the source value of each variant."""
    cells, values, suffix_bits = (
        column.to_numpy().astype(np.int64) for column in batch.columns
    )
    base_variants = cells << suffix_bits | values & (1 << suffix_bits) - 1
    remaining_flips = max_flips - _hamming_distance(base_variants, values)
    variants, sources = [], []
    for n_bits, n_flips in sorted(
        set(zip(suffix_bits.tolist(), remaining_flips.tolist()))
    ):
        in_group = (suffix_bits == n_bits) & (remaining_flips == n_flips)
        masks = _flip_masks(range(n_bits), n_flips)
        variants.append((base_variants[in_group, None] ^ masks).ravel())
        sources.append(values[in_group].repeat(len(masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _link_collisions(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Link each variant's source values to a hub, a source within floor(radius / 2) flips of it.

    A pair collides on several variants, but only one is needed: the variant where the nearer value
    flips the pair's highest differing bits. The hub is therefore the near source with the largest
    flip mask, and far sources with an even larger mask are handled at another variant.
    """
    is_near = _hamming_distance(variants, sources) <= radius // 2
    masks = (variants ^ sources).view(np.uint64)
    near_idx = np.flatnonzero(is_near)
    near_idx = near_idx[np.argsort(masks[near_idx])[::-1]]
    hub_variants, first_idx = np.unique(variants[near_idx], return_index=True)
    variant_idx = pd.Index(hub_variants).get_indexer(variants)
    matched_idx = np.flatnonzero(variant_idx >= 0)
    hub_idx = near_idx[first_idx][variant_idx[matched_idx]]
    is_candidate = (
        is_near[matched_idx] | (masks[matched_idx] < masks[hub_idx]) | (radius == 1)
    )
    a = sources[matched_idx[is_candidate]]
    b = sources[hub_idx[is_candidate]]
    is_match = (a != b) & (_hamming_distance(a, b) <= radius)
    return a[is_match], b[is_match]
