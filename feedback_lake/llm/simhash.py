"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact, tiled Hamming search.

Fingerprints are deduplicated first, then partitioned into tiles of bounded size, each with a single
popcount. Tile pairs are compared exhaustively using XOR and popcount. A pair is skipped if its
popcounts differ by more than the radius, since that difference is a lower bound on the Hamming
distance.

Popcount pruning only halves the quadratic work, so tiles are also partitioned by lossless banding:
fingerprints within the radius match on k of `radius + k` bands of bits (Manku et al., 2007). Each
combination of k bands groups the fingerprints, using just enough bits to limit a group to a few
tiles. One band is enough for billions of fingerprints, and k increases for larger inputs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from feedback_lake.llm.corpus import (
    Columns,
    annotate,
    iter_rows,
    pack_with_row_key,
    map_batches,
    select_row_keys,
    text_hash,
    select_texts,
)
from feedback_lake.operators.components import (
    connected_components,
    find_component_roots,
)
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 8192

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_TILES_PER_GROUP = 4
_COMPARISONS_PER_BATCH = 2**16
# A cell id packs the group key in its high bits and the popcount in this many low bits.
_COUNT_BITS = 7


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and SimHash `fingerprint` (a signed 64-bit integer).

    A bit is set if it is set in over half of the shingles' XXH64 hashes, so a tie gives 0.
    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than
    `shingle_words` words is one shingle, and a null text or one without words has fingerprint 0.
    """

    def fingerprint_block(block: pa.Array) -> Columns:
        encoded = block.cast(pa.binary()).to_pylist()
        packed = b"".join(_fingerprint(text, shingle_words) for text in encoded)
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return annotate(
        select_texts(docs, text_hash()), lambda: fingerprint_block, "fingerprint long"
    )


def cluster_fingerprints(
    rows: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the connected components of fingerprints within Hamming distance `radius`.

    Returns (fingerprint, root) rows. The root is a component's minimum, and has no row of its own.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    distinct_fingerprints = materialize(rows.select("fingerprint").distinct())
    compare = partial(_compare_tiles, radius=radius)
    edges = map_batches(
        find_candidate_tile_pairs(distinct_fingerprints, radius, tile_size),
        compare,
        "one long, other long",
    )
    return connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's fingerprint and the `component_id` and `component_size` of its group.

    The id is the minimum `doc_id` in the connected component, and `is_first` flags that row. Null
    ids sort last, so the id is null only if every member's is. Texts without words are grouped
    like any other. Duplicate rows each produce an output row.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    roots = cluster_fingerprints(fingerprints, radius, tile_size)
    with_roots = lookup_join(
        fingerprints, roots, ["fingerprint"], "left", spread_by="doc_id", stored=True
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    groups = members.groupBy("root").agg(
        *alias_columns(leader=F.min(sort_key), component_size=count("*"))
    )
    return lookup_join(
        members, groups, ["root"], spread_by="doc_id", stored=True
    ).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        "component_size",
        (sort_key == col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one copy of the first row of each near-duplicate group, with all its columns."""
    first_row_keys = select_row_keys(
        group_near_duplicates(docs, shingle_words, radius).filter("is_first")
    )
    tiebreaker = to_json(col("document").dropFields("text"))
    deduplicated = first_per_key(pack_with_row_key(docs), ["row_key"], tiebreaker)
    # Use an inner join: the optimizer would push a semi-join below the deduplication step.
    return deduplicated.join(materialize(first_row_keys.distinct()), "row_key").select(
        "document.*"
    )


def find_candidate_tile_pairs(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the tile pairs (`lighter`, `heavier`) that may hold fingerprints within the radius.

    A cell is the subset of a group with one popcount. Large cells are hash-partitioned into tiles
    and pairs are keyed by tile, which spreads a large near-duplicate cluster across tasks.
    """
    group_keys = band_groups(
        radius,
        (distinct_fingerprints.count() // (_TILES_PER_GROUP * tile_size)).bit_length(),
    )
    cell_id = shiftleft("group", _COUNT_BITS) + bit_count("fingerprint")
    with_cells = distinct_fingerprints.withColumn(
        "group", explode(array(*group_keys))
    ).withColumn("cell", cell_id)
    cells = materialize(
        with_cells.groupBy("cell").agg(F.ceil(count("*") / tile_size).alias("tiles"))
    )
    tiles = materialize(
        lookup_join(with_cells, cells, ["cell"], spread_by="fingerprint", stored=True)
        .groupBy("cell", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("heavier"))
    )
    return (
        tiles.toDF("own_cell", "own_tile", "lighter")
        .withColumn("cell", explode(sequence("own_cell", col("own_cell") + radius)))
        .join(cells, "cell")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter("cell > own_cell OR tile >= own_tile")
        .join(tiles, ["cell", "tile"])
        .select("lighter", "heavier")
    )


def band_groups(radius: int, target_bits: int) -> list[Column]:
    """Return the group keys of `fingerprint`. Fingerprints within the radius share at least one.

    More matching bands supply more of the `target_bits`, but replicate a fingerprint to more groups.
    Each missing bit doubles the group size. The layout with the fewest comparisons is chosen.
    """

    def estimate_comparisons(matching_bands: int) -> int:
        missing_bits = max(
            0, target_bits - matching_bands * (64 // (radius + matching_bands))
        )
        return comb(radius + matching_bands, matching_bands) << missing_bits

    matching_bands = min(range(1, 65 - radius), key=estimate_comparisons)
    band_bits = 64 // (radius + matching_bands)
    used_bits = min(band_bits, ceil(target_bits / matching_bands))
    group_keys = []
    for index, bands in enumerate(
        combinations(range(radius + matching_bands), matching_bands)
    ):
        group_key = lit(index).cast("long")
        for band in bands:
            bits = shiftrightunsigned("fingerprint", band * band_bits)
            group_key = shiftleft(group_key, used_bits) + bits.bitwiseAND(
                2**used_bits - 1
            )
        group_keys.append(group_key)
    return group_keys


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")).size:
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + batch.size
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _find_pairs_within_radius(
    one: np.ndarray, other: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all fingerprint pairs from two tiles within Hamming distance `radius`."""
    rows_per_batch = max(1, _COMPARISONS_PER_BATCH // len(other))
    matches = []
    for start in range(0, len(one), rows_per_batch):
        diff_bits = (one[start : start + rows_per_batch, None] ^ other).view(np.uint64)
        matches.append(
            start * len(other) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    return np.divmod(np.concatenate(matches), len(other))


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """For each tile pair, yield edges from matched fingerprints to their local component roots."""
    for pair in iter_rows(batches):
        left, right = _find_pairs_within_radius(
            pair["lighter"], pair["heavier"], radius
        )
        nodes = np.concatenate([pair["lighter"], pair["heavier"]])
        roots = nodes[
            find_component_roots(len(nodes), left, len(pair["lighter"]) + right)
        ]
        if (is_non_root := nodes != roots).any():
            yield {"one": nodes[is_non_root], "other": roots[is_non_root]}
