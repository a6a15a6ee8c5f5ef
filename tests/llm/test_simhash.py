"""Test SimHash against a pure-Python fingerprint and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import array

from feedback_lake.llm import simhash
from feedback_lake.llm.simhash import (
    band_groups,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
    find_candidate_tile_pairs,
)
from feedback_lake.operators.frames import from_dicts
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.llm.documents import (
    ascii_lower,
    document,
    make_documents_df,
    make_dirty_rows,
    generate_text,
    split_words,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bits = [
        2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        for bit in range(64)
    ]
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def connected_components(fingerprints, radius):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def make_fingerprint_chains(spark):
    """Build fingerprint chains from boundary and random values, flipping 1-5 bits per step."""
    rng, fingerprints = random.Random(0), set()
    for value in [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(12)]]:
        for _ in range(40):
            fingerprints.add(signed(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return fingerprints, from_dicts(
        spark, [{"fingerprint": v} for v in fingerprints], "fingerprint long"
    )


def test_fingerprints_and_components_match_reference(spark):
    long_text = generate_text("original", 600)
    rows = make_dirty_rows() + [
        document(200 - n, f"{long_text} {generate_text(n, n)}") for n in range(30)
    ]
    rows.append(document(300, "four words tie often"))
    fingerprints = [fingerprint(row["text"]) for row in rows]
    components = connected_components(fingerprints, 3)
    assert max(map(len, components.values())) > 3

    def build_expected_row(row, doc_fingerprint):
        member_ids = [
            other["doc_id"]
            for other, value in zip(rows, fingerprints)
            if value in components[doc_fingerprint]
        ]
        min_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        component = {"component_id": min_id, "component_size": len(member_ids)}
        return {"doc_id": row["doc_id"], "fingerprint": doc_fingerprint, **component}

    result_df = group_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(result_df), map(build_expected_row, rows, fingerprints)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("radius", "tile_size"), [(3, 2), (5, 16), (0, 16)])
def test_small_tiles_preserve_connected_components(spark, radius, tile_size):
    fingerprints, fingerprints_df = make_fingerprint_chains(spark)
    roots = {
        value: min(component)
        for value, component in connected_components(fingerprints, radius).items()
    }
    expected = [(value, root) for value, root in roots.items() if value != root]
    result_df = cluster_fingerprints(fingerprints_df, radius, tile_size)
    assert collect_values(result_df, "fingerprint", "root") == sorted(expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_drop_near_duplicates_shuffles_text_once_after_map_side_dedup(spark, capsys):
    drop_near_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    text_plan, _ = capsys.readouterr().out.split("Range (0, 9")
    assert text_plan.count("Exchange") == 1
    assert text_plan.index("Exchange") < text_plan.index("row_number(), 1, Partial")


def test_tiles_are_paired_only_when_popcounts_are_within_radius(spark):
    fingerprints, fingerprints_df = make_fingerprint_chains(spark)
    pairs = collect_rows(find_candidate_tile_pairs(fingerprints_df, 3, 4))
    for pair in pairs:
        (low_popcount,), (high_popcount,) = (
            {(v % 2**64).bit_count() for v in tile} for tile in pair.values()
        )
        assert 0 <= high_popcount - low_popcount <= 3
    n_comparisons = sum(len(pair["lighter"]) * len(pair["heavier"]) for pair in pairs)
    assert n_comparisons < len(fingerprints) ** 2 / 10


@pytest.mark.parametrize(
    ("wanted_bits", "group_count"), [(0, 4), (16, 4), (21, 10), (30, 20)]
)
def test_band_keys_cover_requested_bits_and_collide_within_hamming_radius(
    spark, wanted_bits, group_count
):
    base_fingerprint = random.Random(0).getrandbits(64)
    bit_flips = [bits for count in range(4) for bits in combinations(range(64), count)]
    fingerprints = {
        bits: signed(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = from_dicts(
        spark, [{"fingerprint": v} for v in fingerprints.values()], "fingerprint long"
    )
    band_keys = dict(
        fingerprints_df.select(
            "fingerprint", array(*band_groups(3, wanted_bits))
        ).collect()
    )
    base_keys = set(band_keys[fingerprints[()]])
    assert len(base_keys) == group_count
    assert all(base_keys.intersection(keys) for keys in band_keys.values())
    for key in base_keys:
        assert (
            sum(key not in band_keys[fingerprints[bit,]] for bit in range(64))
            >= wanted_bits
        )


def test_band_layout_for_100_billion_fingerprints_preserves_components(
    spark, monkeypatch
):
    monkeypatch.setattr(
        simhash, "band_groups", lambda radius, _: band_groups(radius, 22)
    )
    fingerprints, fingerprints_df = make_fingerprint_chains(spark)
    roots = {
        value: min(component)
        for value, component in connected_components(fingerprints, 3).items()
    }
    expected = [(value, root) for value, root in roots.items() if value != root]
    assert collect_values(
        cluster_fingerprints(fingerprints_df), "fingerprint", "root"
    ) == sorted(expected)
