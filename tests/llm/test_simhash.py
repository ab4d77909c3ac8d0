import random

import numpy as np
import pytest
import xxhash
from tunefold.llm.components import EDGE_SCHEMA, connected_components
from tunefold.llm.simhash import build_fingerprint_edges
from tunefold.runtime import create_small_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    """Map each fingerprint to its connected component, using all-pairs Hamming distance."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
                left
            ] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_components_match_brute_force_for_chains_and_skewed_signatures(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(100):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {rng.getrandbits(14) << 50 | 12_345 for _ in range(300)}
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges_df = build_fingerprint_edges(
        create_small_df(spark, zip(signed_fingerprints), "fingerprint bigint"),
        max_distance,
        block_size=16,
    )
    expected = {
        fingerprint: min(group)
        for fingerprint, group in brute_force_groups(
            signed_fingerprints, max_distance
        ).items()
        if len(group) > 1
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_connected_components_merges_chain_and_star_graphs_across_tasks(
    spark, either_plan
):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1200)
    ]
    components_df = connected_components(
        create_small_df(spark, edges + edges[:5], EDGE_SCHEMA), links_per_task=120
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(1000, 1200), 2000], 1000
    )
