import itertools
import random

import pytest
import xxhash

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    by_id,
    documents,
    apply_random_edits,
    sort_rows,
    listed,
    edge_case_rows,
    random_text,
)
from tillhouse.llm import simhash
from tillhouse.session import create_local_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_pairs(fingerprints, max_distance=4):
    return [
        pair
        for pair in itertools.combinations(set(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (100 + n, apply_random_edits(random_text(n % 4, 200), n, n % 4))
        for n in range(80)
    ]
    rows += [
        (200, "Two Words"),
        (201, "two\nwords"),
        (202, "É"),
        (203, "é"),
        *edge_case_rows(),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = [fp for _, fp in fingerprints]
    groups = components(nodes, brute_force_near_pairs(nodes))
    assert max(map(len, groups.values())) > 5
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp]
                ),
                key=by_id,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    result_df = simhash.find_near_duplicate_groups(documents(spark, rows))
    assert listed(result_df, "doc_id", "fingerprint", "component_id") == sort_rows(
        expected
    )


def test_tiling_skewed_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 40)
    rng = random.Random(1)
    base_fp = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(base_fp ^ sum(1 << b for b in rng.sample(range(64), 5)))
        for _ in range(600)
    }
    nodes_df = create_local_df(
        spark, [(fp,) for fp in fingerprints], {"node": "bigint"}
    )
    expected = components(fingerprints, brute_force_near_pairs(fingerprints))
    assert 10 < len(set(expected.values())) < 500
    assert (
        components(fingerprints, listed(simhash.find_near_duplicate_edges(nodes_df, 4)))
        == expected
    )


def test_large_component_links_leaf_nodes_without_all_pairs_comparison(
    spark, monkeypatch
):
    input_row_counts = []
    original_search = simhash._links_in_cells

    def search_spy(cells_df, max_distance):
        input_row_counts.append(cells_df.count())
        return original_search(cells_df, max_distance)

    monkeypatch.setattr(simhash, "TILE_ROWS", 20)
    monkeypatch.setattr(simhash, "_links_in_cells", search_spy)
    # Each leaf is within Hamming distance 4 of one core node; the isolated node has no neighbours.
    core_nodes = list(range(1024))
    isolated_node = 0b11111 << 50
    leaf_nodes = [
        node | 0b1111 << shift for node, shift in ((5, 20), (600, 30), (999, 40))
    ]
    fingerprints = [*core_nodes, *leaf_nodes, isolated_node]
    nodes_df = create_local_df(
        spark, [(fp,) for fp in fingerprints], {"node": "bigint"}
    )
    actual = components(
        fingerprints, listed(simhash.find_near_duplicate_edges(nodes_df, 4))
    )
    assert set(actual.values()) == {
        frozenset(core_nodes + leaf_nodes),
        frozenset([isolated_node]),
    }
    assert sum(input_row_counts) <= 2 * 5 * len(fingerprints)


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**6, 5), (10**8, 15), (10**11, 70)]
)
def test_any_four_bit_difference_is_excluded_by_a_block_mask(fingerprints, masks):
    block_masks = simhash.block_masks(4, fingerprints)
    rng = random.Random(2)
    assert len(block_masks) == masks
    for _ in range(3000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(diff_bits & mask == 0 for mask in block_masks)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    deduped_df = simhash.drop_near_duplicates(
        corpora.make_df_with_conflicting_columns(spark, edge_case_rows())
    )
    expected = [edge_case_rows()[i] for i in (0, 3, 6, 7, 8, 11, 12, 13, 14)]
    assert listed(deduped_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
