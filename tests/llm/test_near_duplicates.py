import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfcast.llm.queries import near_duplicate_groups
from shelfcast.llm.tiles import Tiling
from shelfcast.sources.scratch import ScratchFolder
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def groups_by_brute_force(rows, threshold_pct):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    group_by_id = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        n_shared = len(shingles_a & shingles_b)
        is_similar = 100 * n_shared >= threshold_pct * (
            len(shingles_a) + len(shingles_b) - n_shared
        )
        if None not in (id_a, id_b) and shingles_a and is_similar:
            merged_group = group_by_id[id_a] | group_by_id[id_b]
            group_by_id |= dict.fromkeys(merged_group, merged_group)
    return sort_rows(
        (i, len(shingles), min(group_by_id[i]), i == min(group_by_id[i]))
        for i, shingles in shingle_sets
    )


def test_groups_match_brute_force_with_small_blocks(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    boundary_words = generate_text(3, 104).split()
    texts = [
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)),
        *(" ".join(boundary_words[:size]) for size in (104, 89)),
        *(" ".join(generate_text(4, 104).split()[:size]) for size in (104, 88)),
        *("Two words", "two\nWORDS ", "words two", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, generate_text(5, 20)),
        (500, generate_text(5, 20)),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicates(
        make_documents(spark, rows), MinHash(0.85), Tiling(block_rows=8)
    )
    assert collect_sorted(groups_df) == groups_by_brute_force(rows, 85)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    base_text = generate_text(1, 200)
    docs = make_documents(
        spark,
        [
            (7, base_text),
            (3, apply_random_edits(base_text, 1, 3)),
            (9, base_text.upper()),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(
        {(3, apply_random_edits(base_text, 1, 3)), *EDGE_CASE_ROWS}
    )


def test_empty_corpus_returns_no_groups(spark, tmp_path):
    groups_df = near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=make_documents(spark, []))
    )
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.isEmpty()
    )


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash(0.8, miss_probability=1e-4)
    rng = np.random.default_rng(0)

    def compute_pass_rate(n_shared, n_unique):
        hash_pools = rng.integers(-(2**63), 2**63, (300, n_shared + 2 * n_unique))
        shingle_hashes = (
            hashes
            for pool in hash_pools
            for hashes in (pool[n_unique:], pool[:-n_unique])
        )
        signatures = list(map(minhash.signature, shingle_hashes))
        left_indices = np.arange(0, len(signatures), 2)
        return minhash.plausible(pa.record_batch({"signature": signatures}))(
            left_indices, left_indices + 1
        ).mean()

    assert compute_pass_rate(160, 20) == 1
    assert compute_pass_rate(100, 50) == 0
    assert (
        MinHash(0.8, miss_probability=1e-9).fewest_matches[0]
        < minhash.fewest_matches[0]
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    ids = random.Random(0).sample(range(10, 300), 290)
    pairs = [*zip(ids, ids[1:]), (1, 2), (3, 3), (4, None)]
    edges_df = create_small_dataframe(spark, pairs, "doc_id long, other long")
    with ScratchFolder(spark) as scratch:
        actual = collect_sorted(connected_components(edges_df, scratch))
    assert actual == [(2, 1), *((doc_id, 10) for doc_id in range(11, 300))]
