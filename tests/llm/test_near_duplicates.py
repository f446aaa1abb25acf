from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from starsift.llm.components import connected_components
from starsift.llm.linking import link_within_groups
from starsift.llm.near_duplicates import (
    BlockSizes,
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    make_documents,
    generate_text,
    words,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def roots(edges) -> dict:
    root_by_node = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if root_by_node[a] != root_by_node[b]
    ]:
        for a, b in unmerged_edges:
            root_by_node[a] = root_by_node[b] = min(root_by_node[a], root_by_node[b])
    return root_by_node


def test_signatures_within_the_radius_always_share_a_key():
    rng = np.random.default_rng(1)
    for minhash in (
        MinHash(),
        MinHash(chunk_errors=0),
        MinHash(chunks=8, chunk_errors=2),
    ):
        signatures = rng.integers(256, size=(500, minhash.symbols), dtype=np.uint8)
        # Worst case: spread the errors as evenly as possible across chunks.
        ranks_in_chunk = (
            rng.random((500, minhash.chunks, minhash.chunk_symbols))
            .argsort(axis=2)
            .reshape(500, -1)
        )
        error_mask = (ranks_in_chunk + rng.random(ranks_in_chunk.shape)).argsort(
            axis=1
        ).argsort(axis=1) < minhash.radius
        assert (
            (minhash.keys(signatures) == minhash.keys(signatures ^ error_mask))
            .any(axis=1)
            .all()
        )


def test_pairs_at_similarity_threshold_become_candidates():
    minhash = MinHash()
    texts = [words(n, 84) for n in range(1000)]
    full_signatures, truncated_signatures = (
        minhash.signatures(
            minhash.shingle_sets(pa.array([" ".join(text[:length]) for text in texts]))
        )
        for length in (84, 64)
    )
    assert abs((full_signatures == truncated_signatures).mean() - 0.75) < 0.01
    assert (
        (minhash.keys(full_signatures) == minhash.keys(truncated_signatures))
        .any(axis=1)
        .all()
    )
    assert (full_signatures != truncated_signatures).sum(axis=1).max() <= minhash.reach


def test_groups_match_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    base_words = words("base", 100)
    chain_words = words("chain", 200)
    long_doc = words("long", 60_000)
    variants = [
        [f"x{n}" if rng.random() < 0.025 else word for word in base_words]
        for n in range(60)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 100, 10)]
    threshold_doc = words("edge", 84)
    other_docs = [
        base_words,
        base_words,
        threshold_doc,
        threshold_doc[:64],
        threshold_doc[21:],
        long_doc,
        long_doc[:30_000] + words("tail", 30_000),
        long_doc[9:],
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = (
        [" ".join(text) for text in variants + sliding_windows + other_docs]
        + short_texts
        + BLANK_TEXTS * 2
    )
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    root_by_id = roots(
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
        ]
    )
    expected = [
        (n, len(shingle_set), root_by_id.get(n, n), root_by_id.get(n, n) == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), blocks=BlockSizes(8, 8, 70_000)
    )
    assert collect_sorted_rows(groups_df) == sort_rows(expected)


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (3, other_text),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [(2, text), (3, other_text), *rows[4:]]
    )
    assert_preserves_input_columns(deduplicated_df)


def test_blockwise_linking_gives_same_components_as_all_pairs(spark):
    def make_matcher(payloads):
        values = np.array([payload[0] for payload in payloads.to_pylist()])
        return lambda left, right: abs(values[left] - values[right]) <= 2

    rng = random.Random(1)
    group_specs = [(1, 1), (5, 1), (3, 40), (90, 7), (120, 30)]
    members = [
        (group, 1000 * group + n, blocks, bytes([rng.randrange(200)]))
        for group, (size, blocks) in enumerate(group_specs)
        for n in range(size)
    ]
    pairs = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[3][0] - b[3][0]) <= 2
    ]
    edges_df = link_within_groups(
        make_df(
            spark, members, "group BIGINT, node BIGINT, blocks BIGINT, payload BINARY"
        ),
        make_matcher,
    )
    assert roots([(a, b) for a, b in edges_df.collect() if a != b]) == roots(pairs)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(200, 260)),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, (7000, 7000)], "a BIGINT, b BIGINT"), links_per_task=50
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(roots(edges).items())
