from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from casechatter.llm.pivots import link_fingerprints
from casechatter.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from casechatter.session import settings
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
        )
    )


def reference_edges(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    values = np.array(sorted(fingerprints), np.int64)
    within_distance = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return [tuple(pair) for pair in values[np.argwhere(within_distance)].tolist()]


def reference_connected_components(
    vertices: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: vertex for vertex in vertices}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_connected_components(
        set(fingerprints), reference_edges(set(fingerprints), 3)
    )
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[components[fingerprint]] = min(
                min_doc_ids.get(components[fingerprint], doc_id), doc_id
            )
    return Counter(
        (doc_id, bits, min_doc_ids.get(components[bits]))
        for (doc_id, _), bits in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    "max_distance, max_cell_rows", [(3, 2048), (3, 40), (5, 2048), (0, 2048)]
)
def test_edges_give_same_connected_components_as_brute_force(
    spark, max_distance, max_cell_rows
):
    rng = Random(0)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    random_values = [rng.getrandbits(64) for _ in range(400)]
    cluster = [flip_bits(centre, rng.randint(0, 5)) for _ in range(500)]
    values = set(
        map(
            signed,
            [
                0,
                *cluster,
                *random_values,
                *(flip_bits(bits, 1 + n % 6) for n, bits in enumerate(random_values)),
            ],
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        fingerprints = table(spark, zip(values), "fingerprint bigint")
        edges = list(
            map(
                tuple,
                link_fingerprints(fingerprints, max_distance, max_cell_rows).collect(),
            )
        )
    brute_force_edges = reference_edges(values, max_distance)
    assert max_cell_rows < len(values) or len(edges) < (max_distance + 1) * len(values)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, brute_force_edges)


def test_groups_match_brute_force_for_duplicates_and_edge_cases(spark, either_join):
    near_duplicates = [
        (100 + n, generate_text(n % 5, 900) + " tail" * (n // 5)) for n in range(40)
    ]
    short_docs = [(1, "a b c d"), (2, "A\tB  c\nD "), (3, "a b")]
    rows = (
        near_duplicates
        + [(200 + n, generate_text(7)) for n in range(40)]
        + short_docs
        + make_edge_case_rows()
    )
    groups = find_near_duplicate_groups(add_colliding_columns(table(spark, rows)))
    assert collect_multiset(groups) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (5, generate_text(1, 3_000)),
        (4, generate_text(1, 3_000) + " more"),
        (None, generate_text(1, 3_000)),
        (None, generate_text(9012)),
    ]
    docs = add_colliding_columns(table(spark, make_edge_case_rows() + duplicates))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {row for row in make_edge_case_rows() if row[0] not in (9002, 9003)} | {
        duplicates[1]
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
