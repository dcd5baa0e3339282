import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from casechatter.llm import decontamination
from casechatter.llm.decontamination import (
    MAX_SUBSTITUTIONS,
    SEED_MASKS,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
)
from casechatter.llm.joins import lookup
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_overlap(text: str, item: str) -> tuple[int, int, int] | None:
    """Find the overlap by brute force, sliding a window over every alignment of the two texts."""
    words, item_words = (
        re.findall(r"\w+", raw_text.lower()) for raw_text in (text, item)
    )
    windows = []
    for shift in range(-len(item_words), len(words)):
        match_positions = [
            n
            for n, word in enumerate(item_words, shift)
            if 0 <= n < len(words) and words[n] == word
        ]
        windows += [
            [n for n in match_positions if start <= n < start + 13]
            for start in match_positions
        ]
    windows = [
        window for window in windows if len(window) >= min(11, len(item_words)) >= 8
    ]
    return (
        (
            min(w[0] for w in windows),
            max(w[-1] for w in windows) + 1,
            max(map(len, windows)),
        )
        if windows
        else None
    )


def test_seed_masks_tolerate_any_two_substitutions():
    for substituted_positions in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(
            all(
                ("0" * shift + mask).ljust(WINDOW_WORDS, "0")[position] == "0"
                for position in substituted_positions
            )
            for mask in SEED_MASKS
            for shift in range(WINDOW_WORDS - len(mask) + 1)
        )


@pytest.mark.parametrize(
    "per_seed", [256, 1, 0], ids=["no seed crowded", "some crowded", "all crowded"]
)
def test_overlaps_with_substitutions_match_brute_force(spark, either_join, per_seed):
    rng = Random(0)
    items = [
        generate_text(500 + n, num_words)
        for n, num_words in enumerate([7, 8, 10, 11, 12, 13, 20, 40])
    ] + ["ha " * 20]
    texts = ["ha " * 90]
    for n in range(150):
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.4])
        passage = [
            word.upper() if rng.random() >= substitution_rate else "other"
            for word in rng.choice(items).split()
        ]
        texts.append(
            " ".join(
                [
                    generate_text(n, rng.choice([0, 1, 15])),
                    *passage[n % 3 :],
                    generate_text(-n, n % 2 * 9),
                ]
            )
        )
    items += [
        " ".join(["quoted", *item.split()[:7], generate_text(600 + n, 6)])
        for n, item in enumerate(items)
    ]
    benchmark_df = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(
        table(spark, enumerate(texts)), benchmark_df, max_passages_per_seed=per_seed
    )
    reference_overlaps = {
        (doc_id, item_id): reference_overlap(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = Counter(
        (*pair, *overlap) for pair, overlap in reference_overlaps.items() if overlap
    )
    assert collect_multiset(overlaps_df) == expected and 30 < len(expected) < 120


def test_finds_passage_with_no_exact_seven_gram_match(spark):
    words = generate_text(1, 30).split()
    perturbed_text = " ".join(
        "other" if n % 5 == 4 else word for n, word in enumerate(words)
    )
    overlaps_df = find_overlaps(
        table(spark, [(1, perturbed_text)]),
        table(spark, [(5, " ".join(words))], BENCHMARK_SCHEMA),
    )
    assert overlaps_df.collect() == [(1, 5, 0, 29, 11)]


@pytest.fixture
def joined_seeds(monkeypatch) -> list[int]:
    """Record the output row count of each join on the seed column."""
    row_counts = []

    def lookup_spy(left_df, right_df, keys, *args, **kwargs):
        joined_df = lookup(left_df, right_df, keys, *args, **kwargs)
        row_counts.extend([joined_df.count()] if keys == ["seed"] else [])
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    return row_counts


def test_common_phrase_does_not_cause_join_explosion(spark, joined_seeds):
    phrase = "which one of the following statements is true"
    items = [(n, f"{phrase} q{n} {generate_text(n, n % 3 * 6)}") for n in range(600)]
    docs = [
        (n, f"{generate_text(-n, 9)} {phrase} d{n} {generate_text(1_000 + n, 9)}")
        for n in range(300)
    ]
    overlaps_df = find_overlaps(
        table(spark, [*docs, (900, items[3][1]), (901, items[5][1])]),
        table(spark, items, BENCHMARK_SCHEMA),
    )
    assert sorted(overlaps_df.collect()) == [(900, 3, 0, 9, 9), (901, 5, 0, 21, 13)]
    assert joined_seeds[0] < 1_000


def test_seed_join_does_not_grow_with_items_sharing_a_leaked_instruction(
    spark, joined_seeds
):
    instruction = generate_text(1, 14)
    docs_df = table(
        spark,
        [(n, f"{generate_text(-n, 9)} {instruction * (n % 2)}") for n in range(40)],
    )
    for num_items in (300, 900):
        benchmark_df = table(
            spark,
            [
                (n, f"{instruction} q{n} {generate_text(100 + n, 9)}")
                for n in range(num_items)
            ],
            BENCHMARK_SCHEMA,
        )
        assert collect_multiset(
            drop_contaminated(docs_df, benchmark_df), "doc_id"
        ) == Counter(zip(range(0, 40, 2)))
    assert joined_seeds[0] == joined_seeds[1]


def test_scans_corpus_once(spark, either_join):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = table(spark, [(n, generate_text(n)) for n in range(50)])
    overlaps_df = find_overlaps(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        table(spark, [(1, generate_text(7))], BENCHMARK_SCHEMA),
    )
    assert (overlaps_df.collect(), rows_read.value) == ([(7, 1, 0, 80, 13)], 50)


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = generate_text(77, 20)
    contaminated_rows = [
        (1, generate_text(2, 60_000) + " " + item),
        (9009, item),
        (None, item),
        (None, item),
    ]
    split_item_rows = [
        (2, " ".join(item.split()[:10])),
        (3, " ".join(item.split()[10:])),
    ]
    docs_df = add_colliding_columns(
        table(
            spark, make_edge_case_rows() + contaminated_rows + split_item_rows
        ).coalesce(1)
    )
    benchmark_df = add_colliding_columns(
        table(
            spark,
            [(None, item), (1, item), (1, item), (2, None), (3, "")],
            BENCHMARK_SCHEMA,
        )
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_multiset(decontaminated_df, "doc_id", "text") == Counter(
        make_edge_case_rows() + split_item_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_overlaps(
            table(spark, []), table(spark, [(1, generate_text(1))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, [(1, generate_text(1)), (2, None)]),
            table(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 2
    )
