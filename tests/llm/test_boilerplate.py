from collections import Counter
from random import Random

import pytest

from casechatter.llm.boilerplate import drop_boilerplate, extract_url_host
from casechatter.llm.joins import BROADCAST_THRESHOLD_KEY
from casechatter.session import settings
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    collect_multiset,
    make_edge_case_rows,
    table,
    add_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, site string"


def reference_remove_boilerplate(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
    )

    def should_keep(site: str | None, line: str) -> bool:
        return (
            site is None
            or not line
            or pages_per_line[site, line] < min_pages
            or pages_per_line[site, line] / pages_per_site[site] <= max_ratio
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if should_keep(site, line.strip(" \t\r"))
            ),
            site,
        )
        for doc_id, text, site in rows
    )


def test_random_and_edge_case_pages_match_brute_force(spark, either_join):
    rng = Random(0)
    lines = ["Home", " Home\r", "About", "", "  ", *(f"line {n}" for n in range(25))]
    rows = [
        (
            rng.choice([n, n, 7, None]),
            "\n".join(rng.choices(lines, k=n % 9)),
            rng.choice([*"aaab", "", None]),
        )
        for n in range(300)
    ]
    rows += [
        (doc_id, text and text + "\nHome" * 3_000, "a")
        for doc_id, text in make_edge_case_rows()
    ] + rows[:20]
    pages_df = add_colliding_columns(table(spark, rows, SCHEMA))
    cleaned_df = drop_boilerplate(pages_df, "site", max_ratio=0.15, min_pages=3)
    assert cleaned_df.dtypes == pages_df.dtypes
    assert (
        collect_multiset(cleaned_df, "doc_id", "text", "site")
        == reference_remove_boilerplate(rows, 0.15, 3)
        != Counter(rows)
    )
    assert set(collect_multiset(cleaned_df, *COLLIDING_COLUMN_NAMES)) == {
        tuple(COLLIDING_COLUMN_NAMES)
    }


def test_drops_lines_only_when_per_host_page_ratio_exceeds_max_ratio(spark):
    big_site_texts = ["at half\nover half"] * 2 + ["over half", "often\noften\noften"]
    rows = [(n, text, "big") for n, text in enumerate(big_site_texts)] + [
        (4, "over half", "tiny")
    ]
    cleaned_df = drop_boilerplate(
        table(spark, rows, SCHEMA), "site", max_ratio=0.5, min_pages=2, count_col="gone"
    )
    assert sorted(collect_multiset(cleaned_df, "doc_id", "text", "gone")) == [
        (0, "at half", 1),
        (1, "at half", 1),
        (2, "", 1),
        (3, "often\noften\noften", 0),
        (4, "over half", 0),
    ]


def test_duplicate_pages_keep_text_when_count_copies_is_false(spark):
    bodies = [f"page {n}" for n in range(10)] + ["copied"] * 20
    pages_df = table(
        spark,
        [(n, f"Home\n{body}", "a") for n, body in enumerate(bodies)]
        + [(None, None, "a")],
        SCHEMA,
    )
    assert collect_multiset(drop_boilerplate(pages_df, "site"), "text")[("",)] == 20
    assert collect_multiset(
        drop_boilerplate(pages_df, "site", count_copies=False), "text"
    ) == Counter(zip([*bodies, None]))


def test_does_not_shuffle_text_for_few_hosts_with_many_pages(spark):
    pages_df = table(
        spark, [(n, f"Home\npage {n}", "ab"[n % 2]) for n in range(20_000)], SCHEMA
    )
    with settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        cleaned_df = drop_boilerplate(pages_df, "site")
        assert (
            "Exchange hashpartitioning"
            not in cleaned_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_multiset(cleaned_df, "text") == Counter(
            (f"page {n}",) for n in range(20_000)
        )


def test_handles_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"entry {n}" for n in range(50_000))
    pages_df = table(
        spark,
        [(n, f"{boilerplate}\npage {n}\n{boilerplate}", "a") for n in range(5)],
        SCHEMA,
    )
    cleaned_df = drop_boilerplate(pages_df, "site", count_col="gone")
    assert collect_multiset(cleaned_df, "text", "gone") == Counter(
        (f"page {n}", 100_000) for n in range(5)
    )


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        drop_boilerplate(table(spark, [], SCHEMA), "site", max_ratio=0)


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(table(spark, [], SCHEMA), "site").collect() == []


def test_extracts_normalized_host_from_url(spark):
    urls_df = table(
        spark,
        enumerate(
            [
                "https://WWW.Example.com:8080/a#b",
                "http://blog.example.com",
                "no url",
                None,
            ]
        ),
    )
    hosts = [host for (host,) in urls_df.select(extract_url_host("text")).collect()]
    assert hosts == ["example.com", "blog.example.com", None, None]
