"""Test country name resolution and fuzzy search."""

from random import Random
from unicodedata import normalize

from pyspark.sql import functions as F

from casechatter.functions.text import normalize_name
from casechatter.plans.countries import CountryList
from casechatter.sources.standard_countries import (
    build_standard_countries,
    build_standard_overrides,
)
from tests.support.rows import make_dataset_df, make_df


def make_report_names_df(spark, names):
    return make_df(spark, "report_name string", [(name,) for name in names])


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_overrides_require_exact_match_and_take_precedence_over_standard_names(
    spark, countries
):
    expected = {
        "Thelmiora": ("RA", "override"),
        "thelmiora": ("TL", "standard"),
        "Outer Isles": ("GBR", "override"),
        "outer isles": ("outer isles", "unresolved"),
        " NAMLAND ": ("NA", "standard"),
        "qnd": ("QN", "standard"),
        "Twin": ("NA", "standard"),
        None: (None, "unresolved"),
    }
    resolved_rows = countries.resolve(
        make_report_names_df(spark, expected), "report_name"
    ).collect()
    assert len(resolved_rows) == len(expected)
    assert {name: (code, method) for name, code, method in resolved_rows} == expected


def test_search_matches_brute_force(spark):
    rng = Random(3)

    def make_random_word(length):
        return "".join(rng.choices("abcж", k=length))

    spellings = [
        (f"{code:02}", make_random_word(rng.randrange(1, 9))) for code in range(12)
    ]
    names = {make_random_word(rng.randrange(0, 11)) for _ in range(300)}

    def find_best_match(name):
        substring_matches = [
            ("contains", spelling.index(name), code)
            for code, spelling in spellings
            if name and name in spelling
        ]
        edit_candidates = [
            ("edit", edit_distance(name, spelling), code)
            for code, spelling in spellings
        ]
        return min(
            substring_matches
            + [candidate for candidate in edit_candidates if candidate[1] <= 2],
            default=("none", None, None),
        )

    countries_df = make_dataset_df(
        spark, "countries", [(code, code, spelling) for code, spelling in spellings]
    )
    matches_df = CountryList(
        countries_df, make_dataset_df(spark, "country_overrides", [])
    ).search(make_report_names_df(spark, names))
    actual = {
        row.report_name: (row.method, row.score, row.code)
        for row in matches_df.collect()
    }
    assert actual == {name: find_best_match(name) for name in names}
    assert {method for method, _, _ in actual.values()} == {"contains", "edit", "none"}


def test_built_in_lookup_resolves_names_from_real_reports(spark):
    expected = {
        "US": "US",
        "Germany": "DE",
        "Cote d'Ivoire": "CI",
        "Saint Kitts and Nevis": "KN",
        "Hong Kong": "HK",
        "Mainland China": "CN",
        "Korea, South": "KR",
        "Diamond Princess": "XZ",
    }
    lookup = CountryList(
        build_standard_countries(spark), build_standard_overrides(spark)
    )
    resolved_df = lookup.resolve(make_report_names_df(spark, expected), "report_name")
    assert dict(resolved_df.select("report_name", "code").collect()) == expected


def test_hangul_is_compared_as_decomposed_jamo(spark):
    korea_df = make_dataset_df(spark, "countries", [("KR", "KOR", "한국")])
    lookup = CountryList(korea_df, make_dataset_df(spark, "country_overrides", []))
    assert (
        lookup.resolve(
            make_report_names_df(spark, [normalize("NFD", "한국")]), "report_name"
        )
        .first()
        .code
        == "KR"
    )
    assert lookup.search(make_report_names_df(spark, ["국"])).collect() == [
        ("국", "KR", "contains", 3)
    ]
    syllables = "😷" + "".join(map(chr, range(0xAC00, 0xD7A4)))
    assert spark.range(1).select(normalize_name(F.lit(f" É{syllables}"))).first()[
        0
    ] == normalize("NFD", f"e{syllables}")
