"""Generate a small dataset made up mostly of edge cases.

All rows are synthetic, and the malformed lines are intentional.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from casechatter.functions.dates import SECONDS_PER_DAY, date_range
from casechatter.plans.reports import LAYOUTS
from casechatter.sources.dataset import SCHEMAS
from casechatter.sources.inbox import day_folder, report_name
from tests.support.rows import (
    make_archive_rows,
    make_arrow_table,
    make_place_stats_row,
    tweet,
)

MAX_INT = 2**31 - 1
DAYS = date_range(date(2020, 11, 22), date(2021, 1, 21))
FILE_DAYS = [
    date(2020, 11, 24),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 1, 7),
    date(2021, 1, 20),
]
# This line number is omitted from every tweet file in the archive.
MISSING_LINE_NO = 15

COUNTRIES = [
    ("RA", "RAA", "Ranbremia", "Republic of Ranbremia", None),
    ("NA", "NAM", "Nämland", None, "Twin"),
    ("QN", "QND", "Quinter, North", "United Provinces of Quinter", "Twin"),
    ("TL", "TLA", "Thelmiora", None, None),
]
OVERRIDES = [("Cruise Liner", "XZ"), ("Thelmiora", "RA"), ("Outer Isles", "GBR")]

_WORDS = [
    "Stay",
    "stay",
    "HOME",
    "home!",
    "ÉTÉ",
    "été",
    "мир",
    "😷",
    "～",
    "a\tb",
    "a\xa0b",
    "",
    "it's",
    "x;y",
    "z",
]
_TAGS = ["A", "a", "b", "c", "d", "É", "😷", "～", "nonesuch", "", "e,f", *"ghijkl"]
_EDGE_CASE_TAG_LISTS = [
    None,
    "None",
    "",
    "'NoneSuch', 'a'",
    "['a', 'b']",
    "[['deep']]",
    "'a', 'A', 'a'",
    "'m', 'n'",
    "'n', 'o'",
]
_TWEET_COUNTRIES = ["RA"] * 6 + [
    "NA",
    "QN",
    "TL",
    "ra",
    " RA",
    "",
    None,
    "None",
    "GBR",
    "😷😷",
    "null",
]
_COUNTRY_NAMES = [
    "Ranbremia",
    "RAA",
    " ra ",
    "NAMLAND",
    "Na\u0308mland",
    "NA",
    "twin",
    "Quinter, North",
    "Thelmiora",
    "thelmiora",
    "Cruise Liner",
    "cruise liner",
    "Outer Isles",
    "Ranbr",
    "Ranbremmia",
    "Namlnad",
    "A/B=C: 5%",
    "",
    " ",
    "null",
    "Junk " * 60,
]
_TEXT_CELLS = {
    "country": _COUNTRY_NAMES,
    "state": ["", "null", "North", "north ", 'The "Free", Port'],
    "last_update": ["", "x"],
}
_NUMERIC_CELLS = [
    "0",
    "7",
    "12",
    "12.0",
    "12.7",
    "-3",
    "-0.5",
    "+4",
    " 5 ",
    "1,204",
    "n/a",
    "1e3",
    "NaN",
    "12.",
    ".5",
    "١٢",
    "",
    " ",
    "null",
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "1" + "0" * 40,
]
_UPDATE_TIMES = [
    "2020-12-05 04:30:00",
    "2020-12-05T04:30:00",
    "12/5/20 4:30",
    "1/20/2021 23:59",
    "2021-02-30 00:00:00",
    "2020-12-05 25:00:00",
    "13/1/20 0:00",
    " 2020-12-05 04:30:00",
    "2020-12-05",
    "null",
]
_PLACES = [
    *[
        ("RA", f"State {number % 3}", 10 + 0.5 * number, -20 - 0.5 * number)
        for number in range(8)
    ],
    ("RA", "null", 0.0, 0.0),
    ("RA", "null", None, None),
    ("NA", "null", -0.25, 179.9),
    ("NA", "Coast", -0.25, -180.0),
    ("NA", "Coast", None, 3.0),
    ("QN", "Pole", 90.0, 0.0),
    ("QN", "Nowhere", nan, 5.0),
    ("null", "null", 120.0, 45.0),
    ("", "null", -33.0, -0.0),
]


def generate_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    reports = _generate_report_files(rng)
    reissued_paths = [
        *rng.sample(sorted(reports), 6),
        f"daily_reports/late/{report_name(FILE_DAYS[1])}",
    ]
    return {
        "countries": COUNTRIES,
        "country_overrides": OVERRIDES,
        "tweets": list(_generate_tweets(rng)),
        "place_stats": list(_generate_place_stats(rng)),
        "tweet_lines": [
            row
            for row in make_archive_rows(_generate_tweet_files(rng))
            if row["line_no"] != MISSING_LINE_NO
        ],
        "report_lines": make_archive_rows(reports)
        + make_archive_rows({"elsewhere/12-30-2020.csv": ["lost", "a,b"]})[1:],
        "report_reissues": [
            row
            for path in reissued_paths
            for issue_no in rng.sample([1, 2, 3], 2)
            for row in make_archive_rows(
                {path: _generate_report_file(rng)}, issue_no=issue_no
            )
        ],
        "run_updates": list(_generate_run_updates(rng)),
    }


def write_dataset(folder: Path, rows_by_table: Mapping[str, list]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in SCHEMAS.items():
        shuffled = Random(0).sample(
            rows_by_table.get(table, []), len(rows_by_table.get(table, []))
        )
        pq.write_table(make_arrow_table(schema, shuffled), folder / f"{table}.parquet")
    return str(folder)


def _to_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def _generate_tweet_text(rng: Random) -> str:
    return " ".join(
        [*rng.choices(_WORDS, k=rng.randrange(14)), f"w{rng.randrange(60)}"]
    )


def _generate_tag_list(rng: Random) -> str:
    return ", ".join(
        f"'{tag}'" for tag in rng.choices(_TAGS, k=rng.choice([1, 1, 2, 3, 20]))
    )


def _generate_tweets(rng: Random) -> Iterator[dict]:
    for index in range(1500):
        day = rng.choice(DAYS[:20] + DAYS[23:])
        timestamp = (
            _to_epoch_seconds(day)
            + rng.randrange(-8, 5) * 21_600
            + rng.choice([0, 0, 1])
        )
        row = tweet(
            day,
            tweet_id=rng.choice(
                [2**60 + index, index, 42, 42, None, -index, 2**63 - 1]
            ),
            tweet_time=rng.choice([timestamp] * 8 + [None, -1, 0]),
            tweet=rng.choice([_generate_tweet_text(rng)] * 6 + [None, "", "  "]),
            country=rng.choice(_TWEET_COUNTRIES),
            followers=rng.choice([rng.randrange(1000)] * 4 + [None, -5, MAX_INT]),
            hashtags=rng.choice(
                [_generate_tag_list(rng), rng.choice(_EDGE_CASE_TAG_LISTS)]
            ),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_place_stats(rng: Random) -> Iterator[dict]:
    def maybe_corrupt(count: int) -> int | None:
        return rng.choice([count] * 30 + [None, None, -1, 0, count // 2, MAX_INT])

    for country, state, latitude, longitude in _PLACES:
        place = {
            "country": country,
            "state": state,
            "latitude": latitude,
            "longitude": longitude,
        }
        total = 0
        for day in DAYS[rng.randrange(6) : len(DAYS) - rng.randrange(4)]:
            total += rng.choice([0, 3, 10, 20, 30, 30, 400])
            in_reporting_gap = country == "QN" and date(2020, 12, 7) < day < date(
                2020, 12, 19
            )
            for _ in range(
                0 if in_reporting_gap else rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])
            ):
                yield make_place_stats_row(
                    day,
                    maybe_corrupt(total),
                    deaths=maybe_corrupt(total // 8),
                    recovered=maybe_corrupt(total // 2),
                    active=maybe_corrupt(total - total // 8 - total // 2),
                    incidence_rate=rng.choice(
                        [total / 7, total / 7, None, 0.0, -1.0, nan, inf]
                    ),
                    case_fatality_ratio=rng.choice([12.5, 12.4, None, nan]),
                    last_update=rng.choice(
                        [*_UPDATE_TIMES, f"{day - timedelta(days=2)} 00:00:00"]
                    ),
                    **place,
                )
    yield make_place_stats_row(DAYS[40], None, country="TL")


def _generate_report_file(rng: Random) -> list[str]:
    def generate_cell(field: str) -> str:
        value = rng.choice(_TEXT_CELLS.get(field, _NUMERIC_CELLS))
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or rng.random() < 0.1
            else value
        )

    layout = rng.choice(list(LAYOUTS.values()))
    lines = [
        rng.choice(
            [layout.header] * 4 + [f"\ufeff{layout.header}", f"{layout.header},Tested"]
        )
    ]
    for _ in range(rng.choice([0, 8, 25, 25, 25])):
        cells = [generate_cell(field) for field in layout.fields]
        output_cells = rng.choice(
            [cells] * 6 + [cells[:4], cells[:5], [*cells, "extra"]]
        )
        lines += [",".join(output_cells)] * rng.choice([1, 2])
    return lines + rng.choice([[], ["", " ", ",,", "#x", layout.header]])


def _generate_report_files(rng: Random) -> dict[str, list[str]]:
    names = [
        *map(report_name, FILE_DAYS),
        "02-30-2021.csv",
        "01-07-2021.csv.bak",
        "x01-07-2021.csv",
    ]
    return {
        f"daily_reports/{subfolder}/{name}": _generate_report_file(rng)
        for subfolder in ("a", "_b c+é:", "d/.e")
        for name in names
    }


def _generate_tweet_files(rng: Random) -> dict[str, list[str]]:
    def generate_numeric_field() -> str:
        return rng.choice(
            ["17"] * 9 + ["+3", "-3", "", " 1", "1.0", "many", "2147483648", "9" * 20]
        )

    def generate_record_lines() -> list[str]:
        tags = rng.choice([_generate_tag_list(rng), "None", "", "['a']"])
        record = f"{generate_numeric_field()};'{_generate_tweet_text(rng)}';{rng.choice(['RA', 'RA', 'NA', ''])};{generate_numeric_field()};{generate_numeric_field()};[{tags}]"
        first_split, second_split = sorted(rng.sample(range(len(record)), 2))
        malformed_variants = [
            [record[:first_split], record[first_split:]],
            [
                record[:first_split],
                "",
                record[first_split:second_split],
                record[second_split:],
                "left over]",
            ],
            [record[:first_split]],
            [record + record],
            [rng.choice([record + " ", record + "\r", "\ufeff" + record])],
            [record.replace(" ", "';", 1)],
            ["", "service notice"],
        ]
        return rng.choice([[record]] * 7 + malformed_variants)

    folders = [
        *map(day_folder, FILE_DAYS),
        "feed/2020/11/31",
        "feed/2021/1/7",
        "old/feed/2021/01/07",
    ]
    paths = [
        f"{folder}/{name}"
        for folder in folders
        for name in ("t-10:30.gz", "08/_retry/.b c~41.txt")
    ]
    return {
        path: [line for _ in range(20) for line in generate_record_lines()]
        for path in paths
    }


def _generate_run_updates(rng: Random) -> Iterator[dict]:
    for seq in range(40):
        update = {
            "update_seq": seq,
            "job_date": rng.choice(FILE_DAYS),
            "etl": rng.choice([1, 2, 3]),
            "run_status": rng.choice(
                [None, "SUBMITTED", "RUNNING", "COMPLETED", "completed", "FAILED"]
            ),
            "cluster_id": rng.choice([None, "", f"cluster-{seq}"]),
            "app_runtime": rng.choice([None, seq]),
            "previous_submit": rng.choice([None, None, 100.0 - seq]),
        }
        yield from [update] * rng.choice([1, 2])
    yield {
        "update_seq": 40,
        "job_date": date(2021, 1, 6),
        "etl": 3,
        "run_status": "RUNNING",
    }
    yield {
        "update_seq": -1,
        "job_date": date(2021, 1, 13),
        "etl": 3,
        "run_status": "COMPLETED",
    }
