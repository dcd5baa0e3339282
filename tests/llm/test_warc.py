import gzip
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from casechatter.llm.warc import read_warc, write_warc
from casechatter.storage.folders import Folder
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support.faults import fail_first_task_attempt

PAGES_SCHEMA = "page_id bigint, url string, html string"
SITE_PAGES = [
    (n, f"https://example.com/{n}", f"<p>{generate_text(n if n % 3 else 0)}</p>")
    for n in range(300)
]
SMALL_FILE_OPTIONS = {"file_bytes": 8_000, "min_shards": 4}


def read_archive_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip(spark, either_join, tmp_path):
    # The URL and the first payload are crafted to look like parts of a WARC record.
    url = "http://example.com/ü b\r\nWARC-Type: forged"
    payloads = [
        "\r\n\r\nWARC/1.1\r\n",
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(payloads, -1),
        (None, "é" * 50),
        (2, "é" * 50),
        (2, "other"),
    ]
    pages = table(
        spark,
        [(page_id, url if html else None, html) for page_id, html in rows],
        PAGES_SCHEMA,
    )
    folder = str(tmp_path / "an archive %41")
    write_warc(add_colliding_columns(pages), folder)
    records = read_warc(spark, folder)

    def make_expected_record(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 0, None)
            if html == "é" * 50 and page_id
            else ("response", None, payload)
        )
        return page_id, len(payload), sha256(payload).hexdigest(), *type_fields

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_multiset(records, *columns) == Counter(
        make_expected_record(*row) for row in rows
    )
    assert len(collect_multiset(records, "record_id")) == len(rows)
    assert set(collect_multiset(records, "url")) == {
        ("about:blank",),
        ("http://example.com/%C3%BC%20b%0D%0AWARC-Type:%20forged",),
    }


def test_files_are_sorted_size_limited_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = (
        write_warc(
            table(spark, SITE_PAGES, PAGES_SCHEMA),
            str(tmp_path / "a"),
            **SMALL_FILE_OPTIONS,
        )
        .orderBy("file")
        .collect()
    )
    write_warc(
        table(spark, SITE_PAGES[::-1], PAGES_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        **SMALL_FILE_OPTIONS,
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")
    manifest_entries = [(entry.file, entry.bytes, entry.sha256) for entry in manifest]
    assert manifest_entries == [
        (name, len(content), sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len(files) > len({name.split("-")[1] for name in files}) > 1
    assert 7_000 < max(map(len, files.values())) <= 8_000
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")
    assert [line for line in lines if line.startswith("Page-ID")] == [
        f"Page-ID: {n}" for n in range(300)
    ]
    expected_refers_to = lines[2].replace("Record-ID", "Refers-To")
    assert {line for line in lines if line.startswith("WARC-Refers-To:")} == {
        expected_refers_to
    }
    assert not list((tmp_path / "a").glob(".*.tmp"))


@pytest.mark.parametrize("hot_id", [None, 150])
def test_skewed_page_id_is_spread_across_shards(spark, tmp_path, hot_id):
    skewed_pages = [
        (
            hot_id,
            f"https://example.com/hot/{n}",
            SITE_PAGES[0][2] if n % 2 else generate_text(1_000 + n),
        )
        for n in range(900)
    ]
    manifest = write_warc(
        table(spark, SITE_PAGES + skewed_pages, PAGES_SCHEMA),
        str(tmp_path / "a"),
        min_shards=8,
    )
    assert max(entry.records for entry in manifest.collect()) < 300
    write_warc(
        table(spark, skewed_pages[::-1] + SITE_PAGES, PAGES_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        min_shards=8,
    )
    assert read_archive_files(tmp_path / "a") == read_archive_files(tmp_path / "b")
    records = read_warc(spark, str(tmp_path / "a")).filter("url LIKE '%/hot/%'")
    expected = Counter(
        (hot_id, url, 0 if hot_id and html == SITE_PAGES[0][2] else None)
        for _, url, html in skewed_pages
    )
    assert collect_multiset(records, "page_id", "url", "refers_to") == expected


def test_uncommitted_archive_is_unreadable_until_rerun_commits_it(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", raise_interrupted)
        write_warc(
            table(spark, [*SITE_PAGES, (999, "gone", "gone")], PAGES_SCHEMA),
            str(tmp_path),
            **SMALL_FILE_OPTIONS,
        )
    with pytest.raises(AnalysisException):
        read_warc(spark, str(tmp_path))
    write_warc(
        table(spark, SITE_PAGES, PAGES_SCHEMA), str(tmp_path), **SMALL_FILE_OPTIONS
    )
    assert collect_multiset(read_warc(spark, str(tmp_path)), "page_id") == Counter(
        zip(range(300))
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, SITE_PAGES, PAGES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda content: content.replace(b"<p>", b"<b>"), "damaged"),
        (
            lambda content: content.replace(b"example.com", b"example.org"),
            "was changed",
        ),
        (lambda _: b"", "holds 0"),
    ],
)
def test_read_fails_on_corrupt_file(spark, tmp_path, damage, message):
    file = (
        tmp_path
        / write_warc(table(spark, SITE_PAGES[:2], PAGES_SCHEMA), str(tmp_path))
        .first()
        .file
    )
    # Deliberately corrupt the file.
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(PythonException, match=message):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_task_retries_after_writing_files_produce_identical_archive(
    spark, tmp_path, monkeypatch
):
    pages = table(spark, SITE_PAGES, PAGES_SCHEMA)
    manifest = write_warc(pages, str(tmp_path / "a"), **SMALL_FILE_OPTIONS)
    original_map_in_arrow = type(pages).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        monkeypatch.undo()
        return fail_first_task_attempt(original_map_in_arrow(df, func, schema))

    monkeypatch.setattr(type(pages), "mapInArrow", flaky_map_in_arrow)
    assert collect_multiset(
        write_warc(pages, str(tmp_path / "b"), **SMALL_FILE_OPTIONS)
    ) == collect_multiset(manifest)
    assert read_archive_files(tmp_path / "b") == read_archive_files(tmp_path / "a")
