"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.llm.expressions import let, sorted_contains
from casechatter.llm.joins import build_keyed_rows, lookup
from casechatter.storage.scratch import materialized

MAX_RATIO = 0.01
MIN_PAGES = 5


def extract_url_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(F.trim(url), F.lit("HOST"))), r"^www\.", ""
    )


def drop_boilerplate(
    pages: DataFrame,
    host_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_copies: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from each page's text, preserving all rows and columns.

    A line is boilerplate for a host if it appears on more than ``max_ratio`` of the host's pages and
    on at least ``min_pages`` pages, which protects small hosts. Lines are compared after trimming
    spaces, tabs and carriage returns. If ``count_col`` is given, that column is set to the
    number of lines removed.

    Lines are counted by hash, and each page is filtered against its host's *template*, the hashes of its
    boilerplate lines. Total template size scales with the number of hosts, not pages. If the templates are small
    enough to broadcast, no text is shuffled; otherwise each text is shuffled once, on a salted host key.

    Blank lines are preserved. Null and empty texts are unchanged but count as pages, as does each
    duplicate row; pages without a host are unchanged. Ids may be null or duplicated. A page containing only
    boilerplate becomes empty, as do duplicates of a page that exceed the ratio on their own. If ``count_copies``
    is false, a host's pages with the same lines are deduplicated for both counts, so duplicates keep their text.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    keyed_df = build_keyed_rows(pages, id_col, text_col).withColumn(
        "host", F.col("row")[host_col]
    )
    line_hashes = F.array_compact(
        F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    )
    page_hashes = keyed_df.filter(F.col("host").isNotNull()).select(
        "host", line_hashes.alias("lines")
    )
    with materialized(
        page_hashes if count_copies else page_hashes.distinct()
    ) as page_hashes:
        joined_df = lookup(
            keyed_df.drop("text"),
            _find_host_templates(page_hashes, max_ratio, min_pages),
            ["host"],
            "left",
            "key",
        )
    text = F.col("row")[text_col]

    def clean_row(lines: Column) -> Column:
        def update_row(content_lines: Column) -> Column:
            removed_count = F.zeroifnull(
                F.array_size(lines) - F.array_size(content_lines)
            )
            row = F.col("row").withField(
                text_col,
                F.when(removed_count > 0, F.array_join(content_lines, "\n")).otherwise(
                    text
                ),
            )
            return row.withField(count_col, removed_count) if count_col else row

        return let(
            F.filter(
                lines,
                lambda line: ~sorted_contains(F.col("template"), _line_hash(line)),
            ),
            update_row,
        )

    return joined_df.select(
        F.inline(
            F.array(
                let(
                    F.when(F.col("template").isNotNull(), F.split(text, "\n")),
                    clean_row,
                )
            )
        )
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_host_templates(
    page_hashes: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``host`` that has boilerplate, with the sorted hashes of those lines as its ``template``.

    Both counts use map-side partial aggregation, so a very large host causes no skew. Template size is bounded too:
    each line in it appears on over ``max_ratio`` of the pages, so it is shorter than ``1 / max_ratio`` average pages.
    """
    page_lines = page_hashes.select("host", F.explode("lines").alias("line"))
    line_counts = (
        page_lines.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_counts = (
        page_hashes.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    line_stats = lookup(line_counts, host_counts, ["host"], spread_by="line")
    boilerplate = line_stats.filter(F.col("pages") / F.col("host_pages") > max_ratio)
    return boilerplate.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("template")
    )
