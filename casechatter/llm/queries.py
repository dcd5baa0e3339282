"""Queries that run each corpus operator over its full input table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.llm.boilerplate import drop_boilerplate
from casechatter.llm.dataset import read_corpus_table
from casechatter.llm.decontamination import find_overlaps
from casechatter.llm.encoding import resolve_tokenizer_path
from casechatter.llm.packing import pack_documents
from casechatter.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from casechatter.llm.simhash import find_near_duplicate_groups
from casechatter.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from casechatter.llm.warc import read_warc, write_warc
from casechatter.storage.scratch import materialize, create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
DECISION_THRESHOLD = 0.3

# Holdout sets excluded from classifier training, as (number of folds, held-out fold).
_TOXICITY_HOLDOUT_FOLD = (4, 2)
_QUALITY_HOLDOUT_FOLD = (5, 0)

# Equivalent DuckDB SQL for two of the queries.
TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), boilerplate AS (
    SELECT source, trimmed, true AS dropped
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE trimmed <> ''
    GROUP BY source, trimmed, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.01
), cleaned AS (
    SELECT doc_id, count(dropped) AS dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE dropped IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, CAST(coalesce(dropped_lines, 0) AS INTEGER) AS dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the dataset's labelled documents, excluding the 25% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*_TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _build_predictions(scores, _in_fold(*_TOXICITY_HOLDOUT_FOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    statistics = materialize(
        compute_document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    held_out = _in_fold(*_QUALITY_HOLDOUT_FOLD)
    model = fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(score_quality(statistics, model), held_out)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document and benchmark item pairs that share a passage, with its position in the document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with lines repeated across its source removed, and the ``dropped_lines`` count."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate(docs, host_col="source", count_col="dropped_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the scratch folder and read back each page's record metadata."""
    folder = str(create_scratch_folder(spark, "warc"))
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash ``fingerprint`` and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _build_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
