"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset folder containing the labels and the
benchmark. Every stage but the last preserves all columns of ``docs``. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.llm.boilerplate import drop_boilerplate
from casechatter.llm.dataset import read_corpus_table
from casechatter.llm.decontamination import drop_contaminated
from casechatter.llm.encoding import resolve_tokenizer_path
from casechatter.llm.packing import pack_documents
from casechatter.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    toxicity_model,
)
from casechatter.llm.simhash import drop_near_duplicates
from casechatter.llm.toxicity import drop_toxic
from casechatter.session import build_session
from casechatter.storage.scratch import RollingCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the dataset's labelled documents. Null text is scored as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars`` (null for null text). No rows are dropped.

    Exact duplicates count as one page. Otherwise a heavily duplicated text would be emptied before the next stage could keep one copy.
    """
    cleaned_df = drop_boilerplate(docs, host_col="source", count_copies=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words, including nulls, form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a passage with the benchmark. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its token ids and checksum.

    Null text is encoded as a single end-of-document token.
    """
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents.

    Intermediate results are checkpointed as Parquet in the shared scratch folder, so losing an executor
    only reruns its own tasks. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a dataset's documents."
    )
    parser.add_argument("dataset_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    run(build_session(), args.dataset_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
