"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's full output, and the input table directory.
All stages but the last preserve their input columns. Every stage treats null text as empty, never
drops a row just because its id is null, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm import queries
from marginbook.llm.corpus import read_table
from marginbook.llm.exact_dedup import drop_exact_duplicates
from marginbook.llm.jaccard_join import drop_near_duplicates
from marginbook.llm.quality import drop_low_quality_documents
from marginbook.llm.sanitise import sanitise_documents
from marginbook.llm.tasks import workspace
from marginbook.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    model = queries.train_quality_model(spark, sf_dir)
    return drop_low_quality_documents(docs, model, queries.QUALITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping a single row with the largest id for each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all rows with no words."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, without dropping any rows."""
    return sanitise_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a sequence position, including empty and duplicate rows."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, releasing each one's files once the next is written."""
    if not n_stages:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[n_stages - 1]
    with workspace(spark, name) as checkpoint:
        return checkpoint(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""
    return _run_stages(spark, sf_dir, len(STAGES))


def main() -> None:
    """Run the pipeline on a folder of tables, and write its plan as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the plan")
    args = parser.parse_args()
    run(start_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
