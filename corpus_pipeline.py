"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` schema. Every stage ignores extra columns, processes text
without truncation, accepts nulls and duplicate rows, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import mixing, tables
from fleetpulse.llm.jaccard import drop_near_duplicates, jaccard_join
from fleetpulse.llm.language import drop_rejected, identify_languages
from fleetpulse.llm.queries import (
    encode_and_decode,
    build_weighted_mix_plan,
    clean_documents,
)
from fleetpulse.llm.trigrams import fit_trigrams
from fleetpulse.sources.scratch import (
    output_folder,
    scratch_scope,
    materialize,
    work_folder,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null or empty text.

    Rows are classified independently, regardless of ID. A null language or source is treated as
    missing evidence.
    """
    docs = tables.to_documents_schema(docs)
    return drop_rejected(docs, identify_languages(docs, fit_trigrams(docs)))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines per source. All rows are kept, even if their text becomes empty."""
    return clean_documents(tables.to_documents_schema(docs)).drop("n_dropped_lines")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    Null and empty texts count as duplicates of each other. Rows with a null ID are always kept.
    """
    docs = tables.to_documents_schema(docs)
    return drop_near_duplicates(docs, jaccard_join(docs, count_links=False))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times.

    The null source comes last when weights are assigned. Null text counts as zero words.
    Duplicate rows are kept or dropped together.
    """
    docs = tables.to_documents_schema(docs)
    with work_folder(spark, "mix") as work_dir:
        plan = build_weighted_mix_plan(
            materialize(mixing.measure_documents(docs), work_dir)
        )
    return mixing.apply_mix_plan(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, with a digest of the decoded text for round-trip validation.

    Null text produces no tokens. An upsampled document produces one row per copy.
    """
    return encode_and_decode(tables.to_documents_schema(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_per_class),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Only the final result is retained in the shared directory.
    """
    docs = tables.read_documents(spark, sf_dir)
    with work_folder(spark, "pipeline") as work_dir:
        stage_dirs = [work_dir] * (len(STAGES) - 1) + [
            output_folder(spark, "token-ids")
        ]
        for (name, stage), stage_dir in zip(STAGES, stage_dirs):
            with scratch_scope(spark, name):
                docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with scratch_scope(spark, "corpus"):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
