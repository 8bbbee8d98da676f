"""Readers for the corpus Parquet tables, and path resolution for tokenizer vocabularies."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, with their text, declared language and source."""
    return to_documents_schema(spark.read.parquet(f"{data_dir}/documents.parquet"))


def to_documents_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match ``DOCUMENTS_SCHEMA``."""
    return df.to(StructType.fromDDL(DOCUMENTS_SCHEMA))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").to(
        StructType.fromDDL(PAGES_SCHEMA)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").to(
        StructType.fromDDL(LABELS_SCHEMA)
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)
