"""Jobs that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from fleetpulse.llm import bpe, mixing, quality, tables
from fleetpulse.llm.boilerplate import remove_boilerplate
from fleetpulse.llm.expressions import extract_host
from fleetpulse.llm.extraction import extract_text
from fleetpulse.llm.jaccard import jaccard_join
from fleetpulse.llm.language import declared_language, identify_languages
from fleetpulse.llm.token_files import read_token_files, write_token_files
from fleetpulse.llm.toxicity import fit_toxicity, score_toxicity
from fleetpulse.llm.trigrams import fit_trigrams
from fleetpulse.sources.scratch import output_folder, materialize, work_folder

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(tables.read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding 20% out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = tables.read_documents(spark, data_dir)
    model = fit_toxicity(docs, tables.read_labels(spark, data_dir).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove source-specific boilerplate lines from every document."""
    return clean_documents(tables.read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, declared language and source."""
    docs = tables.read_documents(spark, data_dir)
    return identify_languages(docs, fit_trigrams(docs)).drop("text_hash")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its main text, markup, domain suffix and host."""
    pages = tables.read_pages(spark, data_dir)
    declared_langs = pages.groupBy("page_id").agg(
        F.max(declared_language("html")).alias("lang")
    )
    texts = materialize(extract_text(pages).join(declared_langs, "page_id", "left"))
    predictions = identify_languages(
        texts, fit_trigrams(texts), host=extract_host("url"), id_column="page_id"
    )
    return predictions.drop("text_hash")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    encoded_df = encode_and_decode(tables.read_documents(spark, data_dir))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        "decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    doc_sizes = materialize(
        mixing.measure_documents(tables.read_documents(spark, data_dir))
    )
    return mixing.with_copy_counts(
        doc_sizes, build_weighted_mix_plan(doc_sizes)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(tables.read_pages(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics once per document, then evaluate the base and current policies."""
    metrics_df = materialize(
        quality.compute_quality_metrics(tables.read_documents(spark, data_dir))
    )
    return quality.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as binary token shards, then read them back to build a document index."""
    folder = folder or output_folder(spark, "tokens")
    tokenizer_path = tables.resolve_tokenizer_path(WORD_BPE_TOKENIZER)
    write_token_files(
        tables.read_documents(spark, data_dir), folder, tokenizer_path, END_OF_DOCUMENT
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """Remove source-specific boilerplate and recompute ``n_chars``."""
    return remove_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def build_weighted_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Build a mix plan that allocates the corpus word count across sources by SOURCE_WEIGHTS."""
    with work_folder(doc_sizes.sparkSession, "sources") as folder:
        source_sizes = materialize(mixing.source_sizes(doc_sizes), folder)
        weighted_sources = materialize(
            mixing.assign_weights_round_robin(source_sizes, SOURCE_WEIGHTS), folder
        )
        return mixing.plan_mix(doc_sizes, mixing.allocate_budget(weighted_sources))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level token ``ids``, token count and decoded text hash."""
    ranks = bpe.read_ranks(tables.resolve_tokenizer_path(BYTE_BPE_RANKS))
    return bpe.encode(docs, ranks, and_decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
