"""Language identification by Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihoods come from a trigram model. The other terms are estimated from the text-only
predictions for all rows: the confusion matrix of predicted and declared languages, and the language
counts per host. A host's prior is smoothed towards its domain's, the domain's towards its TLD's,
and the TLD's towards the corpus and the TLD's national language. Each row is excluded from its own
prior. The text likelihood thus dominates for long texts, and the other signals resolve short or
ambiguous ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetpulse.llm.batches import chunk_batches, to_python_strings
from fleetpulse.llm.expressions import null_to_empty
from fleetpulse.llm.trigrams import TrigramModel, language_code, log_likelihoods
from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.sources.scratch import materialize

MIN_CONFIDENCE = 0.65

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_TLDS = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Hostname levels, from least to most specific.
_HOST_LEVELS = ("suffix", "domain", "host")
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
_DOMAIN_PATTERN = r"[^.]*(\.(ac|com?|edu|gov|net|org)\.\w\w|\.[^.]*)?$"

# Pseudo-count, in pages, given to a level's prior when smoothing the next more specific level.
_PRIOR_PAGES = 5

# Prior probability that a declared language is correct, before updating with corpus counts.
_DECLARATION_ACCURACY = 0.9


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of a page's ``html`` element, or an empty string if absent."""
    pattern = r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
    return regexp_extract(null_to_empty(html), pattern, 1)


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    declared: Column | str = "lang",
    host: Column | str = "source",
    id_column: str = "doc_id",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's id, ``language``, ``confidence``, ``accepted``, ``text_language`` (the
    text-only prediction) and ``text_hash``, which distinguishes rows that share an id.

    A row is accepted if its text contains a letter and a trained language reaches
    ``min_confidence``. Null, empty and letterless texts are "und" with confidence 0. A model with
    no trained languages rejects only those. Ties go to "und", then to the first language
    alphabetically. A null or unknown declared language is ignored. Rows without a host are grouped
    as one host. Duplicate rows each count, ids may be null, and other columns are ignored. Texts
    are read once, in full, and are not shuffled. Empty input gives empty output.
    """
    spark = docs.sparkSession
    declared_index = (
        array_position(lit(list(model.languages)), language_code(declared)) - 1
    )
    rows = docs.select(
        col(id_column).alias("id"),
        xxhash64("text").alias("text_hash"),
        greatest(declared_index, lit(0)).alias("declared"),
        lower(null_to_empty(host)).alias("host"),
        "text",
    )
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    scored = rows.mapInArrow(
        partial(_score_texts, log_probabilities=broadcast_log_probs),
        _extend_schema(rows.drop("text"), "likelihoods array<float>, verdict bigint"),
    )
    scored = materialize(scored)
    predict = partial(
        _combine_signals,
        languages=model.languages,
        declarations=_count_declarations(scored, len(model.languages)),
    )
    prediction_ddl = "language string, confidence double, text_language string"
    with_counts = _with_host_level_counts(scored, len(model.languages))
    predictions = with_counts.mapInArrow(
        predict, _extend_schema(scored.select("id", "text_hash"), prediction_ddl)
    )
    is_supported = col("language").isin(list(model.languages[1:] or model.languages))
    return predictions.select(
        col("id").alias(id_column),
        "language",
        "confidence",
        (is_supported & (col("confidence") >= min_confidence)).alias("accepted"),
        "text_language",
        "text_hash",
    )


def drop_rejected(
    docs: DataFrame, predictions: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejected, preserving all columns."""
    rejected_keys = predictions.filter("NOT accepted").select(
        xxhash64(id_column, "text_hash").alias("key")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), xxhash64(id_column, xxhash64("text")).alias("key")
    )
    # Materialize the keys so Spark knows their size and can broadcast a small set of them,
    # which avoids shuffling the text.
    return keyed_docs.join(
        materialize(rejected_keys.distinct()), "key", "left_anti"
    ).select("row.*")


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def _score_texts(
    batches: Iterator[pa.RecordBatch], log_probabilities: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its log-likelihoods and most likely language (null if no letters)."""
    for chunk in chunk_batches(batches):
        scores, letter_counts = log_likelihoods(chunk["text"], log_probabilities.value)
        relative_scores = (scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        offsets = np.arange(len(relative_scores) + 1) * relative_scores.shape[1]
        yield (
            chunk.drop_columns("text")
            .append_column(
                "likelihoods",
                pa.ListArray.from_arrays(offsets, relative_scores.ravel()),
            )
            .append_column(
                "verdict", pa.array(scores.argmax(axis=1), mask=letter_counts == 0)
            )
        )


def _count_declarations(scored: DataFrame, languages: int) -> np.ndarray:
    """Count texts by predicted language (row) and declared language (column; 0 for none)."""
    counts = np.zeros((languages, languages))
    pair_counts = scored.dropna(subset="verdict").groupBy("verdict", "declared").count()
    for predicted, declared, count in pair_counts.collect():
        counts[predicted, declared] = count
    return counts


def _with_host_level_counts(scored: DataFrame, languages: int) -> DataFrame:
    """Add per-language text counts for each row's host, domain and TLD."""
    salted = scored.select("*", salt_column("id", "text_hash"))
    language_counts = array(*(count_if(col("verdict") == i) for i in range(languages)))
    hosts = aggregate_salted(salted, ["host"], host_counts=language_counts).select(
        "host",
        "host_counts",
        col("salts").alias("row_salts"),
        regexp_extract("host", _DOMAIN_PATTERN, 0).alias("domain"),
        regexp_extract("host", _SUFFIX_PATTERN, 1).alias("suffix"),
        salt_column("host"),
    )
    summed_counts = array(*(F.sum(col("host_counts")[i]) for i in range(languages)))
    with_counts = hosts
    for level in ("domain", "suffix"):
        level_totals = aggregate_salted(
            hosts, [level], **{f"{level}_counts": summed_counts}
        )
        with_counts = join_group_aggregates(with_counts, level_totals, [level])
    return join_group_aggregates(
        salted,
        with_counts.drop("salt").withColumnRenamed("row_salts", "salts"),
        ["host"],
    )


def _combine_signals(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    declarations: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    labels = pa.array(languages)
    one_hot = np.eye(len(languages))
    corpus_prior = _dirichlet_smooth(
        declarations.sum(axis=1), np.full(len(languages), 1 / len(languages))
    )
    tld_priors = {
        suffix: (corpus_prior + one_hot[i]) / 2
        for i, language in enumerate(languages)
        for suffix in COUNTRY_TLDS.get(language, "").split()
    }
    declaration_matrix = _declaration_likelihoods(declarations)
    for batch in batches:
        text_predictions = batch["verdict"].fill_null(0).to_numpy()
        has_letters = batch["verdict"].is_valid().to_numpy(zero_copy_only=False)
        own_counts = one_hot[text_predictions] * has_letters[:, None]
        prior = np.array(
            [
                tld_priors.get(suffix, corpus_prior)
                for suffix in to_python_strings(batch["suffix"])
            ]
        )
        for level in _HOST_LEVELS:
            prior = _dirichlet_smooth(
                _to_matrix(batch[f"{level}_counts"]) - own_counts, prior
            )

        # Mix in a uniform prior: an otherwise monolingual host may have a page in another language.
        prior = 0.999 * prior + 0.001 / len(languages)
        declared_likelihood = declaration_matrix[batch["declared"].to_numpy()]
        log_posterior = _to_matrix(batch["likelihoods"]) + np.log(
            declared_likelihood * prior
        )
        odds = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "language": labels.take(odds.argmax(axis=1) * has_letters),
                "confidence": has_letters / odds.sum(axis=1),
                "text_language": labels.take(text_predictions),
            }
        )


def _declaration_likelihoods(declarations: np.ndarray) -> np.ndarray:
    """Return P(declared | language), one row per declared language. Row 0 (none) is uniform."""
    n_trained = len(declarations) - 1
    likelihoods = np.ones_like(declarations)
    if n_trained:
        prior = (
            _DECLARATION_ACCURACY * np.eye(n_trained + 1)[:, 1:]
            + (1 - _DECLARATION_ACCURACY) / n_trained
        )
        prior[0] = 1 / n_trained
        likelihoods[1:] = _dirichlet_smooth(declarations[:, 1:], prior).T
    return likelihoods


def _dirichlet_smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the mean of the Dirichlet posterior."""
    return (counts + _PRIOR_PAGES * prior) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_PAGES
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
