"""Toxicity scoring with a weighted finite-state grammar.

The composed grammar (see ``grammar``) assigns each clause a weight, so "you idiot" counts for much
more than "he said 'idiot'" or "you are not an idiot". Logistic regression maps a text's total
weight and its length-normalized weight (density) to a score. Labels are used to learn additional
insults and to fit the regression coefficients.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, log1p, xxhash64

from fleetpulse.llm.batches import chunk_batches, to_python_strings
from fleetpulse.llm.grammar import Grammar, compose
from fleetpulse.llm.insults import learn_insults
from fleetpulse.llm.lexicon import Lexicon
from fleetpulse.sources.scratch import materialize, work_folder

SAMPLE_DOCUMENTS = 12_000

_CLAUSE_END_PATTERN = r"[.!?;\n]+"

# Density is weight per _DENSITY_CHARS characters. Padding the length smooths it for short texts.
_DENSITY_CHARS, _PADDING_CHARS = 1000, 300

# Strength of the L2 regularization towards the default coefficients.
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` (words, or stems ending in ``*``) and logistic regression coefficients
    for the intercept, ``log1p(weight)`` and ``log1p(density)``. The defaults work without any
    training labels.
    """

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-6.0, 4.0, 1.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and supporting features for each row.

    The features are the total ``weight`` of the ``n_clauses`` matching clauses, its ``density``,
    and the lowercased ``worst_clause`` (the first on ties; null if none matched). Only ``text``
    affects the score. Null and empty texts score the same as text with no matches. IDs are passed
    through, including nulls and duplicates, and other columns are ignored. Text is never truncated,
    empty input produces empty output, and no shuffle is required.
    """
    features_df = _extract_features(docs.select("doc_id", "text"), model.insults)
    intercept, weight_coef, density_coef = model.coefficients
    logit = intercept + weight_coef * log1p("weight") + density_coef * log1p("density")
    return features_df.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), *features_df.columns[1:]
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most ``sample_documents`` documents with a ``toxic`` label of 0 or 1.

    Documents are sampled by ID hash. Null labels are ignored, and a document with multiple labels
    is toxic if any is positive. Returns the default model unless the sample contains both classes.
    """
    non_null_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = non_null_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_documents
    )
    train_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", col("toxic").cast("int").alias("toxic"))
        .agg(F.max("text").alias("text"))
    )
    with work_folder(docs.sparkSession, "toxicity") as folder:
        train_df = materialize(train_df, folder)
        if train_df.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        insults = learn_insults(train_df)
        features_df = _extract_features(train_df.select("toxic", "text"), insults)
        coefs = _fit_logistic_regression(
            features_df.select("toxic", "weight", "density").toArrow()
        )
    return ToxicityModel(insults, coefs)


def _extract_features(df: DataFrame, insults: tuple[str, ...]) -> DataFrame:
    """Extract grammar features from ``text``, passing the first column through unchanged."""
    col_name, col_type = df.dtypes[0]
    return df.mapInArrow(
        partial(
            _extract_batch_features,
            lexicon=Lexicon.with_insults(insults),
            grammar=compose(),
        ),
        f"{col_name} {col_type}, weight double, density double, n_clauses bigint, worst_clause string",
    )


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, grammar: Grammar
) -> Iterator[pa.RecordBatch]:
    trigger_pattern = lexicon.trigger_pattern()
    for chunk in chunk_batches(batches):
        texts = pc.utf8_lower(chunk["text"].fill_null(""))
        candidates = pc.if_else(
            pc.match_substring_regex(texts, trigger_pattern), texts, None
        )
        clause_lists = pc.split_pattern_regex(candidates, _CLAUSE_END_PATTERN)
        clauses = clause_lists.flatten()
        has_trigger = pc.match_substring_regex(clauses, trigger_pattern)
        row_indices = (
            pc.list_parent_indices(clause_lists).filter(has_trigger).to_numpy()
        )

        weights = np.zeros(len(texts))
        max_weights = np.zeros(len(texts))
        match_counts = np.zeros(len(texts), np.int64)
        worst_clauses = [None] * len(texts)
        for row, clause in zip(
            row_indices.tolist(), to_python_strings(clauses.filter(has_trigger))
        ):
            weight = grammar.weigh(lexicon.symbols(clause))
            weights[row] += weight
            match_counts[row] += weight > 0
            if weight > max_weights[row]:
                max_weights[row], worst_clauses[row] = weight, clause.strip()
        density = (
            _DENSITY_CHARS
            * weights
            / (pc.utf8_length(texts).to_numpy() + _PADDING_CHARS)
        )
        yield pa.record_batch(
            [
                chunk[0],
                weights,
                density,
                match_counts,
                pa.array(worst_clauses, pa.string()),
            ],
            [chunk.schema.names[0], "weight", "density", "n_clauses", "worst_clause"],
        )


def _fit_logistic_regression(
    examples: pa.Table, num_steps: int = 200
) -> tuple[float, float, float]:
    """Fit the coefficients by damped Newton steps, with a Gaussian prior around the defaults."""
    sorted_examples = examples.sort_by(
        [(name, "ascending") for name in examples.column_names]
    )
    labels, weight, density = (column.to_numpy() for column in sorted_examples.columns)
    features = np.column_stack(
        [np.ones(len(labels)), np.log1p(weight), np.log1p(density)]
    )
    prior_mean = np.array(ToxicityModel().coefficients)
    coefs = prior_mean.copy()
    for _ in range(num_steps):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (scores - labels) + _PRIOR_PRECISION * (
            coefs - prior_mean
        )
        hessian = (
            features.T * (scores * (1 - scores))
        ) @ features + _PRIOR_PRECISION * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return tuple(coefs.tolist())
