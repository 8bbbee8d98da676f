"""Learn additional insult terms from a bounded sample of labelled documents."""

import math
from collections import defaultdict
from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    when,
)

from fleetpulse.llm.expressions import null_to_empty
from fleetpulse.llm.grammar import INSULT
from fleetpulse.llm.jaccard import jaccard_join
from fleetpulse.llm.lexicon import SEED_WORDS, STEM_LENGTHS, STEM_WILDCARD, Lexicon
from fleetpulse.operators.skew import spread
from fleetpulse.sources.scratch import scratch_scope

# A term is a candidate only if most documents containing it are toxic.
_MIN_PRECISION = 0.6

# A toxic document with this many known insults is covered and is not evidence for new terms.
_EXPLAINING_WORDS = 3


def learn_insults(examples: DataFrame) -> tuple[str, ...]:
    """Learn the words and stems in ``text`` that predict ``toxic``, given one row per ``doc_id``.

    Exact and near duplicates with the same label count as one document with the union of their
    words. Terms are counted in Spark. Occurrences of high-precision terms and seed insults are
    collected to the driver, and are bounded only by the sample size.
    """
    seeds = SEED_WORDS[INSULT].split()
    with scratch_scope(examples.sparkSession, "insults"):
        clusters = jaccard_join(examples, count_links=False)
        clustered = spread(examples, "doc_id").join(broadcast(clusters), "doc_id")
        occurrences = _candidate_occurrences(
            clustered.selectExpr("class_id AS doc_id", "toxic", "text"), seeds
        )
        return _greedy_set_cover(occurrences.toArrow().to_pylist(), set(seeds))


def _candidate_occurrences(examples: DataFrame, seeds: list[str]) -> DataFrame:
    """Return one row per high-precision or seed term and toxic document containing it.

    Input rows with the same id and label count as one document.
    """
    toxic_rate = (
        examples.select("doc_id", "toxic").distinct().agg(avg("toxic")).first()[0]
    )
    words = array_distinct(
        regexp_extract_all(lower(null_to_empty("text")), lit(r"\p{L}+"), 0)
    )
    terms = array_distinct(flatten(transform(words, _word_and_stems)))
    candidates = (
        examples.select("doc_id", "toxic", explode(terms).alias("term"))
        .distinct()
        .groupBy("term")
        .agg((F.sum("toxic") / (count("*") + 1)).alias("precision"))
        .filter(col("precision") >= max(_MIN_PRECISION, (1 + toxic_rate) / 2))
    )
    occurrences = (
        examples.filter("toxic = 1")
        .select("doc_id", explode(words).alias("word"))
        .withColumn("term", explode(_word_and_stems(col("word"))))
        .join(broadcast(candidates), "term", "left")
    )
    relevant = occurrences.filter(
        col("precision").isNotNull() | col("term").isin(seeds)
    )
    capped_words = F.slice(sort_array(collect_set("word")), 1, _EXPLAINING_WORDS)
    return relevant.groupBy("term", "precision", "doc_id").agg(
        capped_words.alias("words")
    )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its wildcard stems."""
    stems = (
        when(
            F.length(word) >= length,
            concat(substring(word, 1, length), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _greedy_set_cover(occurrences: list[dict], seeds: set[str]) -> tuple[str, ...]:
    """Greedily select the terms with the highest marginal gain on uncovered documents.

    This avoids learning a word merely because it co-occurs with known insults.
    Ties go to the longest term, since it matches the fewest other words.
    """
    words_by_term = defaultdict(dict)
    term_weights = {}
    for row in occurrences:
        words_by_term[row["term"]][row["doc_id"]] = set(row["words"])
        term_weights[row["term"]] = (row["precision"] or 0) ** 2
    covered_words = defaultdict(set)

    def mark_covered(term: str) -> None:
        for doc_id, words in words_by_term.pop(term).items():
            covered_words[doc_id] |= words

    def marginal_gain(term: str) -> float:
        n_improved_docs = sum(
            len(covered_words[doc_id]) < _EXPLAINING_WORDS
            and not words <= covered_words[doc_id]
            for doc_id, words in words_by_term[term].items()
        )
        return n_improved_docs * term_weights[term]

    for seed in seeds & set(words_by_term):
        mark_covered(seed)
    heap = [(-math.inf, -len(term), term) for term in words_by_term]
    heapify(heap)
    selected = []
    while heap:
        neg_cached_gain, _, term = heappop(heap)
        gain = marginal_gain(term)
        if gain == -neg_cached_gain:
            mark_covered(term)
            selected.append(term)
        elif gain > 1:
            heappush(heap, (-gain, -len(term), term))
    return _add_term_variants(selected, words_by_term)


def _add_term_variants(
    selected: list[str], candidates: dict[str, dict[int, set[str]]]
) -> tuple[str, ...]:
    """Add candidates that share a prefix with a selected term and match a still unmatched word."""
    prefixes = {term[: STEM_LENGTHS[0]] for term in selected}
    variants = (term for term in candidates if term[: STEM_LENGTHS[0]] in prefixes)
    terms = tuple(selected)
    for term in sorted(variants, key=lambda term: (-len(term), term)):
        lexicon = Lexicon.with_insults(terms)
        if any(
            lexicon.symbol(word) != INSULT
            for words in candidates[term].values()
            for word in words
        ):
            terms += (term,)
    return tuple(sorted(term for term in terms if not _has_shorter_stem(term, terms)))


def _has_shorter_stem(term: str, terms: tuple[str, ...]) -> bool:
    stems = {term[:length] + STEM_WILDCARD for length in STEM_LENGTHS} - {term}
    return not stems.isdisjoint(terms)
