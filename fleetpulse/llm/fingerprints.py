"""Homomorphic multiset fingerprints of texts.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors,
with each lane taken modulo a power of two (Bellare and Micciancio, "A New Paradigm for
Collision-free Hashing", 1997). The fingerprint ignores paragraph order but counts duplicates, and
can be updated incrementally by adding or subtracting paragraphs without reading the rest of the
text.

The equality lanes come first and each hold 32 bits of the paragraph digest; they protect against
accidental collisions, not adversarial ones. The remaining lanes accumulate +1 or -1 per sentence,
so an edited paragraph stays similar to the original. They form an AMS sketch (Alon, Matias and
Szegedy, 1996) that estimates the cosine similarity of two texts' sentence multisets, with a
standard error of at most 0.09.

A paragraph is a trimmed, non-blank line. Null, empty and blank texts have an all-zero fingerprint.
Texts are never truncated. All expressions are row-level, so there is no shuffle, duplicate rows get
the same result, and other columns have no effect.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    conv,
    flatten,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fleetpulse.llm.expressions import non_blank_lines, let, null_to_empty, trimmed

_EQUALITY_LANES, _EQUALITY_BITS = 12, 32
_SKETCH_LANES, _SKETCH_BITS = 128, 16

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]) +"


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add or replace ``lanes``, the fingerprint of ``text``."""
    return docs_df.withColumn("lanes", fingerprint("text"))


def apply_edits(fingerprinted_df: DataFrame) -> DataFrame:
    """Replace ``length`` code points of ``text`` at zero-based ``start`` with ``replacement``.

    Adds or replaces ``edited_text``, its fingerprint ``edited_lanes``, and ``near_edited``, the
    similarity between ``lanes`` and ``edited_lanes``. Only the affected paragraphs are hashed: the
    old ones are subtracted from ``lanes`` and the new ones added. Null strings are treated as
    empty, null or negative offsets and lengths as 0, and spans are clamped to the end of the text.
    """
    text = null_to_empty("text")
    replacement = null_to_empty("replacement")
    start, length = (
        least(greatest(col_name, lit(0)), F.length(text)).cast("int")
        for col_name in ("start", "length")
    )
    prefix = F.left(text, start)
    suffix = substr(text, start + length + 1)

    def expand_to_paragraphs(span: Column) -> Column:
        line_prefix = substring_index(prefix, "\n", -1)
        line_suffix = substring_index(suffix, "\n", 1)
        return concat(line_prefix, span, line_suffix)

    base_lanes = delete(
        col("lanes"), expand_to_paragraphs(substr(text, start + 1, length))
    )
    edited_df = fingerprinted_df.withColumns(
        {
            "edited_text": concat(prefix, replacement, suffix),
            "edited_lanes": add_paragraphs(
                base_lanes, expand_to_paragraphs(replacement)
            ),
        }
    )
    return edited_df.withColumn(
        "near_edited", fingerprint_similarity(col("lanes"), col("edited_lanes"))
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of ``text`` as an array of lanes."""
    paragraphs = transform(non_blank_lines(text), trimmed)
    return _mask_lanes(
        let(paragraphs, lambda arr: concat(_equality_sums(arr), _sketch_sums(arr)))
    )


def add_paragraphs(lanes: Column, paragraphs: Column | str) -> Column:
    """Add the paragraphs of a text to a fingerprint."""
    return _mask_lanes(zip_with(lanes, fingerprint(paragraphs), lambda a, b: a + b))


def delete(lanes: Column, paragraphs: Column | str) -> Column:
    """Remove the paragraphs of a text from a fingerprint. Inverse of ``add_paragraphs``."""
    return _mask_lanes(zip_with(lanes, fingerprint(paragraphs), lambda a, b: a - b))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate cosine similarity: near 0 with no shared sentences, exactly 1 for equal inputs."""

    def cosine_similarity(sketches: Column) -> Column:
        a, b = sketches[0], sketches[1]
        return try_divide(
            _dot_product(a, b), sqrt(_dot_product(a, a) * _dot_product(b, b))
        )

    estimate = let(
        array(_signed_sketch_lanes(left), _signed_sketch_lanes(right)),
        cosine_similarity,
    )
    return when(left == right, 1.0).otherwise(
        least(greatest(estimate, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Serialize a fingerprint as a fixed-length lowercase hex string."""
    digits = transform(
        lanes, lambda lane, i: lpad(F.hex(lane), _lane_hex_width(i), "0")
    )
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Parse the output of ``to_hex`` back into fingerprint lanes."""

    def parse_lane(digits: Column, index: Column) -> Column:
        num_wide_lanes = least(index, lit(_EQUALITY_LANES))
        start = num_wide_lanes * (_EQUALITY_BITS // 4) + (index - num_wide_lanes) * (
            _SKETCH_BITS // 4
        )
        return _hex_to_long(substr(digits, start + 1, _lane_hex_width(index)))

    indices = _index_sequence(_EQUALITY_LANES + _SKETCH_LANES)
    return let(
        hex_string, lambda digits: transform(indices, lambda i: parse_lane(digits, i))
    )


def _index_sequence(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _hex_to_long(hex_string: Column) -> Column:
    return conv(hex_string, 16, 10).cast("long")


def _sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def _equality_sums(paragraphs: Column) -> Column:
    indices = _index_sequence(_EQUALITY_LANES)

    def split_digest(digest: Column) -> Column:
        return transform(
            indices, lambda i: _hex_to_long(substr(digest, i * 8 + 1, lit(8)))
        )

    return let(
        transform(
            paragraphs, lambda paragraph: let(sha2(paragraph, 384), split_digest)
        ),
        lambda vectors: transform(
            indices, lambda i: _sum_by(vectors, lambda vector: vector[i])
        ),
    )


def _sketch_sums(paragraphs: Column) -> Column:
    def sum_signs(hashes: Column) -> Column:
        def sum_lane(bit: Column) -> Column:
            return 2 * _sum_by(hashes, lambda sign_bits: getbit(sign_bits, bit)) - size(
                hashes
            )

        return transform(_index_sequence(_SKETCH_LANES // 2), sum_lane)

    def build_sketch(sentences: Column) -> Column:
        first_hashes = transform(sentences, lambda sentence: xxhash64(sentence))
        second_hashes = transform(
            sentences, lambda sentence: xxhash64(sentence, sentence)
        )
        return concat(let(first_hashes, sum_signs), let(second_hashes, sum_signs))

    sentences = transform(
        paragraphs, lambda paragraph: split(paragraph, _SENTENCE_BOUNDARY_PATTERN)
    )
    return let(flatten(sentences), build_sketch)


def _lane_hex_width(index: Column) -> Column:
    return when(index < _EQUALITY_LANES, _EQUALITY_BITS // 4).otherwise(
        _SKETCH_BITS // 4
    )


def _mask_lanes(lanes: Column) -> Column:
    def get_mask(index: Column) -> Column:
        return when(index < _EQUALITY_LANES, 2**_EQUALITY_BITS - 1).otherwise(
            2**_SKETCH_BITS - 1
        )

    return transform(lanes, lambda lane, i: lane.bitwiseAND(get_mask(i)))


def _signed_sketch_lanes(lanes: Column) -> Column:
    """Return the sketch lanes interpreted as signed values."""
    sign_bit = 2 ** (_SKETCH_BITS - 1)
    return transform(
        F.slice(lanes, _EQUALITY_LANES + 1, _SKETCH_LANES),
        lambda lane: (lane.bitwiseXOR(sign_bit) - sign_bit).cast("double"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )
