"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    split,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression inside an array function is re-evaluated for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITESPACE))


def non_blank_lines(text: Column | str) -> Column:
    """Return the non-blank lines of ``text`` without trimming them."""
    return F.filter(split(null_to_empty(text), "\n"), lambda line: trimmed(line) != "")


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if missing."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
    return regexp_extract(lower(null_to_empty(url)), pattern, 1)
