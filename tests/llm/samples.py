"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse.llm.tables import DOCUMENTS_SCHEMA
from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  It's   spaced,\r\n\n\nISN'T it?  \n",
    "no break em line\x85next \x1c\x1f separators \x00 nul",
    "é and é, ΟΔΟΣ İstanbul 日本語のテキスト 👩‍👩‍👧 ٣٤ ½",
    "<|endoftext|> is only text, as is 12345678901234567890",
    "x" * 30_000,
    " ".join(f"w{n % 5003}" for n in range(60_000)),
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "row salt salts site page key range side size draw copies block ids version".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghimnop", k=6)) for _ in range(num_words))


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) rows, with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a row with a null id and a duplicated row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "without an id"),
        (-7, "twice"),
        (-7, "twice"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*_CLASHING_COLUMNS, "odd name.1"]}
    )
