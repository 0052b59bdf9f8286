"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from staplestat.sources.tables import from_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_STOP_WORDS = "the of and to in a is that it for".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def prose(seed, n_words):
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return from_rows(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and duplicate IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\v\f", "en", "books"),
        (4, prose(4, 40_000), "en", "web"),
        (5, prose(5, 80), "en", "books"),
        (5, prose(5, 80), "en", "books"),
        (6, prose(6, 70), "en", None),
        (6, prose(7, 90), None, "web"),
        (None, prose(8, 60), "en", "web"),
        (None, prose(9, 60), "en", "web"),
        (-7, "ÄB\u00a0c İx \x00 😀\x1c\x85 e\u0301 \u2028 " * 20, "xx", "ünï"),
    ]


def with_clashing_columns(df, *column_names):
    """Add string columns whose names collide with output or internal columns, plus one with a dot in its name."""
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*column_names, "_key", "_facts", "_record", "a.b")
        ],
    )


def assert_columns_preserved(result, *column_names):
    """Assert that the columns added by `with_clashing_columns` are present and unchanged."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in (*column_names, "_key", "_facts", "_record", "a.b"):
        assert set(table[name].to_pylist()) == {"mine"}
