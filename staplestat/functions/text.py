"""Column expressions for text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def slug(name: Column | str) -> Column:
    """Slugify a name for output paths: lowercase it and replace spaces with '_' and slashes with '-'."""
    return F.translate(F.lower(name), " /", "_-")


def escape_non_ascii(text: Column) -> Column:
    """Percent-encode non-ASCII characters, leaving all others unchanged."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.when(F.ascii(run) < 128, run).otherwise(F.url_encode(run)),
        ),
        "",
    )
