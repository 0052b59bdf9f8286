"""Column expressions for words and URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses the much faster built-in `lower`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str, pattern: str = r"\S+") -> Column:
    """Count the words matching `pattern`, by default delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or an empty string if absent."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)
