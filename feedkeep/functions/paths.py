"""Lineage columns derived from a file URI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The authority of a URI: the text between '://' and the next '/'.
BUCKET_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_bucket(c: Column | str) -> Column:
    """Bucket (authority) of a URI, kept as written.

    A regex rather than URL parsing, because buckets with underscores and
    paths with spaces make URL parsers return NULL.
    """
    return F.regexp_extract(_col(c), BUCKET_PATTERN, 1)


def file_name(c: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(_col(c), "/", -1)


def path_uri(c: Column | str) -> Column:
    """A path as a URI: characters other than letters, digits and ``/:.-_*`` percent-encoded."""
    encoded = F.url_encode(_col(c))
    for code, text in (("+", "%20"), ("%2F", "/"), ("%3A", ":")):
        encoded = F.replace(encoded, F.lit(code), F.lit(text))
    return encoded
