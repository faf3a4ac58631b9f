"""Content hashes used as natural keys and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL attribute and the separator between attributes.
NULL_TOKEN = "<NULL>"
SEPARATOR = "||"


def content_hash(columns: Sequence[str | Column]) -> Column:
    """Lowercase hex SHA-256 of the attributes as text, NULL written ``<NULL>``, joined by ``||``.

    Decimals keep their declared scale and dates print as ``yyyy-MM-dd``, so the
    key of a tuple is the same wherever it is computed.  The key is never NULL.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in columns
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def content_key(columns: Sequence[str | Column]) -> Column:
    """The natural key as its 32-byte binary digest, for joins and numbering.

    Binary values compare as unsigned bytes, which is the same order as their
    lowercase hex text, so ids numbered by this key equal ids numbered by the
    hex key, while every shuffle carries half the bytes.
    """
    return F.unhex(content_hash(columns))
