"""The cleaning step: trim every text field and parse the three dates of a raw record."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.cleaning import malformed_us_date, parse_us_date, trim_spaces
from salestar.functions.keys import content_hash, content_key
from salestar.model import ENTITIES
from salestar.schemas import PARSED_DATES, RAW_COLUMNS


class MalformedDate(PySparkException):
    """A date text that must be valid is not."""


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from every string column, found from the schema, in one projection."""
    return df.select(
        *[
            trim_spaces(F.col(field.name)).alias(field.name)
            if isinstance(field.dataType, T.StringType)
            else F.col(field.name)
            for field in df.schema.fields
        ]
    )


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Trimmed raw records plus ``sale_date_parsed``, ``release_date_parsed`` and ``expiry_date_parsed``.

    Dates are parsed from the trimmed text as ``M/d/yyyy``; a malformed or empty
    text gives NULL.  With ``strict`` the date columns are read first, and any
    malformed text raises :class:`MalformedDate` before a record is returned.
    """
    trimmed = trim_string_columns(raw)
    if strict:
        wrong = F.coalesce(*[F.when(malformed_us_date(F.col(text)), F.concat_ws(": ", F.lit(text), F.col(text))) for _, text in PARSED_DATES])
        found = trimmed.select(wrong.alias("wrong")).where("wrong is not null").first()
        if found:
            raise MalformedDate(f"malformed date in {found['wrong']!r}")
    return trimmed.select("*", *[parse_us_date(F.col(text)).alias(name) for name, text in PARSED_DATES])


def with_natural_keys(clean: DataFrame) -> DataFrame:
    """Add the five entity natural keys (``customer_nk`` ... ``supplier_nk``), as binary digests."""
    return clean.select("*", *[content_key(entity.raw_columns).alias(entity.key_column) for entity in ENTITIES])


def natural_keys(clean: DataFrame) -> DataFrame:
    """Only the five natural keys of each cleaned record, repeats kept."""
    return clean.select(*[content_hash(entity.raw_columns).alias(entity.key_column) for entity in ENTITIES])


def raw_row_hash(clean: DataFrame) -> DataFrame:
    """Fingerprint of the 49 cleaned raw fields other than the line number ``id``."""
    fields = [name for name, _ in RAW_COLUMNS if name != "id"]
    return clean.withColumn("row_hash", content_hash(fields))
