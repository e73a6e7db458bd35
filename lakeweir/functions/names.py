"""Normalize business names so that spelling variants match."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from lakeweir.functions.columns import ColumnOrName, column, null_if_empty

# Legal entity suffixes that appear inconsistently in business names.
LEGAL_FORMS = (
    "ab",
    "ag",
    "bv",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
    "sa",
    "sarl",
    "sas",
)


def clean_display_name(raw_name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, collapse whitespace, and strip surrounding quotes and trailing details.

    Text after a comma, semicolon or line break is treated as a branch, desk or address and removed, but only
    if at least two words precede it.
    """

    def clean_text(text: Column) -> Column:
        return btrim(regexp_replace(text, r"[\s\p{Z}]+", " "), lit(' "'))

    base_name = clean_text(regexp_extract(raw_name, r"\A[^,;\v]*", 0))
    return _normalize_unicode(
        "NFC",
        when(base_name.contains(" "), base_name).otherwise(
            clean_text(column(raw_name))
        ),
    )


def build_match_key(name: ColumnOrName) -> Column:
    """Case-fold a name and strip accents, punctuation and legal suffix. Return the original if nothing remains."""
    unaccented = regexp_replace(
        lower(upper(_normalize_unicode("NFKD", column(name)))), r"[\u0300-\u036f]", ""
    )
    normalized = trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return coalesce(
        null_if_empty(regexp_replace(normalized, rf" ({'|'.join(LEGAL_FORMS)})\z", "")),
        name,
    )


def _normalize_unicode(form: str, text: Column) -> Column:
    """Apply Unicode normalization with an Arrow UDF, since Spark has no built-in function for it."""

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize(form, value)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return normalize(text)
