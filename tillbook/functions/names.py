"""Normalize free text and codes for comparison."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    pandas_udf,
    regexp_replace,
    when,
)


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Lowercase text and collapse each run of whitespace to one space, preserving accents."""
    return _collapse_whitespace(lower(text))


def normalize_text(text: Column | str) -> Column:
    """Normalize case and whitespace, and strip accents and combining marks in any Unicode form."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is serialized with
    # the plan and executors do not need this package installed.
    @pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    lowercased = lower(text)
    non_ascii = when(length(lowercased) != octet_length(lowercased), lowercased)
    unaccented = regexp_replace(normalize_nfd(non_ascii), r"\p{M}+", "")
    return _collapse_whitespace(coalesce(unaccented, lowercased))


def strip_leading_zeros(code: Column | str) -> Column:
    """Strip leading zeros, as a spreadsheet does when it parses a barcode as a number."""
    return ltrim(code, lit("0"))


def _collapse_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"(?U)\s+", " ")
