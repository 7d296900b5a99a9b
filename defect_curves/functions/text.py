"""Timestamp parsing and project name normalization."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)

# Spark's cast also accepts formats such as "2020", "2020-1-5" and time zone suffixes. This pattern
# restricts the accepted formats, and the cast then rejects invalid calendar dates.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse `YYYY-MM-DD`, with an optional time after a space or `T`, as a `timestamp_ntz`.

    Leading and trailing spaces are ignored. Other formats and invalid dates or times return null.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def with_normalized_name(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col`: `input_col` NFC-normalized, lowercased and with whitespace collapsed.

    Only non-ASCII names go through the Python UDF, in a separate branch, so `df` is scanned twice.
    """

    def collapse_whitespace(col: Column) -> Column:
        return trim(regexp_replace(col, r"[ \t\r\n]+", " "))

    is_ascii = length(input_col).eqNullSafe(octet_length(input_col))
    ascii_df = df.filter(is_ascii).withColumn(
        output_col, collapse_whitespace(lower(input_col))
    )
    normalized = arrow_udf(_normalize_nfc_lower, "string")(input_col)
    return ascii_df.union(
        df.filter(~is_ascii).withColumn(output_col, collapse_whitespace(normalized))
    )


def _normalize_nfc_lower(names: pa.Array) -> pa.Array:
    """NFC-normalize and lowercase names. Spark has no built-in for Unicode normalization."""
    normalized = [
        name and unicodedata.normalize("NFC", name).lower()
        for name in names.to_pylist()
    ]
    return pa.array(normalized, pa.string())
