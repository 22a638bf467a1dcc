"""Address normalization and record hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_PREFIX_DIGITS = 5

_WHITESPACE = " \t\r\n"


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(_WHITESPACE)), F.lit(""))


def strip_accents(text: Column) -> Column:
    """Remove accents by applying Unicode NFD decomposition and dropping nonspacing marks.

    Spark has no built-in decomposition function, so that step runs as a vectorized Arrow UDF.
    """

    @F.arrow_udf("string")
    def decompose(values):
        import pyarrow.compute

        return pyarrow.compute.utf8_normalize(values, "NFD")

    return F.regexp_replace(decompose(text), r"\p{Mn}", "")


def standard_city(city: Column) -> Column:
    """Normalize a city name: trim, strip accents, lowercase and collapse whitespace."""
    return F.regexp_replace(
        F.lower(strip_accents(trim_to_null(city))), f"[{_WHITESPACE}]+", " "
    )


def standard_state(state: Column) -> Column:
    """Trim and uppercase a state code."""
    return F.upper(trim_to_null(state))


def standard_zip_prefix(prefix: Column) -> Column:
    """Left-pad a numeric zip prefix to restore zeros dropped by spreadsheets. Other values are only trimmed."""
    trimmed = trim_to_null(prefix)
    needs_padding = trimmed.rlike(rf"^[0-9]{{1,{ZIP_PREFIX_DIGITS - 1}}}\z")
    return F.when(needs_padding, F.lpad(trimmed, ZIP_PREFIX_DIGITS, "0")).otherwise(
        trimmed
    )


def record_hash(*columns: Column) -> Column:
    """Return the SHA-256 of the columns as JSON, which preserves field boundaries and distinguishes null from empty."""
    record_json = F.to_json(
        F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    return F.sha2(record_json, 256)
