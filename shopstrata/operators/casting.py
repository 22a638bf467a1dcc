"""Apply default values and type casts to bronze string columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import named
from shopstrata.functions.conversions import CONVERTERS, is_unparseable


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls with a constant in the given columns. Blank strings are left unchanged."""
    return df.withColumns(
        {
            name: F.coalesce(named(name), F.lit(value))
            for name, value in defaults.items()
        }
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns to ``timestamp`` or ``double``, replacing the originals.

    Unparseable values become null and their rows are kept. With ``strict``, they fail the query instead.
    """

    def cast_column(name: str) -> Column:
        raw = named(name)
        parsed = CONVERTERS[types[name]](raw)
        if not strict:
            return parsed
        parse_error = F.raise_error(
            F.concat(F.lit(f"Cannot read {name} as {types[name]}: "), raw)
        )
        return F.when(raw.isNotNull(), F.coalesce(parsed, parse_error))

    return df.withColumns({name: cast_column(name) for name in types})


def unreadable_values(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the count and minimum of the unparseable values for each column in ``types``, in a single scan."""

    def build_summary(name: str, target_type: str) -> Column:
        unparseable = F.when(is_unparseable(named(name), target_type), named(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(target_type).alias("target_type"),
            F.count(unparseable).alias("unreadable_values"),
            F.min(unparseable).alias("smallest_unreadable"),
        )

    summaries = F.array(
        *[build_summary(name, target_type) for name, target_type in types.items()]
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
