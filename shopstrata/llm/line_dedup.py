"""Remove boilerplate lines that appear on many different sites.

Lines are measured by distinct site count rather than raw frequency, since one site may repeat its own text a million
times. Each task builds a HyperLogLog sketch of sites per line, so even a line that appears on every page shuffles
only one sketch per task. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    select_keyed_rows,
    sanitized_text,
)
from shopstrata.operators.joins import join_null_safe, lookup_join
from shopstrata.scratch import materialize

MIN_SITES = 5

# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 11

_MARGIN_STDDEVS = 6


def extract_site_lines(docs: DataFrame, site: str | Column) -> DataFrame:
    """Return one row per non-blank line: document key, ``site``, ``line_number`` and a 128-bit ``line_hash``."""
    site = (F.col(site) if isinstance(site, str) else site).cast("string").alias("site")
    texts = docs.select(*key_columns(), site, sanitized_text().alias("text"))
    lines = texts.select(
        *DOCUMENT_KEY,
        "site",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    return lines.filter(trimmed != "").select(
        *DOCUMENT_KEY, "site", "line_number", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` on at least ``min_sites`` sites, with ``n_sites`` and whether it is ``exact``."""
    lines_with_site = lines.filter(F.col("site").isNotNull())
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    ).alias("n_sites")
    margin = math.ceil(_MARGIN_STDDEVS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    candidates = materialize(
        lines_with_site.groupBy("line_hash")
        .agg(estimate)
        .filter(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_lines = lookup_join(
        lines_with_site, candidates.filter(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.union(
        candidates.filter(is_above_margin).withColumn("exact", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, and add line counts.

    ``n_lines`` and ``n_removed`` overwrite existing columns of the same name. All other columns and all rows are kept,
    including duplicates and null ids. Lines are split on line feeds and trimmed for comparison. Blank
    lines are never removed. A null site is not counted, but its rows are still cleaned. A null text stays
    null and has zero lines. Empty input returns no rows.
    """
    lines = materialize(extract_site_lines(docs, site))
    boilerplate_lines = lookup_join(
        lines,
        materialize(find_boilerplate_lines(lines, min_sites, sketch_bits)),
        "line_hash",
        "left_semi",
    )
    # Each collected set is bounded by the line count of a single document.
    removals = boilerplate_lines.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("line_number").alias("removed")
    )
    joined = join_null_safe(select_keyed_rows(docs), removals, DOCUMENT_KEY, "left")

    text = F.col("row.text").cast("string")
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    kept_line_numbers = F.array_except(F.sequence(F.lit(0), n_lines - 1), "removed")
    cleaned_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    row = (
        F.col("row")
        .withField(
            "text", F.when(F.col("removed").isNull(), text).otherwise(cleaned_text)
        )
        .withField("n_lines", n_lines.cast("long"))
        .withField(
            "n_removed", F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
        )
    )
    return (
        joined.withColumn("lines", F.split(text, "\n"))
        .select(row.alias("row"))
        .select("row.*")
    )
