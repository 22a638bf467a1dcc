"""Format-independent helpers for scanning landing zone files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.columns import LANDED_AT, SOURCE_FILE, TECHNICAL_COLUMNS


def escape_glob(path: str) -> str:
    """Escape the characters that Spark would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def column_names(header: Sequence[str], canonical_names: dict[str, str]) -> list[str]:
    """Return valid column names for a header, suffixing blank, duplicate and reserved names with their position.

    Spark column names are case-insensitive, so ``canonical_names`` records the first spelling of each lowercased name.
    """
    names = []
    used_names = {*TECHNICAL_COLUMNS, "_metadata"}
    for position, name in enumerate(header):
        while not name or name.lower() in used_names:
            name = f"{name}_c{position}"
        used_names.add(name.lower())
        names.append(canonical_names.setdefault(name.lower(), name))
    return names


def file_lineage_columns() -> list[Column]:
    """Return the ``_source_file`` (URL-decoded to match file listings) and ``_landed_at`` columns."""
    encoded = "_metadata.file_path"
    decoded = f"IF(contains({encoded}, '%'), url_decode(replace({encoded}, '+', '%2B')), {encoded})"
    return [
        F.expr(decoded).alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(LANDED_AT),
    ]
