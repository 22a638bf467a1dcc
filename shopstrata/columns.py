"""Technical columns added by each layer, and helpers to distinguish them from data columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"
LANDED_AT = "_landed_at"
RUN_ID = "_run_id"
RECORD_HASH = "_record_hash"
MALFORMED = "_malformed"
MERGE_ID = "_merge_id"
MERGE_ACTION = "_merge_action"
SILVER_AT = "_silver_timestamp"
GOLD_AT = "_gold_timestamp"

# Columns used only for partitioning.
BATCH = "_batch"
DAY = "_day"
MONTH = "_month"
COPY = "_copy"

LINEAGE_COLUMNS = (INGESTED_AT, SOURCE_FILE, LANDED_AT, RUN_ID)
AUDIT_COLUMNS = (MERGE_ID, MERGE_ACTION, SILVER_AT, GOLD_AT, BATCH, DAY, MONTH, COPY)
TECHNICAL_COLUMNS = frozenset(
    {*LINEAGE_COLUMNS, *AUDIT_COLUMNS, RECORD_HASH, MALFORMED}
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Names come from file headers, so they may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column by its literal name, escaping dots and backticks."""
    return F.col(quoted(name))


def get_data_columns(df: DataFrame) -> list[str]:
    """Return the source column names in schema order, excluding technical columns."""
    return [name for name in df.columns if name not in TECHNICAL_COLUMNS]


def add_layer_timestamp(df: DataFrame, layer: str) -> DataFrame:
    """Add the processing timestamp column for the ``silver`` or ``gold`` layer."""
    return df.withColumn(
        {"silver": SILVER_AT, "gold": GOLD_AT}[layer], F.current_timestamp()
    )
