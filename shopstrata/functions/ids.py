"""Compact binary ID encoding for shuffles, where hex strings compress poorly. Lossless for any string."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id", "review_id")

_PACKED_BYTES = 16


def packed(text: Column) -> Column:
    """Encode 32 lowercase hex digits as 16 bytes. Cast other text to binary, with a zero-byte prefix if 16+ bytes."""
    num_bytes = F.octet_length(text)
    raw_bytes = text.cast("binary")
    decoded_hex = F.when(
        (num_bytes == 2 * _PACKED_BYTES) & (F.lower(text) == text), F.unhex(text)
    )
    return F.coalesce(
        decoded_hex,
        F.when(num_bytes < _PACKED_BYTES, raw_bytes).otherwise(
            F.concat(F.lit(b"\0"), raw_bytes)
        ),
    )


def unpacked(value: Column) -> Column:
    """Decode the output of :func:`packed` back to the original string."""
    num_bytes = F.octet_length(value)
    raw_bytes = F.when(num_bytes < _PACKED_BYTES, value).otherwise(
        F.substr(value, F.lit(2))
    )
    return F.when(num_bytes == _PACKED_BYTES, F.lower(F.hex(value))).otherwise(
        raw_bytes.cast("string")
    )


def pack_ids(rows: DataFrame) -> DataFrame:
    """Pack any string columns listed in ``ID_COLUMNS``. Packed IDs are equal if and only if the originals are."""
    return _convert_id_columns(rows, "string", packed)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Convert packed ID columns back to strings. Inverse of :func:`pack_ids`."""
    return _convert_id_columns(rows, "binary", unpacked)


def _convert_id_columns(
    rows: DataFrame, source_type: str, convert: Callable[[Column], Column]
) -> DataFrame:
    id_columns = [
        name
        for name, dtype in rows.dtypes
        if name.lower() in ID_COLUMNS and dtype == source_type
    ]
    return rows.withColumns({name: convert(F.col(name)) for name in id_columns})
