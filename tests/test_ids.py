"""Tests for packing string IDs into binary."""

from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.session import create_local_df
from tests.support import assert_rows


def test_id_packing_round_trips_without_collisions(spark):
    hex_like_ids = [
        "6a" * 16,
        "6A" * 16,
        "6a" * 15,
        "6a" * 17,
        "00" * 16,
        " " + "a" * 31,
        "g" * 32,
    ]
    order_ids = [
        None,
        "",
        "j" * 15,
        "j" * 16,
        "\0" + "j" * 15,
        "\0" + "j" * 16,
        "é" * 8,
        "é" * 16,
        *hex_like_ids,
    ]
    df = create_local_df(
        spark, [(order_id,) for order_id in order_ids], "order_id string"
    )
    packed_ids = [row.order_id for row in pack_ids(df).distinct().collect()]
    assert len(packed_ids) == len(order_ids) and bytes(16) in packed_ids
    assert_rows(unpack_ids(pack_ids(df)), df)
