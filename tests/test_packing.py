"""Round-trip tests for column packing and unpacking."""

from itertools import cycle, product

from cytocohort.operators.packing import ColumnPacker
from cytocohort.operators.rows import create_local_df
from tests.support import collect_sorted_tuples


def test_packing_round_trips_strings_and_integers(spark):
    fragments = ["", ",", "~", "n", "c", "t", "𝐀"]
    strings = [None, " \n", *map("".join, product(fragments, repeat=3))]
    numbers = cycle([None, 0, -(2**63), 2**63 - 1])
    rows = zip(strings, strings[::-1], strings, numbers)
    df = create_local_df(spark, "a string, b string, c string, n bigint", rows)
    for packer in (
        ColumnPacker(["a", "b", "c"], ["n"]),
        ColumnPacker(["b", "c"]),
        ColumnPacker([]),
    ):
        unpacked_df = packer.unpack(packer.pack(df).repartition(2))
        assert collect_sorted_tuples(unpacked_df, *df.columns) == collect_sorted_tuples(
            df
        )
