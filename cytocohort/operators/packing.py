"""Pack many short columns into one string to reduce shuffle size.

A shuffled row uses 8 bytes per field, plus each string's data padded to a multiple of 8 bytes. For
short labels and codes, this overhead exceeds the data itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnPacker:
    """Losslessly packs string (`texts`) and bigint (`numbers`) columns into a single column.

    Packing prevents predicate pushdown on these fields, so use it only when all rows are needed.
    """

    texts: Sequence[str]
    numbers: Sequence[str] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The names of the packed fields, in packing order."""
        return (*self.texts, *self.numbers)

    @property
    def column(self) -> str:
        """The packed column's name, which lists its fields to keep query plans readable."""
        return "_" + "_".join(self.fields)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the fields with the packed `column`."""
        encoded_values = (
            *(f"replace(replace({name}, '~', '~t'), ',', '~c')" for name in self.texts),
            *(f"string({name})" for name in self.numbers),
        )
        concat_args = "".join(f", coalesce({value}, '~n')" for value in encoded_values)
        return df.selectExpr("*", f"concat_ws(','{concat_args}) AS {self.column}").drop(
            *self.fields
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the packed `column` with the original fields, appended as the last columns."""
        field_exprs = []
        for position, name in enumerate(self.fields, 1):
            prefix = f"substring_index({self.column}, ',', {position})"
            token = f"nullif(substring_index({prefix}, ',', -1), '~n')"
            text = f"replace(replace({token}, '~c', ','), '~t', '~')"
            field_exprs.append(
                f"{text if name in self.texts else f'bigint({token})'} AS {name}"
            )
        return df.selectExpr("*", *field_exprs).drop(self.column)
