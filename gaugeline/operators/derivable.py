"""Reduce shuffle size by omitting values that can be recomputed afterwards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, quoted


@dataclass(frozen=True)
class DerivableColumns:
    """String `columns` that can usually be derived by a SQL expression from the string columns `inputs`.

    A hashed ID doesn't compress, so it takes about as many bytes as the rest of its row. Omitting it
    is lossless: a value that differs from its expression, e.g. after an edit, is shuffled in full.
    """

    inputs: Sequence[str] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    def within(self, *dfs: DataFrame) -> DerivableColumns:
        """Keep only the columns that, along with their inputs, exist as strings in every DataFrame."""
        string_columns = set.intersection(
            *({name for name, dtype in df.dtypes if dtype == "string"} for df in dfs)
        )
        derivable = {
            name: expr
            for name, expr in self.columns.items()
            if string_columns >= {name, *self.inputs}
        }
        return DerivableColumns(self.inputs, derivable)

    def omit(self, df: DataFrame) -> DataFrame:
        """Replace values that equal their expression with an empty string, and prefix the rest with `=`."""
        encode_expr = "IF({0} = {1}, '', concat('=', {0}))".format
        return with_columns(
            df,
            **{
                name: encode_expr(quoted(name), expr)
                for name, expr in self.columns.items()
            },
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original values after `omit`."""
        return with_columns(df, **{name: self.restored(name) for name in self.columns})

    def restored(self, column: str) -> str:
        """Return the SQL expression for a column's value before `omit`. Non-derivable columns pass through."""
        name = quoted(column)
        return (
            f"IF({name} = '', {self.columns[column]}, substring({name}, 2))"
            if column in self.columns
            else name
        )
