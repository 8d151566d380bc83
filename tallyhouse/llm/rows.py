"""Column naming and row key helpers that keep operators independent of the input schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that identifies a document and sorts by id, with null ids last."""
    return struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        xxhash64(column(text_col), column(text_col).isNull()).alias("text_hash"),
    )


class PassthroughColumns:
    """Input columns passed through an operator under numbered aliases to avoid collisions with its own columns."""

    def __init__(self, df: DataFrame, names: Sequence[str] | None = None):
        self._names = list(df.columns if names is None else names)
        self.aliases = [f"_carried_{index}" for index in range(len(self._names))]

    def hidden(self) -> list[Column]:
        """Return the aliased columns for use in the operator's first ``select``."""
        return [
            column(name).alias(alias) for name, alias in zip(self._names, self.aliases)
        ]

    def restored(self, df: DataFrame, *added: str) -> DataFrame:
        """Restore the original column names and append the ``added`` columns, replacing any with the same name."""
        replaced = {name.lower() for name in added}
        pairs = zip(self._names, self.aliases)
        return df.select(
            *(
                col(alias).alias(name)
                for name, alias in pairs
                if name.lower() not in replaced
            ),
            *added,
        )
