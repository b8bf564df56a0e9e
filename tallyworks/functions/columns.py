"""Small helpers for naming columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def build_struct(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*alias_columns(fields))
