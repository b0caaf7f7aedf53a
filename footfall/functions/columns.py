"""General column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NON_SLUG_CHAR_PATTERN = "[^A-Za-z0-9]"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def unpack(value: Column, to_struct: Callable[[Column], Column]) -> Column:
    """Expand `to_struct(value)` into one column per field, for use in `select`.

    This is a single-row generator. Spark does not push filters on a generator's output below it,
    so an expensive `value` is evaluated once instead of being recomputed for each filter.
    """
    return F.inline(F.transform(F.array(value), to_struct))


def evaluated_once(*columns: Column) -> Column:
    """Wrap named columns for use in `select`, preventing repeated evaluation as in `unpack`."""
    return F.inline(F.array(F.struct(*columns)))


def lookup_first(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the element of `values` at the first index of `key` in `keys`, or null if absent."""
    return F.get(values, (F.array_position(keys, key) - 1).cast("int"))


def nulls_last(*names: str) -> list[ColumnOrName]:
    """Return struct fields that sort by the named columns, ascending with nulls last."""
    return [field for name in names for field in (F.isnull(name), name)]


def slug(name: ColumnOrName) -> Column:
    """Lowercase a name for use in paths, replacing all but ASCII letters and digits with `_`."""
    return F.lower(F.regexp_replace(name, NON_SLUG_CHAR_PATTERN, "_"))
