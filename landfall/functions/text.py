"""String helpers for names, codes and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lower,
    translate,
    trim,
    upper,
    when,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(stem: Column) -> Column:
    """Convert a file stem to a table name: lowercase it and replace hyphens with underscores."""
    return lower(translate(stem, "-", "_"))


def match_form(text: Column) -> Column:
    """Trim and uppercase text, for comparing manually entered values."""
    return upper(trim(text))


def case_map(value: Column, labels: Mapping[object, str]) -> Column:
    """Map a value to its label by exact match; null if it is not in ``labels``."""
    return coalesce(*[when(value == key, label) for key, label in labels.items()])


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or '' if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
