"""String expressions. Only U+0020 counts as padding; tabs and other whitespace are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    trim,
    try_element_at,
    upper,
)


def decode(
    code: Column | str, labels: Mapping[str, str], default: Column | str | None = None
) -> Column:
    """Map a code to its label, ignoring case and padding. Keys in `labels` must be uppercase."""
    lookup_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    label = try_element_at(lookup_map, upper(trim(code)))
    return label if default is None else coalesce(label, lit(default))


def is_padded(name: str) -> Column:
    """Check whether the column has leading or trailing spaces."""
    return col(name) != trim(name)


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)
