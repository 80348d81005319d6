"""Helpers for host, database, login, application and account names.

Names are compared after normalization, which trims trailing spaces and converts to lowercase.
Accents and leading spaces are significant.
"""

import re
from collections.abc import Iterable
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    substr,
    substring,
    substring_index,
    when,
)

from auditloom.functions import ColumnOrName, as_column

# Matches leading characters whose only case variants are ASCII. Excludes "i" and "k" because
# the dotted capital I and the Kelvin sign also lowercase to them.
_PLAIN_START = re.compile(r"[a-hjl-z0-9_]{0,3}")


def fold(name: ColumnOrName) -> Column:
    """Normalize a name for comparison and reporting: trim trailing spaces and lowercase it."""
    return lower(rtrim(name))


def fold_text(name: str) -> str:
    """Normalize a Python string, such as an argument or setting, the same way as :func:`fold`."""
    return name.rstrip(" ").lower()


def case_fold_columns(*columns: str) -> list[Column]:
    """Apply :func:`fold` to each column, preserving the column names."""
    return [fold(column).alias(column) for column in columns]


def is_one_of(name: ColumnOrName, candidates: Iterable[str]) -> Column:
    """Check whether a name is in ``candidates`` after normalization. Null yields false."""
    return coalesce(
        fold(name).isin(sorted({fold_text(c) for c in candidates})), lit(False)
    )


def name_equals(column: str, name: str) -> Column:
    """Build a normalized name equality filter that supports predicate pushdown.

    File statistics cannot be used for a predicate on the normalized column. To enable data
    skipping, also filter the raw column on each case variant of the name's first few characters.
    """
    prefix = _PLAIN_START.match(fold_text(name)).group()
    case_variants = product(*(sorted({char, char.upper()}) for char in prefix))
    has_prefix = reduce(
        or_, (col(column).startswith("".join(chars)) for chars in case_variants)
    )
    return has_prefix & (fold(column) == fold_text(name))


def keep_left(text: ColumnOrName, width: int) -> Column:
    """Return the first ``width`` characters. A byte length check avoids decoding most values."""
    text = as_column(text)
    return when(octet_length(text) > width, substring(text, 1, width)).otherwise(text)


def keep_right(text: ColumnOrName, width: int) -> Column:
    """Return the last ``width`` characters."""
    text = as_column(text)
    return when(octet_length(text) > width, substring(text, -width, width)).otherwise(
        text
    )


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def short_host_name(fqdn: ColumnOrName) -> Column:
    """Return the normalized part of a fully qualified host name before the first dot."""
    return fold(substring_index(fqdn, ".", 1))


def account_prefix(host: ColumnOrName) -> Column:
    """Return the prefix of a host's local accounts: the host name followed by a backslash."""
    return concat(host, lit("\\"))


def replace_prefix(text: ColumnOrName, old: Column, new: Column) -> Column:
    """Replace the prefix ``old`` with ``new``, leaving later occurrences unchanged."""
    text = as_column(text)
    suffix = substr(text, length(old) + 1)
    return when(text.startswith(old), concat(new, suffix)).otherwise(text)
