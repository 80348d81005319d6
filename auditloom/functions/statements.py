"""Analyze and normalize SQL statement text without a parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
)

from auditloom.functions import ColumnOrName

_OBJECT_NAME = r"(?<![a-z0-9_.])(?:from|join|into|update|using)[ \t\r\n]++([a-z0-9_]*+\.[a-z0-9_.]*+)"

# Applied in order to the lowercased statement.
_NORMALIZATION_RULES = (
    (r"(?:'[^']*+')++", "?"),  # string literals, including doubled quotes
    (
        r"(?<![a-z0-9_])[0-9]++(?![a-z_])",
        "?",
    ),  # numbers that are not part of an identifier
    (r"[ \t\r\n]{2,}+|[\t\r\n]", " "),  # whitespace
    (r"\?(?:, \?)++", "?"),  # literal lists of any length
)


def object_names(statement: ColumnOrName) -> Column:
    """Extract the distinct, lowercased qualified names after FROM, JOIN, INTO, UPDATE or USING."""
    unquoted = replace(replace(lower(statement), lit("[")), lit("]"))
    return array_distinct(regexp_extract_all(unquoted, lit(_OBJECT_NAME)))


def statement_shape(statement: ColumnOrName) -> Column:
    """Normalize a statement: lowercase it, collapse whitespace and replace literals with ``?``."""
    normalized = lower(statement)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def text_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, for shuffling and comparing instead of the full text."""
    return unhex(sha2(text, 256))
