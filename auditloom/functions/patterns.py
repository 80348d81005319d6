"""Wildcard matching with T-SQL-style ``LIKE`` patterns.

``%`` matches zero or more characters, ``_`` matches one character, and ``[a-c]`` and ``[^a-c]`` are
character classes. Backslashes are literal and matching is case-insensitive. A pattern with a
malformed character class matches nothing.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import like, lit, lower

from auditloom.functions import ColumnOrName
from auditloom.functions.names import fold, fold_text

_TOKEN = re.compile(r"\[[^\]]*\]|.", re.DOTALL)
_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
# Patterns that Spark optimizes into equality, prefix, suffix or substring predicates.
_PLAIN = re.compile(r"%?[^%_\[]*%?")
_START, _NOTHING = r"(?s)\A", "(?!)"


def name_matches(name: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire name matches the pattern, after normalizing both."""
    return _matches(fold(name), fold_text(pattern))


def text_contains(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text. Wildcards also match line breaks."""
    return _matches(lower(text), f"%{pattern.lower()}%")


def name_regex(pattern: str) -> str:
    """Convert a wildcard pattern to a regex for matching normalized names."""
    return _to_regex(fold_text(pattern)) or _NOTHING


def any_name_regex(patterns: Collection[str]) -> str:
    """Build a single regex for normalized names that match any of the patterns."""
    alternatives = "|".join(
        name_regex(pattern).removeprefix(_START) for pattern in patterns
    )
    return f"{_START}(?:{alternatives})" if patterns else _NOTHING


def longest_literal(pattern: str) -> str:
    """Return the pattern's longest literal, a substring of every matching normalized name."""
    return max(re.split(r"\[[^\]]*\]|[%_]", fold_text(pattern)), key=len)


def _matches(text: Column, pattern: str) -> Column:
    if _PLAIN.fullmatch(pattern):
        # Plain patterns never contain "[", so using it as the escape character disables escaping.
        return like(text, lit(pattern), lit("["))
    regex = _to_regex(pattern)
    return lit(False) if regex is None else text.rlike(regex)


def _to_regex(pattern: str) -> str | None:
    segments = [""]
    for token in _TOKEN.findall(pattern):
        if token == "%":
            segments.append("")
        elif token == "_":
            segments[-1] += "."
        elif not token.startswith("["):
            segments[-1] += re.escape(token)
        elif character_class := _to_char_class(token):
            segments[-1] += character_class
        else:
            return None
    if len(segments) == 1:
        return rf"{_START}{segments[0]}\z"
    first, *middle, last = segments
    # Atomic groups commit to each segment's first match, keeping matching linear in text length.
    atomic_groups = "".join(f"(?>.*?{segment})" for segment in middle if segment)
    return f"{_START}{first}{atomic_groups}" + (rf".*{last}\z" if last else "")


def _to_char_class(token: str) -> str | None:
    """Convert ``[...]`` to a regex class, or None if it is unclosed, empty or a reversed range."""
    body = token[1:-1]
    negation = "^" if body.startswith("^") else ""
    ranges = [
        (low, high or low) for low, high in _CLASS_MEMBER.findall(body[len(negation) :])
    ]
    if not ranges or any(low > high for low, high in ranges):
        return None
    members = "".join(f"{re.escape(low)}-{re.escape(high)}" for low, high in ranges)
    return f"[{negation}{members}]"
