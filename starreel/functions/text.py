"""Case- and accent-insensitive text comparison. Whitespace is significant.

Text is normalized to a plain comparison key instead of using a collation, because keys work
with hash aggregation, hash joins, ``split`` and regular expressions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from starreel.functions.columns import as_column


def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments that strip accents from lowercase Latin, Greek and Cyrillic.

    Standalone combining marks come last and have no replacement, so they are deleted.
    """
    combining_marks = "".join(map(chr, range(0x300, 0x370)))
    replacements = {"ς": "σ"}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *accents = unicodedata.normalize("NFD", letter)
        if (
            letter.islower()
            and accents
            and all(accent in combining_marks for accent in accents)
        ):
            replacements[letter] = base
    return "".join(replacements) + combining_marks, "".join(replacements.values())


ACCENTED, UNACCENTED = _build_accent_translation()
_STRIP_ACCENTS = str.maketrans(
    ACCENTED[: len(UNACCENTED)], UNACCENTED, ACCENTED[len(UNACCENTED) :]
)


def fold(text: str | Column) -> Column:
    """Return a lowercase, accent-free comparison key. ASCII text skips the ``translate`` call."""
    if isinstance(text, str):
        return expr(fold_sql(f"`{text}`"))
    lowered = lower(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(translate(lowered, ACCENTED, UNACCENTED))


def fold_sql(text: str) -> str:
    """Return SQL that applies the :func:`fold` normalization to a SQL expression."""
    stripped = f"translate(lower({text}), '{ACCENTED}', '{UNACCENTED}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {stripped})"


def fold_value(value: str) -> str:
    """Apply the :func:`fold` normalization to a Python string."""
    return value.lower().translate(_STRIP_ACCENTS)


def equals(text: str | Column, value: str) -> Column:
    return fold(text) == fold_value(value)


def is_one_of(text: str | Column, values: Iterable[str]) -> Column:
    return fold(text).isin([fold_value(value) for value in values])


def contains(text: str | Column, value: str) -> Column:
    """Check for ``value`` as a literal substring (no wildcards), ignoring case and accents."""
    return fold(text).contains(fold_value(value))


def is_blank(text: str | Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def default_if_empty(text: str | Column, default: str) -> Column:
    """Replace null or empty text with ``default``. Whitespace-only text is preserved."""
    text = as_column(text)
    return when(text != "", text).otherwise(default)


def strip_leading_commas(text: str | Column) -> Column:
    """Trim spaces and strip leading commas, as in ``", Spain"``. Trailing commas are preserved."""
    return regexp_replace(trim(text), "^,+ *", "")


def fingerprint(*values: str | Column) -> Column:
    """Hash values with SHA-256 to avoid shuffling wide columns. Null and empty hash differently."""
    fields = [
        as_column(value).alias(str(position)) for position, value in enumerate(values)
    ]
    return sha2(to_json(struct(*fields)), 256)
