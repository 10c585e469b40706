"""String expressions. Lengths are in code points, and only U+0020 counts as a space."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeproof.functions.conditions import first_matching_label


def remove_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters`` from ``text``."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters. Unlike ``upper``, this leaves non-ASCII letters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def concat_lines(first: Column, second: Column, separator: str) -> Column:
    """Concatenate two lines with ``separator``, returning null only if both are null.

    The separator is prepended to ``second``, so the result starts with it when ``first`` is null.
    """
    suffix = F.concat(F.lit(separator), second)
    return F.coalesce(F.concat(first, suffix), first, suffix)


def classify_difference(expected: Column, actual: Column) -> Column:
    """Classify a string mismatch, from benign differences to the fallback category ``value``."""
    expected_compact = remove_characters(expected, " ")
    actual_compact = remove_characters(actual, " ")
    categories = {
        "blank": is_blank(expected) & is_blank(actual),
        "lost": actual.isNull(),
        "unexpected": expected.isNull(),
        "spacing": expected_compact == actual_compact,
        "case": ascii_upper(expected_compact) == ascii_upper(actual_compact),
        "cut": expected.startswith(actual),
        "encoding": F.regexp_replace(expected, r"[^\x00-\x7F]", "?") == actual,
    }
    return first_matching_label(categories, otherwise="value")
