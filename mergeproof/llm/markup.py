"""HTML extraction helpers for language identification. All patterns run in linear time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, boilerplate elements with their content, all other tags, and entities.
_NON_TEXT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|<[a-z/!?][^<>]*+>"
    r"|&#?\w{1,32};"
)
_LANG_ATTRIBUTE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=[\s"']*+([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*+=[\s"']*+([a-z]{2,3})(?![a-z])"""


def extract_visible_text(html: Column) -> Column:
    """Return the page text with markup, scripts, menus and footers stripped."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the language code (without region) from the ``html`` or ``meta`` tag, or null."""
    patterns = (_LANG_ATTRIBUTE_PATTERN, _META_LANGUAGE_PATTERN)
    matches = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit("")) for pattern in patterns
    ]
    return F.lower(F.coalesce(*matches))
