"""URL parsing. Host and path are empty strings for null input and for text without ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeproof.llm.text import lower_ascii, null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the path, query or fragment, lowercasing A-Z."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, trailing dot and port from ``host``."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
