"""Word and letter case helpers that are independent of locale and Unicode version.

Words are delimited by ASCII whitespace, matching ``bytes.split``.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default is 64 MB. A running task holds several off-heap copies of its batch, which
    Spark neither tracks nor spills.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[bytes], Any], text: Column, return_type: DataType
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. Null is treated as empty."""
    arrow_type = to_arrow_type(return_type)
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark as nondeterministic so the optimizer doesn't duplicate this expensive call in filters.
    return process_batch.asNondeterministic()(null_to_empty(text).cast("binary"))
