"""Parsing and exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeproof.functions.text import remove_characters

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_amount(text: Column) -> Column:
    """Parse a string such as ``1,255.5`` or `` 00125 `` as a decimal, or return null if invalid."""
    cleaned = F.trim(remove_characters(text, ","))
    return F.when(cleaned.rlike(_AMOUNT_PATTERN), cleaned).try_cast(AMOUNT_TYPE)


def sum_amounts(amount: Column) -> Column:
    """Sum amounts as a wider decimal to avoid overflow. Return 0 if there are no amounts."""
    return F.coalesce(F.sum(amount.cast(TOTAL_TYPE)), F.lit(0).cast(TOTAL_TYPE))
