"""Multi-column predicates and labels derived from named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, quote_identifiers

Conditions = Mapping[str, Column | str]


def _to_condition_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def all_not_null(columns: Names) -> Column:
    """Return true if all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(columns))
    )


def first_matching_label(
    conditions: Conditions, otherwise: str | None = None
) -> Column:
    """Return the name of the first matching condition, or ``otherwise`` if none match."""
    labels = [
        F.when(_to_condition_column(condition), name)
        for name, condition in conditions.items()
    ]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def all_matching_labels(conditions: Conditions) -> Column:
    """Return the comma-separated names of all matching conditions, or an empty string if none."""
    return F.concat_ws(
        ",",
        *[
            F.when(_to_condition_column(condition), name)
            for name, condition in conditions.items()
        ],
    )
