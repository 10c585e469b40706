"""Expressions for the upload log, which may contain multiple attempts per record."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_attempt(condition: Column | None = None) -> Column:
    """Aggregate each group to its latest attempt, optionally filtering rows by ``condition``.

    Returns a struct. Timestamp ties are broken by the highest ``upload_id``.
    """
    attempt = F.struct("uploaded_at", "upload_id", "upload_status", "error_code")
    return F.max(attempt if condition is None else F.when(condition, attempt))
