"""Temporary views for ad hoc migration queries that no report covers yet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mergeproof.functions.names import quote_identifier


def register_views(dfs_by_name: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any view with the same name."""
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(quote_identifier(name))
