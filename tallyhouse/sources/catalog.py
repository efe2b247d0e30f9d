"""Helpers for registering tables and views in the Spark catalog, which is shared by all sessions of an application."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from tallyhouse.sources.store import Table


def short_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]


def define_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    """Create missing views and replace those whose SQL definition has changed."""
    for name, query in queries.items():
        view = f"{database}.{name}"
        digest = short_digest(query)
        if (
            not spark.catalog.tableExists(view)
            or spark.catalog.getTable(view).description != digest
        ):
            spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{digest}' AS {query}")


def build_table_query(table: Table) -> str:
    """Build a SQL query that reads a table's Parquet directories, with one scan per file system."""
    paths_by_root = defaultdict(list)
    for folder in table.folders:
        root, path = re.fullmatch(r"(\w+:(?://[^/]*)?/)(.*)", folder).groups()
        paths_by_root[root].append(
            re.sub(r"[][{}*?,\\]", r"\\\g<0>", path).replace("`", "``")
        )

    column_types = [
        (field.name, field.dataType.simpleString()) for field in table.schema
    ]
    casts = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in column_types
    )
    null_casts = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in column_types
    )
    scans = [
        f"SELECT {casts} FROM parquet.`{root}{{{','.join(paths)}}}`"
        for root, paths in paths_by_root.items()
    ]
    return " UNION ALL ".join(scans) or f"SELECT {null_casts} WHERE false"
