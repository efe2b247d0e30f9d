"""Read-only SQL over the warehouse's tables and views."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.views import VIEWS
from tallyhouse.schemas import WAREHOUSE_SCHEMAS, Tables

RELATIONS = (*WAREHOUSE_SCHEMAS, *VIEWS)

# The plan node and the expression through which a SELECT can run a program or call into the JVM.
_CODE_EXECUTION_NODES = {"ScriptTransformation", "CallMethodViaReflection"}


class NotReadOnlyError(ValueError):
    """Raised when a statement is rejected because it could have side effects."""


def get_relation(tables: Tables, name: str) -> DataFrame:
    """Return the table or view with the given name."""
    return VIEWS[name](tables) if name in VIEWS else tables[name]


def run_sql(
    spark: SparkSession,
    tables: Tables,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a single read-only query, binding `:name` markers to `parameters`.

    `spark.sql` executes commands eagerly, even ones that start with WITH, so Spark's parser first checks that the
    statement is a plain query. This only prevents accidents; access control must be enforced by the storage layer.
    """
    query = query.strip().rstrip(";")
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(query)
    try:
        parser.parseQuery(query)
    except ParseException:
        raise NotReadOnlyError(
            "Only queries are allowed, not statements that change data or settings."
        ) from None

    tokens = set(re.findall(r"\w+", query.lower()))
    relations = {
        name: get_relation(tables, name) for name in RELATIONS if name in tokens
    }
    # Bind the relations as CTEs so their names are scoped to this query.
    ctes = ", ".join(f"{name} AS (FROM {{{name}}})" for name in relations)
    bound_query = (
        f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')}\n)"
        if relations
        else query
    )
    result = spark.sql(bound_query, args=dict(parameters or {}), **relations)
    if _CODE_EXECUTION_NODES & _collect_node_types(result):
        raise NotReadOnlyError("Queries may not run scripts or call Java methods.")
    return result


def _collect_node_types(df: DataFrame) -> set[str]:
    """Return the types of all nodes and expressions in the analysed plan, including subqueries."""
    node_types = set()
    plan = df._jdf.queryExecution().analyzed().toJSON()
    json.loads(
        plan,
        object_hook=lambda node: node_types.add(
            str(node.get("class")).rpartition(".")[2]
        ),
    )
    return node_types
