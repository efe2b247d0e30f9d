"""Repair stored rows that bypassed validation by applying the load-time rules to them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.text import is_email, strip_lower
from tallyhouse.functions.times import utc_now
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.dedup import flag_first
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import flag_matching
from tallyhouse.operators.quarantine import (
    ValidationRule,
    cast_to_strings,
    first_failure_reason,
    add_ingested_at,
)
from tallyhouse.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    REASON,
    SOURCE_FILE,
    Entity,
)
from tallyhouse.sources.folders import materialize, spooled
from tallyhouse.sources.store import StoreTransaction

# Source file value recorded on rows that a repair quarantines.
REPAIR_SOURCE = "warehouse_repair"

_NEW_VALUE_COLUMN = "new_value"


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Normalise emails and statuses, then quarantine rows that fail validation, processing parent tables first.

    All tables are updated in a single commit, and the repair is idempotent. Returns each quarantined or updated row
    with its `action` (the failure reason, or `normalised`) and, for normalised rows, the `new_value`.
    """
    with warehouse.change() as change:
        snapshot = change.base
        repairer = _TableRepairer(change, utc_now())

        customers_df = snapshot[CUSTOMERS.name].withColumn(
            _NEW_VALUE_COLUMN, strip_lower("email")
        )
        customers_df = flag_first(
            customers_df,
            [_NEW_VALUE_COLUMN],
            ["signup_date", "customer_id"],
            "is_first",
            among=is_email(_NEW_VALUE_COLUMN),
        )
        rules = [
            ValidationRule("invalid_email_format", is_email(_NEW_VALUE_COLUMN)),
            ValidationRule("duplicate_email", col("is_first")),
        ]
        customers_df = repairer.apply(
            CUSTOMERS, customers_df, rules, normalised="email"
        )

        orders_df = flag_matching(
            snapshot[ORDERS.name], customers_df, CUSTOMERS.key, "has_parent"
        )
        rules = [
            ValidationRule(
                "invalid_status", col(_NEW_VALUE_COLUMN).isin(*ORDER_STATUSES)
            ),
            ValidationRule("missing_customer_fk", col("has_parent")),
            ValidationRule("invalid_total_amount", col("total_amount") >= 0),
        ]
        orders_df = repairer.apply(
            ORDERS,
            orders_df.withColumn(_NEW_VALUE_COLUMN, strip_lower("status")),
            rules,
            normalised="status",
        )

        rules = [
            ValidationRule("non_positive_quantity", col("quantity") > 0),
            ValidationRule("non_positive_unit_price", col("unit_price") > 0),
            ValidationRule("missing_order_fk", col("has_parent")),
        ]
        repairer.apply(
            ORDER_ITEMS,
            flag_matching(
                snapshot[ORDER_ITEMS.name], orders_df, ORDERS.key, "has_parent"
            ),
            rules,
        )
        if change.tables != snapshot.tables:
            change.commit()
    return union_with_label(repairer.actions, "entity").select(
        "entity", "record_id", "line_no", "action", _NEW_VALUE_COLUMN
    )


class _TableRepairer:
    def __init__(self, change: StoreTransaction, repaired_at: datetime):
        self.actions: dict[str, DataFrame] = {}
        self._change, self._moment = change, repaired_at

    def apply(
        self,
        entity: Entity,
        df: DataFrame,
        rules: Sequence[ValidationRule],
        normalised: str | None = None,
    ) -> DataFrame:
        """Rewrite the entity's table if any row needs repair, and return the valid rows."""
        is_invalid = col(REASON).isNotNull()
        with spooled(
            df.withColumn(REASON, first_failure_reason(rules))
        ) as validated_df:
            actions_df = self.actions[entity.name] = materialize(
                _get_repair_actions(entity, validated_df, normalised), "repairs"
            )
            if actions_df.isEmpty():
                return self._change.base[entity.name]
            quarantined_df = cast_to_strings(
                validated_df.where(is_invalid).select(*entity.columns, REASON)
            )
            valid_df = validated_df.where(~is_invalid).withColumns(
                {normalised: col(_NEW_VALUE_COLUMN)} if normalised else {}
            )
            tables = {
                entity.name: valid_df.select(*entity.columns),
                entity.quarantine_table: add_ingested_at(
                    quarantined_df.withColumn(SOURCE_FILE, lit(REPAIR_SOURCE)),
                    self._moment,
                ),
            }
            self._change.clear(entity.name)
            return self._change.append_all(tables)[entity.name]


def _get_repair_actions(
    entity: Entity, validated_df: DataFrame, normalised: str | None
) -> DataFrame:
    new_value = lit(None).cast("string")
    if normalised:
        new_value = when(
            col(REASON).isNull() & (col(_NEW_VALUE_COLUMN) != col(normalised)),
            col(_NEW_VALUE_COLUMN),
        )
    action = coalesce(REASON, when(new_value.isNotNull(), "normalised")).alias("action")
    id_column, *other_key_columns = entity.key
    actions_df = validated_df.select(
        col(id_column).alias("record_id"),
        *other_key_columns,
        action,
        new_value.alias(_NEW_VALUE_COLUMN),
    )
    return actions_df.where("action IS NOT NULL")
