"""Entity definitions for customers, orders and order items, and the table schemas derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)
NUMBER = DecimalType(38, 18)

# Valid order statuses, and the subset that contributes no net revenue.
ORDER_STATUSES = ("placed", "shipped", "cancelled", "refunded")
LOST_STATUSES = ("cancelled", "refunded")

COUNTRY_CODE_LENGTH = 2
CURRENCY_CODE_LENGTH = 3

REASON = "quarantine_reason"
SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
MALFORMED = "malformed"


def struct_of(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A record type, defined by its clean table's name and schema, its primary key and its export file name."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    export_file: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def raw_schema(self) -> StructType:
        return struct_of(**dict.fromkeys(self.columns, StringType()))

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def quarantine_schema(self) -> StructType:
        audit_schema = struct_of(
            quarantine_reason=StringType(),
            source_file=StringType(),
            ingested_at=TimestampType(),
        )
        return StructType(self.raw_schema.fields + audit_schema.fields)

    @property
    def feed_schema(self) -> StructType:
        """The change feed schema: message ID and timestamp, then the record's columns (IDs as longs, others as strings)."""
        column_types = {
            name: LongType() if name.endswith("_id") else StringType()
            for name in self.columns
        }
        return struct_of(message_id=LongType(), sent_at=TimestampType(), **column_types)


CUSTOMERS = Entity(
    name="customers",
    schema=struct_of(
        customer_id=LongType(),
        email=StringType(),
        full_name=StringType(),
        signup_date=DateType(),
        country_code=StringType(),
        is_active=BooleanType(),
    ),
    key=("customer_id",),
    export_file="customers.csv",
)

ORDERS = Entity(
    name="orders",
    schema=struct_of(
        order_id=LongType(),
        customer_id=LongType(),
        order_ts=TimestampType(),
        status=StringType(),
        total_amount=MONEY,
        currency=StringType(),
    ),
    key=("order_id",),
    export_file="orders.jsonl",
)

ORDER_ITEMS = Entity(
    name="order_items",
    schema=struct_of(
        order_id=LongType(),
        line_no=IntegerType(),
        sku=StringType(),
        quantity=IntegerType(),
        unit_price=MONEY,
        category=StringType(),
    ),
    key=("order_id", "line_no"),
    export_file="order_items.csv",
)

# Listed in dependency order: parent tables before child tables.
ENTITIES = (CUSTOMERS, ORDERS, ORDER_ITEMS)

WAREHOUSE_SCHEMAS = {
    **{entity.name: entity.schema for entity in ENTITIES},
    **{entity.quarantine_table: entity.quarantine_schema for entity in ENTITIES},
}

LANDING_FILES_SCHEMA = struct_of(
    file_path=StringType(),
    delivery_date=DateType(),
    entity=StringType(),
    content=StringType(),
)
