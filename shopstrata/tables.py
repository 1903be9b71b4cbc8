"""Shop table definitions: columns, types and constraints.

Parquet does not enforce constraints. They are declared once here, and the validation and loading code in
:mod:`shopstrata.operators` derives its rules from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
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

ID = COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)

MAX_AMOUNT = Decimal("99999999.99")
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: DataType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    default: int | str | None = None
    parent: Table | None = None


class Table:
    """A table definition with a name and ordered fields. The first field is the primary key."""

    def __init__(self, name: str, *fields: Field) -> None:
        self.name = name
        self.fields = fields

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> Table:
        """Create an unconstrained table definition from ``schema``, e.g. for a report."""
        return cls(
            name,
            *(Field(column.name, column.dataType, required=False) for column in schema),
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def defaulted_fields(self) -> list[Field]:
        return [field for field in self.fields if field.default is not None]

    @cached_property
    def batch(self) -> Table:
        """The input schema for raw, unvalidated rows submitted to this table.

        ``row_no`` is the row's position in the batch, dates are unparsed strings, and ``omitted`` lists
        the columns that the producer left to their defaults.
        """
        raw_fields = [
            Field(f.name, TEXT if f.type == DATE else f.type, required=False)
            for f in self.fields
        ]
        if self.defaulted_fields:
            raw_fields.append(Field("omitted", ArrayType(TEXT), required=False))
        return Table(f"new_{self.name}", Field("row_no", ID), *raw_fields)

    @cached_property
    def quarantine(self) -> Table:
        """The table of rejected batch rows, with their raw values and the rule they violated."""
        return Table(
            f"{self.name}_quarantine", *self.batch.fields, Field("reason", TEXT)
        )

    @cached_property
    def receipts(self) -> Table:
        """The table mapping each accepted batch row to its stored primary key."""
        return Table(f"{self.name}_receipts", Field("row_no", ID), Field(self.key, ID))


CATEGORIES = Table(
    "categories",
    Field("category_id", ID, unique=True),
    Field("category_name", TEXT, unique=True, max_length=50),
    Field("description", TEXT, required=False, max_length=255),
)

CUSTOMERS = Table(
    "customers",
    Field("customer_id", ID, unique=True),
    Field("last_name", TEXT, max_length=50),
    Field("first_name", TEXT, max_length=50),
    Field("email", TEXT, unique=True, max_length=100),
    Field("phone", TEXT, required=False, max_length=20),
    Field("city", TEXT, max_length=50),
    Field("postal_code", TEXT, required=False, max_length=10),
    Field("signup_date", DATE),
)

PRODUCTS = Table(
    "products",
    Field("product_id", ID, unique=True),
    Field("product_name", TEXT, max_length=100),
    Field("category_id", ID, parent=CATEGORIES),
    Field("price", MONEY, minimum=0),
    Field("stock", INTEGER, minimum=0, default=0),
    Field("brand", TEXT, required=False, max_length=50),
)

ORDERS = Table(
    "orders",
    Field("order_id", ID, unique=True),
    Field("customer_id", ID, parent=CUSTOMERS),
    Field("order_date", DATE),
    Field("total_amount", MONEY, minimum=0, default=0),
    Field("status", TEXT, allowed=ORDER_STATUSES, default="pending"),
)

ORDER_LINES = Table(
    "order_lines",
    Field("line_id", ID, unique=True),
    Field("order_id", ID, parent=ORDERS),
    Field("product_id", ID, parent=PRODUCTS),
    Field("quantity", INTEGER, minimum=1),
    Field("unit_price", MONEY, minimum=0),
)

# Both lists are in dependency order: parent tables precede their children.
SHOP_TABLES = (CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
BATCH_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)

RFM_SNAPSHOTS = Table(
    "rfm_snapshots",
    Field("customer_id", ID, parent=CUSTOMERS),
    Field("recency", INTEGER),
    Field("frequency", COUNT),
    Field("monetary", MONEY),
    Field("r_score", INTEGER),
    Field("f_score", INTEGER),
    Field("m_score", INTEGER),
    Field("rfm_score", INTEGER),
    Field("segment", TEXT, max_length=30),
    Field("snapshot_date", DATE),
)
SNAPSHOT_KEY = ["customer_id", "snapshot_date"]

CUSTOMER_MEASURES = Table(
    "customer_measures",
    Field("customer_id", ID),
    Field("last_order_date", DATE),
    Field("frequency", COUNT),
    Field("monetary", MONEY),
)

# These three feeds have at-least-once delivery: rows with the same id are duplicates.
ORDER_CHANGES = Table(
    "order_changes",
    Field("change_id", ID),
    Field("op", TEXT),
    *(Field(field.name, field.type) for field in ORDERS.fields),
    Field("changed_at", TIMESTAMP),
    Field("received_at", TIMESTAMP),
)

LOOKUP_RESPONSES = Table(
    "lookup_responses",
    Field("response_id", ID),
    Field("search_term", TEXT),
    Field("fetched_at", TIMESTAMP),
    Field("http_status", INTEGER, required=False),
    Field("body", TEXT, required=False),
)

EXTERNAL_CATALOG = Table(
    "external_catalog",
    Field("entry_id", ID),
    Field("text", TEXT, required=False),
    Field("popularity", COUNT, required=False),
    Field("nutri_grade", TEXT, required=False),
    Field("eco_grade", TEXT, required=False),
)
