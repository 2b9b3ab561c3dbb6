"""The shop's four feeds. Each maps a message topic to a lake table of the same name."""

from dataclasses import dataclass
from typing import NamedTuple

# Placeholders that ingestion stores for missing producer values in string columns. Numbers use 0.
NULL_LIKE_STRINGS = ("null", "")


class Field(NamedTuple):
    """A JSON field name and the Spark SQL type of its target column."""

    name: str
    type: str


@dataclass(frozen=True)
class Feed:
    """A topic's name, its display title in the bad-message log, and its required fields."""

    name: str
    title: str
    schema: str

    @property
    def fields(self) -> list[Field]:
        return [Field(*column.split()) for column in self.schema.split(",")]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The producer-assigned id column. Not a unique key: producers resend and reuse ids."""
        return self.columns[0]


ORDERS = Feed(
    "orders", "Orders", "order_id bigint, customer_id bigint, order_date string"
)
ORDER_ITEMS = Feed(
    "order_items",
    "Items",
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price int",
)
CUSTOMERS = Feed(
    "customers", "Customers", "customer_id bigint, customer_name string, city string"
)
PRODUCTS = Feed(
    "products",
    "Products",
    "product_id bigint, product_name string, category string, price int",
)
FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

# Orders stream continuously; master data arrives as an initial snapshot plus occasional updates.
ORDER_EVENTS = (ORDERS, ORDER_ITEMS)
MASTER_DATA = (CUSTOMERS, PRODUCTS)
