"""A small dataset of edge cases that are rare in real data: nulls, duplicates, ties, hot keys and boundary values.

All of it, including the deliberately malformed text, is synthetic test data.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import at

NBSP = "\N{NO-BREAK SPACE}"

IDS = [
    None,
    "",
    "x",
    "7.5",
    "007",
    "7.0",
    " 3\t",
    "1e1",
    "-1",
    "9223372036854775807",
    "9223372036854775808",
]
AMOUNTS = [
    None,
    "",
    "NaN",
    "inf",
    "12,50",
    "1d",
    "0",
    "-0.001",
    "0.004",
    "0.5",
    "0.125",
    "0.135",
    "2.7",
    "5.",
    "1e12",
]
TIMES = [
    None,
    "soon",
    "12:00:00",
    "2025-02-30",
    "1677-12-31",
    "2025-03-01T24:00:00Z",
    "1678-01-01",
    "2261/12/31 23:59:59.999999",
    "2025-03-01T01:00:00+02:00",
    "2025/3/1 23:30-05:00",
    f"{NBSP}3/1/2025 ",
    "March 1, 2025",
]
EMAILS = [
    None,
    "",
    "no.at.example",
    "a@b",
    "a b@c.example",
    "a@@c.example",
    f" ÉVA@Shop.Example{NBSP}",
]
NAMES = [None, "", "Nat", 'Ann "A", Jr\n', "Ж" * 3000]
COUNTRIES = [None, "", " ", "za", "NA", "ZAF"]
FLAGS = [None, "0", " FALSE ", "no"]
STATUSES = [None, "", " Shipped ", "on_hold"]
CURRENCIES = [None, "", " usd", "RAND"]
SKUS = [
    "BAG-1",
    "BAG-1",
    "BAG-1",
    "bag-1",
    "MUG-1",
    "MUG-2",
    "MUG-2 ",
    *[f"TOY-{n}" for n in range(9)],
]
CATEGORIES = [None, "", "Home", "HOME", "Café"]
VALID_STATUSES = ["placed", "shipped", "cancelled", "refunded"]

START = at("2025-03-01T22:00")
EDGE_TIMESTAMPS = [
    at("1969-12-31T23:59:59.5"),
    at("2025-02-28T23:59:59"),
    at("2025-02-01T00:00"),
]


class _RowGenerator(Random):
    def mostly(self, valid_value: object, edge_cases: list) -> object:
        return self.choice(edge_cases) if self.random() < 0.2 else valid_value

    def key(self, num_keys: int) -> int:
        """Return a skewed key from 1 to `num_keys`, with about a third of the rows on key 1."""
        return 1 if self.random() < 1 / 3 else self.randint(1, num_keys)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        return self.sample(rows, len(rows))

    def moment(self):
        return START + timedelta(
            days=self.choice([0, 0, 1, 2, 9]),
            seconds=self.choice([0, 0, 60, 60.5, 7200]),
        )

    def customer(self) -> tuple:
        return (
            self.mostly(f"user{self.key(50)}@shop.example", EMAILS),
            self.mostly("Ama Moss", NAMES),
            self.mostly(f"2025-01-0{self.randint(1, 3)}", TIMES),
            self.mostly("ZA", COUNTRIES),
            self.mostly("true", FLAGS),
        )

    def order(self) -> tuple:
        return (
            self.mostly(f"2025-03-0{self.randint(1, 4)}T23:00:00Z", TIMES),
            self.mostly(self.choice(VALID_STATUSES), STATUSES),
            self.mostly(f"{self.randint(1, 3)}.05", AMOUNTS),
            self.mostly("ZAR", CURRENCIES),
        )

    def raw_customer(self) -> tuple:
        return self.mostly(str(self.key(30)), IDS), *self.customer()

    def raw_order(self) -> tuple:
        return (
            self.mostly(str(self.key(40) + 90), IDS),
            self.mostly(str(self.key(35)), IDS),
            *self.order(),
        )

    def raw_item(self) -> tuple:
        return (
            self.mostly(str(self.key(45) + 90), IDS),
            self.mostly(str(self.randint(1, 3)), [*IDS, "2147483648"]),
            self.mostly(self.choice(SKUS), [None, "nan", "None", " nan"]),
            self.mostly("2", AMOUNTS),
            self.mostly("9.99", AMOUNTS),
            self.choice([*CATEGORIES, "<NA>"]),
        )

    def stored_customer(self, customer_id: int) -> tuple:
        email = self.mostly(
            f"user{self.key(40)}@shop.example",
            ["", "a", "é", "😀", "USER2@shop.example "],
        )
        signup_date = date(2025, self.randint(1, 4), 1)
        return (
            customer_id,
            email,
            "Ama Moss",
            signup_date,
            self.mostly("ZA", COUNTRIES),
            self.mostly(True, [False]),
        )

    def stored_order(self, order_id: int) -> tuple:
        return (
            order_id,
            self.key(34),
            self.mostly(self.moment(), EDGE_TIMESTAMPS),
            self.mostly(self.choice(VALID_STATUSES), STATUSES[1:]),
            Decimal(self.mostly("10.00", ["0.00", "-0.01", "0.01", "9999999999.99"])),
            self.mostly("ZAR", CURRENCIES[1:]),
        )

    def stored_item(self, order_id: int, line_no: int) -> tuple:
        price = Decimal(
            self.mostly(
                "5.00", ["0.00", "-5.00", "1.00", "1.01", "25.00", "9999999999.99"]
            )
        )
        return (
            order_id,
            line_no,
            self.choice(SKUS),
            self.mostly(1, [0, -2, 2**31 - 1]),
            price,
            self.choice(CATEGORIES),
        )

    def quarantined(self, record: tuple) -> tuple:
        return (
            *record,
            self.choice(["invalid_status", "by hand", ""]),
            "old.csv",
            self.moment(),
        )

    def nullable_key(self, num_keys: int) -> int | None:
        return None if self.random() < 0.05 else self.key(num_keys)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    generator = _RowGenerator(7)
    return {
        "raw_customers": generator.with_copies(
            [generator.raw_customer() for _ in range(150)]
        ),
        "raw_orders": generator.with_copies(
            [generator.raw_order() for _ in range(150)]
        ),
        "raw_order_items": generator.with_copies(
            [generator.raw_item() for _ in range(300)]
        ),
        "stored_customers": [
            generator.stored_customer(customer_id) for customer_id in range(1, 31)
        ],
        "stored_orders": [
            generator.stored_order(order_id)
            for order_id in range(1, 101)
            if order_id != 91
        ],
        "stored_order_items": [
            generator.stored_item(generator.key(110), line_no)
            for line_no in range(1, 301)
        ],
        "quarantine_customers": generator.with_copies(
            [generator.quarantined(generator.raw_customer()) for _ in range(20)]
        ),
        "quarantine_orders": generator.with_copies(
            [generator.quarantined(generator.raw_order()) for _ in range(80)]
        ),
        "quarantine_order_items": generator.with_copies(
            [generator.quarantined(generator.raw_item()) for _ in range(150)]
        ),
        "customer_feed": generator.with_copies(
            [
                (
                    n,
                    generator.moment(),
                    generator.nullable_key(45),
                    *generator.customer(),
                )
                for n in range(120)
            ]
        ),
        "order_feed": generator.with_copies(
            [
                (
                    n,
                    generator.moment(),
                    generator.nullable_key(130),
                    generator.nullable_key(50),
                    *generator.order(),
                )
                for n in range(300)
            ]
        ),
    }
