"""Synthetic edge-case input tables for the tests, including deliberately malformed CSV text."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelback.sources.schemas import EXPORT_FIELDS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_BOUNDARY_DATES = [
    "2025-06-30",
    "2025-07-01",
    "2025-08-31",
    "2025-09-01",
    "2025-09-20",
    "2025-09-21",
    "2025-09-23",
    "2025-09-24",
    "2025-09-30",
    "2025-10-01",
    "2025-10-08",
    "2025-10-10",
    "2025-10-11",
]
UNPARSEABLE_DATES = [
    "",
    "n/a",
    "2025-02-30",
    "17.08.2025",
    "2025-7-1",
    " 2025-08-01",
    "2025-08-01\n",
    "2025-08-01T10:00:00",
    "2025-08-01 24:00:00",
    "2025-08-01 10:00:60",
    "2025-08-01 10:00",
    "2025-08-01 10:00:00.1234567",
    "0000-01-01",
]
_EDGE_CASE_STRINGS = [
    "Oslo",
    "oslo",
    "Oslo ",
    "",
    "Йорк",
    "Йорк",
    "Ａ",
    "\U0001f4e6",
    'a "b", c',
    "it's\\",
    "__missing__",
]
_MALFORMED_CSV_LINES = [
    '7,1,"cut off, here',
    '7,1,ab"c',
    '7,"a"b,2',
    "7",
    "7,1",
    "7," * 20,
    '7," 1",x,1e999,NaN',
    '"",""',
    " ",
]


def arrow_schema(table_name: str) -> pa.Schema:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir`. Missing tables are empty and missing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _TestDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def key(self, max_key: int):
        """Return a nullable, skewed key; about a third of the draws are the hot key 1."""
        return self.maybe(1 if self.random() < 1 / 3 else self.randint(-2, max_key))

    def flag(self, probability: float = 0.3):
        return self.maybe(self.random() < probability)

    def text(self):
        return self.maybe(self.choice(_EDGE_CASE_STRINGS))

    def number(self):
        return self.maybe(
            self.choice(
                [0.0, -1.0, -0.5, -250.0, 1e6, 100.0, 100.0, self.randint(1, 9999) / 4]
            )
        )

    def time_text(self):
        if self.random() < 0.08:
            return self.choice(UNPARSEABLE_DATES)
        day = self.choice(
            [
                self.choice(_BOUNDARY_DATES),
                str(date(2025, 6, 28) + timedelta(days=self.randint(0, 106))),
            ]
        )
        return self.maybe(
            day + self.choice(["", "", " 00:00:00", " 12:30:00.5", " 23:59:59.999999"])
        )

    def order_line(self) -> dict:
        return {
            "deliveryorder_id": self.key(200),
            "order_create_date": self.time_text(),
            "order_accept_date": self.time_text(),
            "item_id": self.key(45),
            "buyer_terminal": self.text(),
            "seller_terminal": self.text(),
            "delivery_service": self.text(),
            "buyer_id": self.key(60),
            "seller_id": self.key(12),
            "order_price": self.number(),
            "city": self.text(),
            "platform_id": self.maybe(self.choice([1.0, 2.0, 2.5, 10.0, 3e7])),
            "is_pod": self.flag(),
            "cancel_date": self.time_text(),
            "is_return": self.flag(),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 12
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def scores(
        self,
        orders: list[dict],
        start_date: str,
        end_date: str,
        extra_scores: list[float],
    ) -> list[dict]:
        rows = []
        for order in orders:
            day = order["order_create_date"]
            if (
                None in (order["deliveryorder_id"], order["item_id"], day)
                or not start_date <= day[:10] <= end_date
            ):
                continue
            for model in self.choices(["model_a", "model_b"], k=3):
                score = self.choice(
                    [
                        0.0,
                        1.0,
                        0.5,
                        round(self.random(), 1),
                        self.random(),
                        *extra_scores,
                    ]
                )
                label = self.random() < 0.2 + 0.5 * score
                rows.append(
                    order
                    | {"order_create_date": date.fromisoformat(day[:10])}
                    | {"model_name": model, "prob_return": score, "is_return": label}
                )
        return self.with_repeats(rows)


def _csv_lines(table_name: str, rows: list[dict]) -> list[str]:
    columns = arrow_schema(table_name).names[:-1]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\x1e")
    writer.writerow(["", *columns])
    writer.writerows(
        [i, *(row[column] for column in columns)] for i, row in enumerate(rows[:120])
    )
    return buffer.getvalue().split("\x1e") + _MALFORMED_CSV_LINES


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all eight input tables, most with a few hundred rows."""
    generator = _TestDataGenerator(seed)
    orders = [generator.order_line() for _ in range(700)]
    orders += [
        row | {"is_pod": generator.flag(), "is_return": generator.flag()}
        for row in generator.choices(orders, k=60)
    ]
    methods = ["SBP", "СБП", "сбп", "card", "", None]
    payments = [
        {
            "deliveryorder_id": generator.key(220),
            "created_txtime": generator.time_text(),
            "payment_method": generator.choice(methods),
            "amount": generator.number(),
        }
        for _ in range(400)
    ]
    listings = [
        {
            "item_id": item_id,
            "category_name": generator.text(),
            "microcat_name": generator.text(),
            "starttime": generator.time_text(),
            "close_date": generator.time_text(),
        }
        for item_id in range(40)
    ]
    users = [
        {
            "user_id": user_id,
            "gender": generator.text(),
            "iscompany": generator.flag(),
            "isblocked": generator.flag(),
            "registrationtime": generator.choice(
                [generator.time_text(), "2021-03-28 02:30:00", "2025-10-12 01:00:00"]
            ),
            "firstlistingdate": generator.time_text(),
        }
        for user_id in range(50)
    ]
    updates = [
        generator.order_line()
        | {key: generator.choice(orders)[key] for key in ("buyer_id", "seller_id")}
        | {
            "update_id": update_id,
            "exported_at": datetime(2025, 10, generator.randint(1, 4), 3),
        }
        for update_id in range(150)
    ]
    tables = {
        "order_lines": generator.with_repeats(orders),
        "payments": generator.with_repeats(payments),
        "listings": listings,
        "user_accounts": users,
    }
    lines = [
        (name, f"{name}_{i % 2}.csv", line)
        for name in EXPORT_FIELDS
        for i, line in enumerate(_csv_lines(name, tables[name]))
    ]
    lines.append(("payments", "only_a_header.csv", ",deliveryorder_id"))
    return {
        **{
            name: [row | {"row_index": i % 97} for i, row in enumerate(rows)]
            for name, rows in tables.items()
        },
        "export_lines": [
            {
                "line_id": i,
                "export_name": name,
                "file_name": file_name,
                "raw_line": line,
            }
            for i, (name, file_name, line) in enumerate(lines)
        ],
        "order_updates": generator.with_repeats(updates),
        "holdout_scores": generator.scores(orders, "2025-09-21", "2025-09-30", []),
        "test_scores": generator.scores(
            orders, "2025-10-01", "2025-10-10", [float("nan")]
        ),
    }


def append_input_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table_name)), data_dir / file_name
    )
    (data_dir / file_name).rename(table_dir / file_name)
