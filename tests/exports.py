"""Builders for small ERP test exports. All names, numbers and corrupt records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import RECORD_ENTITIES, SOURCE_TABLES, TYPED_TABLES

TODAY = date(2024, 6, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(9,4)": pa.decimal128(9, 4),
}
_DEFAULT_VALUES = {
    "string": "x",
    "int": 10000,
    "boolean": False,
    "date": TODAY,
    "timestamp_ntz": datetime(2024, 6, 30, 2),
}
_DEFAULT_FOREIGN_KEYS = {
    "customer_id": "C1",
    "product_id": "P1",
    "warehouse_id": "W1",
    "salesperson_id": "S1",
    "product_category_id": "G1",
    "parent_id": None,
    "transfer_pair_id": None,
}


class ExportBuilder:
    """Collect test rows by table. Unspecified columns get default values, and primary keys are generated."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)

    @classmethod
    def with_masters(cls) -> ExportBuilder:
        """Create an export with the customer, product, warehouse, salesperson and category referenced by default."""
        export = cls()
        for entity, key in [
            ("warehouse", "W1"),
            ("salesperson", "S1"),
            ("product_category", "G1"),
        ]:
            export.master(entity, key)
        export.customer("C1")
        export.product("P1")
        return export

    def add(self, table: str, **overrides: object) -> dict:
        """Add a row and return it."""
        schema = SOURCE_TABLES[table]
        row_number = len(self.rows[table]) + 1
        row = {
            name: _DEFAULT_FOREIGN_KEYS.get(
                name, row_number if dtype == "bigint" else _DEFAULT_VALUES.get(dtype, 0)
            )
            for name, dtype in schema.columns.items()
        }
        if schema.columns[schema.key] == "string":
            row[schema.key] = f"{table}-{row_number:04d}"
        assert overrides.keys() <= row.keys()
        self.rows[table].append(row | overrides)
        return self.rows[table][-1]

    def master(self, entity: str, key: str, **overrides: object) -> None:
        defaults = {
            "master_id": key,
            "entity": entity,
            "master_code": key,
            "master_name": key,
        }
        self.add("master_record", **defaults | overrides)

    def customer(self, key: str, **overrides: object) -> None:
        self.add(
            "erp_customer",
            **{"customer_id": key, "customer_no": key, "customer_name": key}
            | overrides,
        )

    def product(self, key: str, cost: object = 1, **overrides: object) -> None:
        defaults = {
            "product_id": key,
            "product_no": key,
            "product_name": key,
            "standard_unit_cost": cost,
        }
        self.add("erp_product", **defaults | overrides)

    def sale(
        self,
        net=10,
        day=TODAY,
        quantity=1,
        discount=0,
        cost=None,
        customer_id="C1",
        **overrides: object,
    ) -> str:
        """Add a single-line invoice, plus a value entry if ``cost`` is given, and return the invoice number."""
        doc_no = f"INV-{len(self.rows['sales_invoice_header']) + 1}"
        header = self.add(
            "sales_invoice_header",
            invoice_no=doc_no,
            posting_date=day,
            customer_id=customer_id,
            total_net_amount=net,
        )
        self.add(
            "sales_invoice_line",
            sales_invoice_id=header["sales_invoice_id"],
            quantity=quantity,
            net_line_amount=net,
            discount_amount=discount,
            gross_line_amount=Decimal(str(net)) + Decimal(str(discount)),
            **overrides,
        )
        if cost is not None:
            self.add(
                "value_entry",
                document_type="sales_invoice",
                document_no=doc_no,
                cost_amount_actual=cost,
            )
        return doc_no

    def credit(
        self, invoice_no: str | None, net=10, day=TODAY, quantity=1, **overrides: object
    ) -> dict:
        """Add a single-line credit memo."""
        doc_no = f"CRN-{len(self.rows['sales_credit_memo_line']) + 1}"
        return self.add(
            "sales_credit_memo_line",
            sales_credit_memo_id=doc_no,
            credit_memo_no=doc_no,
            posting_date=day,
            original_invoice_no=invoice_no,
            return_quantity=quantity,
            net_credit_amount=net,
            total_net_amount=net,
            **overrides,
        )

    def order(self, day=TODAY, **overrides: object) -> dict:
        """Add a single-line order and return the order line."""
        doc_no = f"ORD-{len(self.rows['sales_order_header']) + 1}"
        header = self.add("sales_order_header", order_no=doc_no, order_date=day)
        return self.add(
            "sales_order_line", sales_order_id=header["sales_order_id"], **overrides
        )

    def record(self, entity: str, text: str | None, export_day: int = 1) -> dict:
        """Add a CSV record from the nightly export on the given day of July 2024."""
        return self.add(
            "export_record",
            entity=entity,
            record_text=text,
            exported_at=datetime(2024, 7, export_day, 2),
        )

    def write(self, output_dir: Path) -> str:
        """Write all tables, including empty ones, and return the output directory."""
        for table in SOURCE_TABLES:
            write_table(table, self.rows[table], output_dir / f"{table}.parquet")
        return str(output_dir)


def write_table(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = {
        column: pa.array(
            [
                (
                    Decimal(str(row[column]))
                    if dtype.startswith("decimal")
                    else row[column]
                )
                for row in rows
            ],
            _ARROW_TYPES[dtype],
        )
        for column, dtype in SOURCE_TABLES[table].columns.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def make_valid_export() -> ExportBuilder:
    """Build a minimal export that passes every check: a sale, a return, a transfer and the resulting inventory."""
    export = ExportBuilder.with_masters()
    export.master("warehouse", "W2")
    export.record("supplier", "x,L-1,Made-up Supplies,DK,5,True")
    export.order()
    invoice_no = export.sale(net=50, quantity=5)
    credit_memo_no = export.credit(invoice_no)["credit_memo_no"]
    movements = [
        ("positive_adjustment", "opening_balance", "OPEN", "W1", 20, None),
        ("sale", "sales_invoice", invoice_no, "W1", -5, None),
        ("sales_return", "sales_credit_memo", credit_memo_no, "W1", 1, None),
        ("transfer_out", "warehouse_transfer", "MOVE", "W1", -2, "PAIR"),
        ("transfer_in", "warehouse_transfer", "MOVE", "W2", 2, "PAIR"),
    ]
    for entry_type, document_type, doc_no, warehouse_id, quantity, pair_id in movements:
        common_fields = {
            "entry_type": entry_type,
            "document_type": document_type,
            "document_no": doc_no,
        }
        ledger_fields = {
            "warehouse_id": warehouse_id,
            "quantity": quantity,
            "transfer_pair_id": pair_id,
        }
        amount_fields = {"cost_amount_actual": -quantity, "sales_amount_actual": 50}
        entry_id = export.add(
            "inventory_ledger_entry", **ledger_fields, **common_fields
        )["inventory_ledger_entry_id"]
        export.add(
            "value_entry",
            inventory_ledger_entry_id=entry_id,
            **amount_fields,
            **common_fields,
        )
    export.add("inventory_balance", on_hand_quantity=14)
    export.add("inventory_balance", on_hand_quantity=2, warehouse_id="W2")
    return export


def make_edge_case_export(seed: int) -> ExportBuilder:
    """Generate random rows that satisfy only the ERP's guarantees: non-null required columns and valid primary keys.

    Values are sampled from small pools, producing ties, duplicate names, reused codes and document numbers, orphaned
    foreign keys, zero and negative totals, category cycles, leap days and duplicate rows.
    """
    return _EdgeCaseRowGenerator(seed).export()


class _EdgeCaseRowGenerator:
    SIZES = {
        "erp_customer": 14,
        "erp_product": 14,
        "sales_order_header": 40,
        "sales_order_line": 150,
        "sales_invoice_header": 70,
        "sales_invoice_line": 400,
        "sales_credit_memo_line": 70,
        "inventory_ledger_entry": 150,
        "value_entry": 250,
        "inventory_balance": 30,
    }
    NULLABLE = {
        "master_record": {"region_code", "parent_id", "active_flag"},
        "erp_customer": {"customer_group", "postal_region", "salesperson_id"},
        "erp_product": {
            "product_category_id",
            "preferred_supplier_id",
            "replenishment_lead_time_days",
        },
        "sales_order_header": {
            "customer_id",
            "requested_delivery_date",
            "salesperson_id",
        },
        "sales_order_line": {"product_id", "warehouse_id"},
        "sales_invoice_header": {"customer_id", "salesperson_id", "source_order_no"},
        "sales_invoice_line": {"source_order_no", "product_id", "warehouse_id"},
        "sales_credit_memo_line": {
            "customer_id",
            "reason_code",
            "original_invoice_no",
            "product_id",
            "warehouse_id",
            "disposition",
        },
        "inventory_ledger_entry": {"transfer_pair_id"},
    }
    TEXTS = [
        "Acme",
        "acme",
        "Acme ",
        " ",
        "",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "Ørsted",
        "～",
        "\U0001f600",
        "#1",
        "null",
        "O'Hara",
        "tab\t",
    ]
    NUMBERS = [
        "0",
        "1",
        "1",
        "2",
        "3",
        "3",
        "6",
        "10",
        "10",
        "30",
        "0.1",
        "0.3",
        "0.005",
        "2.5",
        "12.3456",
        "-1",
        "-10",
        "99.995",
    ]
    WRONG_FIELDS = [
        "",
        " 1",
        "+1",
        "1.",
        "1.23456",
        "1e3",
        "2147483648",
        "100000",
        "-0",
        "007",
        "2023-02-29",
        "2024-1-01",
        "true",
        "١",
    ]
    CHOICES = {
        "customer_group": ["Strategic", "Trade", "Trade", "trade", ""],
        "disposition": ["restock", "Restock", "scrap"],
        "entry_type": [
            "sale",
            "sales_return",
            "purchase_receipt",
            "transfer_in",
            "transfer_out",
            "positive_adjustment",
            "negative_adjustment",
            "SALE",
        ],
        "document_type": [
            "sales_invoice",
            "sales_invoice",
            "sales_credit_memo",
            "invoice",
        ],
    }
    # Cardinality of each ID column. Foreign keys are sampled from a range one larger, so some are orphaned.
    IDS = {
        "customer_id": 14,
        "product_id": 14,
        "warehouse_id": 3,
        "salesperson_id": 6,
        "product_category_id": 9,
        "parent_id": 9,
        "sales_order_id": 40,
        "sales_invoice_id": 70,
        "sales_credit_memo_id": 40,
        "inventory_ledger_entry_id": 150,
        "transfer_pair_id": 70,
        "sales_order_line_id": 150,
    }

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.last_day = self.random.choice(
            [date(2025, 2, 28), date(2025, 3, 15), date(2024, 2, 29), date(2025, 7, 31)]
        )

    def export(self) -> ExportBuilder:
        export = ExportBuilder()
        names_by_entity = {
            "warehouse": ["Harbour Depot", "Uplands Depot", "harbour depot"],
            "product_category": ["Accessories", "Bolts", "Bolts", "Ø", "a > b"],
            "salesperson": self.TEXTS[:3],
        }
        for entity, names in names_by_entity.items():
            for index in range(self.IDS[f"{entity}_id"]):
                keys = {
                    "master_id": self.key(f"{entity}_id", index),
                    "entity": entity,
                    "master_code": str(index % 7),
                }
                row = (
                    self.row("master_record")
                    | keys
                    | {"master_name": self.random.choice(names)}
                )
                export.add("master_record", **row)
        for table, row_count in self.SIZES.items():
            key = TYPED_TABLES[table].key
            export.rows[table] = [
                self.row(table) | {key: self.key(key, index)}
                for index in range(row_count)
            ]
        for _ in range(500):
            entity = self.random.choice(list(RECORD_ENTITIES))
            entity_label = self.sometimes(0.03, entity.upper(), entity)
            export.record(
                entity_label, self.record_text(entity), self.random.randint(1, 3)
            )
        for table, rows in export.rows.items():
            if SOURCE_TABLES[table].resent:
                rows += self.random.choices(rows, k=20) + rows[:1] * 30
            self.random.shuffle(rows)
        return export

    def row(self, table: str) -> dict:
        nullable_columns = self.NULLABLE.get(table, ())
        return {
            column: self.sometimes(
                0.07 * (column in nullable_columns), None, self.value(column, dtype)
            )
            for column, dtype in TYPED_TABLES[table].columns.items()
        }

    def record_text(self, entity: str) -> str | None:
        fields = [
            self.value(column, dtype)
            for column, dtype in RECORD_ENTITIES[entity].columns.items()
        ]
        if self.random.random() < 0.25:
            fields[self.random.randrange(len(fields))] = self.random.choice(
                self.WRONG_FIELDS
            )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.sometimes(0.2, csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
        ).writerow(fields)
        record = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            None,
            "",
            record + ",",
            record + '"',
            '"' + record,
            record + "\n",
            record.rpartition(",")[0],
        ]
        return self.sometimes(0.1, self.random.choice(malformed), record)

    def value(self, column: str, dtype: str) -> object:
        choice = self.random.choice
        if dtype.startswith("decimal"):
            return choice(self.NUMBERS)
        if dtype in ("date", "timestamp_ntz"):
            age_days = choice(
                [
                    0,
                    1,
                    89,
                    90,
                    364,
                    365,
                    366,
                    730,
                    731,
                    *self.random.choices(range(900), k=9),
                ]
            )
            day = self.last_day - timedelta(
                days=choice([0, 0, 30]) if column == "snapshot_date" else age_days
            )
            midnight = datetime(day.year, day.month, day.day)
            return (
                day
                if dtype == "date"
                else midnight - timedelta(microseconds=choice([0, 1]))
            )
        if dtype != "string":
            values = {
                "boolean": choice([True, False]),
                "int": choice([10000, 20000, 30000]),
                "bigint": choice(range(200)),
            }
            return values[dtype]
        if column == "source_entity_id":
            id_column = choice(
                [
                    "sales_invoice_line_id",
                    "transfer_line_id",
                    "sales_credit_memo_line_id",
                ]
            )
            return self.key(id_column, choice(range(60)))
        if column.endswith("_id"):
            id_column = (
                column.removeprefix("from_")
                .removeprefix("to_")
                .removeprefix("preferred_")
            )
            return self.key(
                id_column, self.random.randint(0, self.IDS.get(id_column, 25))
            )
        if column.endswith("_no"):
            return f"N{choice(range(60))}"
        return choice(self.CHOICES.get(column, self.TEXTS))

    def key(self, column: str, index: int) -> str:
        """Build an ID such that code point order differs from numeric, case-insensitive and UTF-16 order."""
        prefix = column.replace("parent_id", "product_category_id").removesuffix("id")
        return prefix + ["", "a", "B", "～", "\U0001f600"][index % 5] + str(index)

    def sometimes(
        self, probability: float, rare_value: object, default: object
    ) -> object:
        return rare_value if self.random.random() < probability else default
