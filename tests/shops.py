"""Builders for small test datasets. All values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronage.sources.schemas import SNAPSHOT_COLUMNS, SOURCE_COLUMNS
from patronage.sources.tables import SHOP_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
TABLE_COLUMNS = {name: SOURCE_COLUMNS[name] for name in SHOP_TABLES} | {
    "score_snapshots": SNAPSHOT_COLUMNS,
    "crm_segments": {"customer_unique_id": "string", "segment": "int"},
    "campaign_members": {
        "customer_unique_id": "string",
        "segment": "int",
        "clv_tier": "string",
        "assign": "string",
        "policy_code": "string",
        "expected_cost": "double",
        "revenue": "double",
    },
    "csv_records": {
        "record_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, padding short rows with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_COLUMNS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_shop(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def item(
    order_id: str, price: float | None, freight: float | None, position: int = 1
) -> tuple:
    return order_id, position, "product", "seller", None, price, freight


def make_worked_example() -> dict[str, list[tuple]]:
    """Return tables for four customers whose features and labels are easy to compute by hand."""
    return {
        "shop_customers": [
            ("c1", "U1"),
            ("c2", "U1"),
            ("c3", "U2"),
            ("c4", "U3"),
            ("c5", "U4"),
        ],
        "shop_orders": [
            ("o1", "c1", "delivered", parse_utc("2018-01-01 10:00")),
            ("o2", "c2", "delivered", parse_utc("2018-08-27 00:00")),
            ("o3", "c3", "canceled", parse_utc("2018-02-28 00:00")),
            ("o4", "c4", "delivered", parse_utc("2018-08-31 01:00")),
            ("o5", "c5", "delivered", parse_utc("2018-03-01 00:00")),
        ],
        "order_items": [
            item("o1", 100, 10),
            item("o1", 50, 5, position=2),
            item("o2", 30, 3),
            item("o3", 200, 20),
            item("o4", 40, None),
            item("o9", 10, 1),
        ],
        "order_payments": [
            ("o1", 1, "voucher", 1, 65),
            ("o1", 2, "credit_card", 3, 100),
            ("o2", 1, "boleto", 1, 33),
            ("o3", 1, "credit_card", 10, 220),
        ],
        "order_reviews": [
            ("r1", "o1", 5),
            ("r2", "o2", 2),
            ("r3", "o2", None),
            ("r4", "o3", 1),
            ("r5", "o5", 5),
        ],
    }


class _EdgeCaseSampler(random.Random):
    """Random sampler biased towards nulls, ties and boundary values."""

    def sometimes(self, value: object, null_probability: float = 0.12) -> object:
        return None if self.random() < null_probability else value

    def one_of(self, *values: object) -> object:
        return self.sometimes(self.choice(values))

    def time(self) -> datetime | None:
        offset = timedelta(
            days=self.choice([-180, 0, 7, 180]), seconds=self.choice([-1, 0, 1])
        )
        boundary_ts = (
            parse_utc(self.choice(["2018-02-28", "2018-05-31", "2018-08-31"])) + offset
        )
        random_ts = parse_utc("2017-01-01") + timedelta(
            seconds=self.randrange(800 * 86_400)
        )
        return self.one_of(boundary_ts, random_ts, random_ts)

    def money(self) -> float | None:
        return self.one_of(
            0, -3.5, 19.9, self.randrange(50_000) / 100, self.randrange(50_000) / 100
        )

    def some(self, rows: Iterable, fraction: float) -> list:
        return [row for row in rows if self.random() < fraction]

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(with_duplicates, k=len(with_duplicates))


def generate_edge_case_shop(seed: int, size: int = 90) -> dict[str, list[tuple]]:
    """Generate shop tables with nulls, duplicates, orphan rows, ties, near-identical keys and timestamps at cutoffs."""
    sampler = _EdgeCaseSampler(seed)
    customers = [
        "",
        "p1 ",
        "P1",
        "é",
        "\U0001f600",
        "\uff21",
        *(f"p{i}" for i in range(size)),
    ][:size]
    tables = _generate_transaction_tables(
        customers, sampler
    ) | _generate_marketing_tables(customers, sampler)
    return tables | {"csv_records": _generate_malformed_csv_records(tables, sampler)}


def _generate_transaction_tables(
    customers: list[str], sampler: _EdgeCaseSampler
) -> dict[str, list[tuple]]:
    account_ids = [f"a{i}" for i in range(2 * len(customers))]
    order_ids = [f"o{i}" for i in range(5 * len(customers))]
    line_keys = [
        (order_id, seq_no)
        for order_id in [*order_ids, "unknown"]
        for seq_no in range(1, 4)
    ]
    payment_types = [
        "credit_card",
        "credit_card",
        "Credit_Card",
        "credit_card ",
        "boleto",
        "cartão",
        "",
    ]

    def make_order(order_id: str) -> tuple:
        return (
            order_id,
            sampler.one_of(
                "busy",
                sampler.choice([*account_ids, "gone"]),
                sampler.choice(account_ids),
            ),
            "new",
            sampler.time(),
        )

    def make_payment(order_id: str, seq_no: int) -> tuple:
        return (
            order_id,
            seq_no,
            sampler.one_of(*payment_types),
            sampler.one_of(0, 1, 2, 4),
            sampler.money(),
        )

    def make_review(order_id: str, seq_no: int) -> tuple:
        return (
            f"r{seq_no}",
            order_id,
            sampler.one_of(1, 2, 3, 4, 5),
            None,
            sampler.sometimes('a, "b"\r\n\\\n'),
            None,
            sampler.time(),
        )

    customer_rows = [
        ("busy", customers[-1]),
        *((account_id, sampler.one_of(*customers)) for account_id in account_ids),
    ]
    items = [
        item(order_id, sampler.money(), sampler.money(), seq_no)
        for order_id, seq_no in sampler.some(line_keys, 0.5)
    ]
    return {
        "shop_customers": sampler.with_repeats(customer_rows),
        "shop_orders": [make_order(order_id) for order_id in order_ids],
        "order_items": sampler.with_repeats(items),
        "order_payments": sampler.with_repeats(
            [make_payment(*key) for key in sampler.some(line_keys, 0.35)]
        ),
        "order_reviews": sampler.with_repeats(
            [make_review(*key) for key in sampler.some(line_keys, 0.25)]
        ),
    }


def _generate_marketing_tables(
    customers: list[str], sampler: _EdgeCaseSampler
) -> dict[str, list[tuple]]:
    def make_score(customer: str, score_date: date) -> tuple:
        return (
            customer,
            score_date,
            sampler.one_of(
                0, 7.5, -2.25, 500, sampler.random() * 600, sampler.random()
            ),
        )

    def make_member(customer: str) -> tuple:
        stratum = sampler.choice([0, 1, 4]), sampler.choice(
            ["Top 5%", "top 5%", "Mid 50%"]
        )
        return (
            customer,
            *stratum,
            sampler.choice("TTTCCCt"),
            "OFFER",
            sampler.choice([0, 0.2, 5]),
            sampler.money(),
        )

    score_dates = [date(2018, 2, 28), date(2018, 5, 31), date(2018, 8, 31)]
    scores = [
        make_score(customer, score_date)
        for score_date in score_dates
        for customer in sampler.some([*customers, "stranger"], 0.9)
    ]
    failed_run = [(customer, date(2018, 4, 1), None) for customer in customers]
    return {
        "score_snapshots": scores + failed_run,
        "crm_segments": [
            (customer, sampler.one_of(-1, 0, 0, 1, 2, 10))
            for customer in [*sampler.some(customers, 0.9), "zed"]
        ],
        "campaign_members": [make_member(customer) for customer in customers],
    }


def csv_record(values: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    fields = [
        f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
        for value in values
    ]
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_malformed_csv_records(
    tables: Mapping[str, list[tuple]], sampler: _EdgeCaseSampler
) -> list[tuple]:
    """Serialise the tables as CSV records with injected errors, interleaving records from different files."""
    bad_values = [
        "NA",
        "N/A",
        "NULL",
        "NaN",
        "null",
        " 1",
        "1 x",
        "2018-02-30 10:00:00",
        "2018-01-01T10:00:00",
    ]
    records = []
    for source in SHOP_TABLES:
        header = ",".join(SOURCE_COLUMNS[source])
        headers = {
            "plain": header,
            "marked": "\ufeff" + header,
            "renamed": header.upper(),
            "bare": header,
        }
        records += [(source, f"{file}.csv", 0, text) for file, text in headers.items()]
        rows = make_arrow_table(
            source, tables[source] + tables[source][::4]
        ).to_pylist()
        for record_no, row in enumerate(rows, start=1):
            values = [
                sampler.choice(bad_values) if sampler.random() < 0.03 else value
                for value in row.values()
            ]
            (values,) = sampler.choices(
                [values, values[:-1], [*values, None], []], weights=[90, 2, 2, 1]
            )
            (file,) = sampler.choices(
                ["plain", "marked", "renamed", "headless"], weights=[20, 20, 1, 1]
            )
            quoting = sampler.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            records.append(
                (source, f"{file}.csv", record_no, csv_record(values, quoting))
            )
    return [(record_id, *record) for record_id, record in enumerate(records)]


def write_landing_csv_files(data_dir: str, output_dir: Path) -> dict[str, str]:
    """Export the landing table in ``data_dir`` as CSV files and return the directory for each source."""
    records = (
        pq.read_table(f"{data_dir}/csv_records.parquet")
        .sort_by("record_no")
        .to_pandas()
    )
    for (source, file_name), file_records in records.groupby(
        ["source_name", "file_name"]
    ):
        (output_dir / source).mkdir(parents=True, exist_ok=True)
        (output_dir / source / file_name).write_bytes(
            "\n".join(file_records.record_text).encode()
        )
    return {source: str(output_dir / source) for source in records.source_name.unique()}
