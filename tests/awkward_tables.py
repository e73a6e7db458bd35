"""Generate small edge-case input tables with ties, nulls, duplicates and boundary values.

All data is synthetic, including the card tokens and the corrupt lines. Values are drawn from small sets,
so collisions are far more frequent than in real data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

HUB = "DataLakeV1/ArrivalHub"
_BASE_TIMES = [
    "2024-01-01",
    "2024-02-01",
    "2024-03-01",
    "2024-03-10 05:30",
    "2024-04-01",
]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    60,
    61,
    120,
    -120,
    -300,
    86400,
    -86400,
    72 * 3600,
    -72 * 3600,
    -168 * 3600,
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "2024-02-03T08:15:00Z",
    "2024-02-03T08:15:00Z\n",
    "2024-02-03T08:15:00,123Z",
    "2024-02-03T08:15:00\r123Z",
    "2024-02-03T08:15:00🕗123Z",
    "2024-02-03T08:15:00.123Z\n",
    "2024-02-03T08:15:00.123Z\r",
    "2023-02-29T08:15:00.123Z",
    "2024-02-03T24:00:00.000Z",
    "2024-02-03T23:59:60.000Z",
    "0000-01-01T00:00:00.000Z",
    "1582-10-10T00:00:00.000Z",
    "1969-12-31T23:59:59.999Z",
    "2042-01-01T00:00:00.000Z",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    ".",
    "1e3",
    "1,5",
    "1,5\n",
    "1,500",
    "５",
    "5.",
    ".5",
    "+1",
    "7\n",
    "-0.005",
    "0",
    "1" * 17,
]


def write(output_dir: Path, seed: int) -> str:
    """Write all input tables to ``output_dir`` as Parquet files and return its path."""
    for name, table in _DataGenerator(seed).tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _DataGenerator(random.Random):
    def tables(self) -> dict[str, pa.Table]:
        listed_keys = sorted(
            {self.key() for _ in range(400)}
            | {"top.json", "a/b", "a/b/", "/a//b/c", f"{HUB}/"}
        )
        hot_keys = [*self.sample(listed_keys, 25), "unlisted-1", "unlisted-2"]
        tables = {
            "raw_expenses": [
                self.origin(line_index) | self.expense() for line_index in range(900)
            ],
            "raw_card_transactions": [
                self.origin(line_index) | self.card() for line_index in range(500)
            ],
            "pending_files": [
                self.file(f"{HUB}/PendingValidations/ExpenseApp/{name}")
                for name in self.names()
            ],
            "delivered_files": [self.file(key) for key in self.delivered_keys()],
            "lake_objects": [self.listed_object(key) for key in listed_keys],
            "object_notifications": self.with_repeats(
                [self.message(message_id) for message_id in range(400)]
            ),
            "tag_requests": self.with_repeats(
                [self.request(n) | self.tag_write(hot_keys[-8:]) for n in range(300)]
            ),
            "move_requests": self.with_repeats(
                [
                    self.request(n)
                    | {
                        "key_from": self.choice(hot_keys),
                        "key_to": self.choice(hot_keys),
                    }
                    for n in range(40)
                ]
            ),
            "allowed_sources": [
                {"source_id": name}
                for name in ("ExpenseApp", "CardFeed", "CardFeed", "Silent")
            ],
            "refused_files": [
                self.file(f"{HUB}/Rejected/ExpenseApp/{name}") for name in self.names()
            ],
        }
        return {name: pa.Table.from_pylist(rows) for name, rows in tables.items()}

    def usually(self, default, *edge_cases, share: float = 0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)

    def moment(self) -> datetime:
        base_time = datetime.fromisoformat(self.choice(_BASE_TIMES)).replace(tzinfo=UTC)
        return base_time + timedelta(
            seconds=self.choice(_OFFSET_SECONDS),
            microseconds=self.usually(0, -1, 1, 1000, share=0.3),
        )

    def time_text(self) -> str | None:
        return self.usually(
            self.moment().isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            *_EDGE_CASE_TIMES,
        )

    def amount(self) -> str | None:
        return self.usually(
            self.choice(["9.99", "9.99", "9.990", "-4.25", "130.05"]),
            *_EDGE_CASE_AMOUNTS,
            share=0.1,
        )

    def text(self, *candidates: str) -> str | None:
        value = self.choice(candidates)
        return self.usually(value, None, "", "", " ", f" {value}", value.swapcase())

    def numbered(self, prefix: str, cardinality: int) -> str | None:
        return self.text(
            f"{prefix}{self.usually(self.randrange(cardinality), 0, share=0.3)}"
        )

    def origin(self, line_index: int) -> dict:
        key = f"{HUB}/PendingValidations/ExpenseApp/{self.choice(['a', 'é', '😀', '～', str(line_index // 12)])}.json"
        return {
            "file_key": key,
            "line_no": line_index + 1,
            "delivered_at": self.moment(),
        }

    def expense(self) -> dict:
        return {
            "_id": self.usually(
                {"oid": self.text(f"oid-{self.randrange(4000)}")}, None
            ),
            "cardprivatepan": self.text("PAN-1", "PAN-1", "PAN-2"),
            "cardtransactionid": self.usually(self.numbered("TX", 80), "", share=0.4),
            "category": self.text("meals", "taxi"),
            "createdat": self.time_text(),
            "currency": self.text("EUR", "EUR", "USD"),
            "eventtype": self.text("CREATED", "UPDATED", "UPDATED", "DELETED"),
            "expenseid": self.numbered("EX", 300),
            "lastupdatedat": self.time_text(),
            "seller": self.text("Corner Café", "😀 Cabs", "～ Cabs"),
            "state": self.text("DRAFT", "DRAFT", "PAID"),
            "taxrecoverable": self.usually(
                self.choice([0.0, 0.5, 0.33335, 1.0]), None, -0.0, 1.01, float("nan")
            ),
            "time": self.time_text(),
            "total": self.amount(),
            "totalwithouttax": self.amount(),
        }

    def card(self) -> dict:
        return {
            "transactionid": self.numbered("TX", 300),
            "cardprivatepan": self.text("PAN-1", "PAN-1", "PAN-2"),
            "merchant": self.text("CORNER CAFÉ"),
            "status": self.text("SETTLED", "SETTLED", "SETTLED", "REVERSED"),
            "currency": self.text("EUR", "EUR", "USD"),
            "amount": self.amount(),
            "time": self.time_text(),
            "lastupdatedat": self.time_text(),
        }

    def key(self, zone: str | None = None) -> str:
        zone = zone or self.choice(
            ["Delivered", "PendingSelection", "PendingValidations", "Rejected"]
        )
        source = self.usually(
            "ExpenseApp/",
            "CardFeed/",
            "Card/",
            "d,E/",
            "/",
            "",
            "x/ExpenseApp/",
            share=0.4,
        )
        name = self.usually(
            "a.json", "", "a.JSON", ".json", "PlaceHolder.json", "é +%.json", share=0.3
        )
        timestamp_prefix = self.usually(
            f"{self.moment():%Y%m%d_%H%M%S_}", "", "20240230_000000_", share=0.2
        )
        return f"{self.usually(HUB, 'Other/ArrivalHub')}/{zone}/{source}{'' if zone == 'Delivered' else timestamp_prefix}{name}"

    def tag(self) -> dict | None:
        key = self.choice(
            ["App", "CC", "cc", "Env", "Org", "ProcessStatus", "ProcessStatus", None]
        )
        value = self.choice(
            ["a", "b", "", None, "PendingSelection", "PendingValidations", "Rejected"]
        )
        return self.usually({"key": key, "value": value}, None)

    def listed_object(self, key: str) -> dict:
        return {
            "object_key": key,
            "last_modified": self.moment(),
            "size": self.choice([0, 7, 7, 1048575, 1048576]),
            "storage_class": self.choice(["STANDARD", "COLD"]),
            "etag": self.choice(["x", "x", "y", None]),
            "tags": self.usually([self.tag() for _ in range(self.randrange(8))], None),
        }

    def message(self, message_id: int) -> dict:
        def make_record() -> dict | None:
            key = quote_plus(self.key(self.usually("Delivered", "Staging")), safe="/")
            key = self.usually(
                key, None, key + "%zz%", key + "%E2%82%ff", key + "%ED%A0%80", share=0.1
            )
            s3_object = {"key": key, "size": self.choice([0, 5, None]), "etag": "x"}
            s3_entity = {
                "bucket": self.usually({"name": "lake"}, None),
                "object": self.usually(s3_object, None),
            }
            event = {
                "eventname": "Put",
                "eventtime": self.usually(self.moment(), None),
                "s3": s3_entity,
            }
            return self.usually(event, None)

        records = self.usually([make_record() for _ in range(self.randrange(4))], None)
        return {
            "message_id": message_id,
            "received_at": self.moment(),
            "records": records,
        }

    def request(self, request_id: int) -> dict:
        return {"request_id": request_id, "requested_at": self.moment()}

    def tag_write(self, keys: list[str]) -> dict:
        return {
            "object_key": self.choice(keys),
            "tag_key": self.choice(["App", "CC", "New"]),
            "new_value": self.choice(["a", "b", "c", ""]),
            "if_value": self.usually(self.choice("abc"), None, "", share=0.25),
        }

    def names(self) -> list[str]:
        return [
            f"{folder}{name}.json"
            for folder in ("", "old=1/", "a b/c/")
            for name in ("1", "é +%20", "[2]*:")
        ]

    def delivered_keys(self) -> list[str]:
        folders = [
            f"{HUB}/Delivered/{source}"
            for source in ("ExpenseApp/", "Card/", "", "x/ExpenseApp/")
        ]
        folders += [
            "Other/ArrivalHub/Delivered/ExpenseApp/",
            f"{HUB}/Delivered/Delivered/",
            "Elsewhere/",
        ]
        names = [
            "1.json",
            "2.json",
            "_3.json",
            "é +%20.json",
            "4.csv",
            "5.json.gz",
            "PlaceHolder.json",
        ]
        return [folder + name for folder in folders for name in names]

    def line(self) -> str:
        record = self.expense() | {
            "taxrecoverable": self.choice([0, 0.5, 0.5, True, False, "1", None])
        }
        extra_fields = {
            "costcenter": self.choice(["CC-1", "", 7, None]),
            "CostCenter": "CC-2",
            "total": self.choice([12, 12.5]),
            "mileage": self.choice([1, 2.5]),
            "big": self.choice([1, 2**63]),
            "approver": None,
            "guests": [{"name": "x"}],
            "receipt": {
                "scan": {"device": "d", "size": {"page": {"width": {"mm": 1}}}},
                "empty": {},
            },
            "audit": self.choice([{"user": "u", "step": 1}, "none"]),
            "odd name, `really`": 'a "quoted" \\ text',
        }
        record |= {
            name: value for name, value in extra_fields.items() if self.random() < 0.2
        }
        text = json.dumps(
            record, separators=(",", ":"), ensure_ascii=self.random() < 0.5
        )
        return self.usually(
            text,
            "",
            " \t",
            text[:90],
            f"{text} x",
            f" {text} ",
            f"[{text}]",
            "{}",
            "7",
            share=0.2,
        )

    def file(self, key: str) -> dict:
        content = "".join(
            self.line() + self.choice(["\n", "\r\n", "\r"])
            for _ in range(self.choice([0, 3, 25, 25]))
        )
        return {"object_key": key, "last_modified": self.moment(), "content": content}
