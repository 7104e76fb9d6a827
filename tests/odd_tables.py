"""Small, deliberately dirty synthetic test data for all input tables.

Values are sampled from small pools to cover every combination of ties, duplicate keys and nulls.
"""

from __future__ import annotations

import base64
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docshelf.plans.catalog import FEATURED_CATEGORY, FEATURED_PRODUCT
from docshelf.schemas import TABLES

CATEGORIES = [
    FEATURED_CATEGORY,
    "workshop, drills",
    "Workshop, Drills ",
    "Workshop",
    "",
]
CATEGORIES += ["007", "7", "Outlet/Returns, 50%=off", "Café", "Cafe\u0301"]
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [
    "",
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "e",
    "f",
    "10",
    "9",
    "null",
    "\uff5e",
    "\U0001f600",
]
PRODUCT_IDS = [FEATURED_PRODUCT, FEATURED_PRODUCT, "p", "P", "", None]
DOC_TYPES = ["product"] * 4 + ["review"] * 6 + ["Product", "review ", None]
PRICES = [None, nan, inf, -inf, 0.0, -0.0, -2.5, 5.0, 5.0, 19.99, 300.0]
TEXTS = [None, "", "saw", "saw", 'a "fine"\ncut\\ \u2028ü\U0001f600']
DAYS = [None, date(1500, 3, 1), date(2024, 2, 29), date(2024, 3, 1), date(2025, 1, 1)]
# This hour falls in a DST gap in the test session's time zone.
START = datetime(2025, 3, 9, 2, 0)
START_SECOND = 1741485600
EPOCH_SECONDS = [
    START_SECOND + gap for gap in (-90_000, -3601, -3600, 0, 0, 1, 200_000)
] + [-1]
ARRIVAL_TIMES = [
    START + timedelta(seconds=gap) for gap in (0, 0, 0.000001, 1, 59, 60, 3600, 90_000)
]
PROPERTY_NAMES = [
    "name",
    "Name",
    "",
    "in/out",
    "a.b",
    "größe",
    "_etag",
    "_note",
    "vectors",
    "colour",
]
SCALARS = [None, True, False, 0, -0.0, 5, 5.0, 2.5, 1e300, 2**63]
SCALARS += ["5", "true", "", "red", "\U0001f600"]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def token(claims: bytes) -> str:
    """Build a fake, unsigned JWT-style token containing the given claims."""
    return (
        "header." + base64.urlsafe_b64encode(claims).decode().rstrip("=") + ".unsigned"
    )


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.numbers = np.random.default_rng(seed)
        self.themes = self.numbers.normal(size=(3, 1536)) + self.numbers.normal(
            size=1536
        )

    def build(self) -> dict[str, list[dict]]:
        catalog = [self.catalog_document() | key for key in self.identities(110)]
        searches = [self.saved_search() for _ in range(14)]
        centroids = self.numbers.normal(size=(256, 1536)) / 40
        centroids[5], centroids[7] = 0, centroids[200]
        return {
            "catalog_docs": catalog,
            "vector_docs": [
                self.vector_document() | key for key in self.identities(70)
            ],
            "open_docs": [{"body": self.body()} | key for key in self.identities(80)],
            "catalog_changes": self.changes(self.catalog_document, 260),
            "vector_changes": self.changes(self.vector_document, 60),
            "load_files": [self.upload(file_id) for file_id in range(-3, 37)],
            "query_requests": self.with_copies([self.request(i) for i in range(150)]),
            "path_probes": [self.probe() for _ in range(90)],
            "collection_specs": [
                {"spec_id": -i, "spec_json": self.spec()} for i in range(20)
            ],
            "vector_queries": [
                {"query_id": i} | search for i, search in enumerate(searches)
            ],
            "starter_centroids": [
                {"centroid_id": -i, "vectors": row.tolist()}
                for i, row in enumerate(centroids)
            ],
            "write_refusals": [
                row for document in catalog for row in self.refusals(document)
            ],
        }

    def identities(self, count: int) -> list[dict]:
        keys = [
            {"category_name": category, "id": id_}
            for category in CATEGORIES
            for id_ in IDS
        ]
        return self.random.sample(keys, count)

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def offer(self) -> dict:
        return {
            "doc_type": self.pick(DOC_TYPES),
            "product_id": self.pick(PRODUCT_IDS),
            "name": self.pick(TEXTS),
            "description": self.pick([None, "sharp"]),
            "current_price": self.pick(PRICES),
            "inventory": self.pick([None, -1, 0, 0, 3, 3, 40]),
            "_ts": self.pick(EPOCH_SECONDS),
            "_etag": self.pick(IDS[-3:]),
        }

    def catalog_document(self) -> dict:
        def make_entry() -> dict | None:
            return self.pick(
                [None] + [{"since": self.pick(DAYS), "price": self.pick(PRICES)}] * 5
            )

        return self.offer() | {
            "price_history": self.pick(
                [None, self.several(make_entry, 1), self.several(make_entry, 9)]
            ),
            "stars": self.pick([None, 0, 1, 4, 5, 5, 5, 5, 6]),
            "review_date": self.pick(DAYS),
            "review_text": self.pick(TEXTS),
        }

    def vector(self) -> list | None:
        center = self.pick(self.themes)
        valid = (
            center + self.numbers.normal(size=1536) * self.pick([0, 0.3, 0.35, 1])
        ).tolist()
        if self.random.random() < 0.75:
            scale = self.pick([1, 1, 2.0**100, 2.0**-100, -1])
            return [value * scale for value in valid]
        invalid = [valid[:-1] + [bad_value] for bad_value in (None, nan, inf, -inf)]
        return self.pick(
            [None, [], valid[1:], valid + [1.0], [0.0, -0.0] * 768, *invalid]
        )

    def vector_document(self) -> dict:
        return self.offer() | {"vectors": self.vector()}

    def saved_search(self) -> dict:
        return {
            "category_name": self.pick([None, None, "nowhere", *CATEGORIES[:2], ""]),
            "max_price": self.pick([None, None, nan, inf, 0.0, 5.0]),
            "vectors": self.vector(),
        }

    def changes(self, document_factory, count: int) -> list[dict]:
        def make_change(change_id: int) -> dict:
            return document_factory() | {
                "change_id": change_id,
                "received_at": self.pick(ARRIVAL_TIMES),
                "writer_region": self.pick([None, "north"]),
                "category_name": self.pick(
                    [None, *CATEGORIES[:1] * 3, *CATEGORIES[2:6]]
                ),
                "id": self.pick([None, "a", "a", "a", *IDS]),
                "_ts": self.pick([None, *EPOCH_SECONDS]),
                "_etag": self.pick([None, *IDS[-3:]]),
            }

        return self.with_copies(
            [make_change(change_id) for change_id in range(-5, count - 5)]
        )

    def json_value(self, depth: int) -> object:
        kind = self.pick(["scalar", "array", "object"]) if depth else "scalar"
        if kind == "scalar":
            return self.pick(SCALARS)
        values = self.several(lambda: self.json_value(depth - 1), 3)
        return (
            values
            if kind == "array"
            else {self.pick(PROPERTY_NAMES): value for value in values}
        )

    def json_object(self) -> dict:
        fields = {
            "docType": self.pick([*DOC_TYPES, 1]),
            "productId": self.pick([*PRODUCT_IDS, 1]),
            "currentPrice": self.pick([self.json_value(1), 5, 7.25]),
            "inventory": self.pick(SCALARS),
            "verified": self.pick(SCALARS),
            "tags": self.several(lambda: self.pick(SCALARS), 6),
            "specs": {
                "colour": self.json_value(1),
                "size": {"widthCm": self.pick(SCALARS)},
            },
        }
        sampled = {
            name: value for name, value in fields.items() if self.random.random() < 0.85
        }
        return sampled | {
            name: self.json_value(4) for name in self.random.sample(PROPERTY_NAMES, 3)
        }

    def json_text(self, value: object) -> str:
        text = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        bad_payloads = [
            "",
            "null",
            "[]",
            '"text"',
            "<html>",
            text[:-1],
            text + text,
            text + " x",
        ]
        return text if self.random.random() < 0.75 else self.pick(bad_payloads)

    def body(self) -> str:
        return self.json_text(self.json_object())

    def element(self) -> object:
        valid = [0.5, 1, -2e-3] * 512
        vectors = [
            valid,
            valid,
            None,
            [],
            valid[1:],
            [None, *valid[1:]],
            ["1"] * 1536,
            3,
        ]
        document = self.json_object() | {
            "categoryName": self.pick([None, 7, *CATEGORIES[:1] * 8, *CATEGORIES]),
            "id": self.pick([None, 9, *IDS]),
            "vectors": self.pick(vectors),
        }
        return document if self.random.random() < 0.9 else self.json_value(2)

    def upload(self, file_id: int) -> dict:
        return {
            "file_id": file_id,
            "file_name": "upload.json",
            "collection_name": self.pick(
                ["catalog"] * 3 + ["vector_catalog"] * 2 + ["../Catalog"]
            ),
            "landed_at": self.pick(ARRIVAL_TIMES),
            "payload": (
                self.json_text(self.several(self.element, 12)) if file_id else None
            ),
        }

    def request(self, request_id: int) -> dict:
        expiries = [None, 0, "5", 2.5, 1.7e9, 2**63, True, *EPOCH_SECONDS]
        claims = json.dumps(
            {self.pick(["exp"] * 5 + ["Exp"]): self.pick(expiries), "n": "???>>>"}
        )
        invalid_tokens = [
            None,
            "",
            "opaque",
            "a.",
            "a.A",
            token(b"[1]"),
            token(b'{"exp":"\xff"}'),
        ]
        return {
            "request_id": request_id,
            "requested_at": self.pick(ARRIVAL_TIMES),
            "caller_id": self.pick([None, 1, 2, 3]),
            "call_name": self.pick(
                [None, "ping", *["top_products", "product_reviews"] * 3]
            ),
            "category_name": self.pick([None, "nowhere", *CATEGORIES]),
            "product_id": self.pick(PRODUCT_IDS),
            "row_limit": self.pick([None, -1, 0, 1, 2, 3, 4, 2**31 - 1]),
            "bearer_token": self.pick([token(claims.encode())] * 14 + invalid_tokens),
        }

    def refusals(self, document: dict) -> list[dict]:
        return [
            {
                "category_name": document["category_name"],
                "id": document["id"],
                "target_name": target,
                "attempt_no": attempt,
                "status_code": self.pick(statuses),
                "retry_after_ms": self.pick([None, -5, 0, 250, 2**31 - 1]),
            }
            for target, statuses in (("mirror", [429]), ("archive", [429] * 19 + [503]))
            for attempt in range(1, self.random.randrange(10))
            if self.random.random() < 0.9
        ]

    def probe(self) -> dict:
        paths = [
            None,
            "/_etag",
            "/vectors/[]",
            '/"in/out"',
            "/inventory",
            *["/tags/[]"] * 9,
        ]
        values = [("string", "5"), ("string", ""), ("string", None), ("number", "5.0")]
        values += [
            ("number", "-0"),
            ("number", "1e300"),
            ("number", "5d"),
            ("boolean", "true"),
        ]
        values += [
            ("boolean", "TRUE"),
            ("null", "anything"),
            ("null", None),
            (None, "red"),
        ]
        value_type, value_text = self.pick(values)
        return {
            "lookup_id": self.random.randrange(50),
            "property_path": self.pick(paths),
            "value_type": value_type,
            "value_text": value_text,
        }

    def spec(self) -> str:
        embedding = {
            "path": "/v",
            "dimensions": self.pick([8, "8"]),
            "distanceFunction": "dot",
        }
        key_paths = [["/categoryName"], ["/id"], ["/body"], [""], ["/a", "/b"], [5], []]
        indexing_policy = {"excludedPaths": [{"path": "/z/*"}, {"path": "?"}]}
        declaration = {
            "id": self.pick([None, 5, "", "a", "A", "..", "_a/b*", "ü" * 300]),
            "partitionKey": {"paths": self.pick(key_paths)},
            "indexingPolicy": self.pick([None, indexing_policy]),
            "vectorEmbeddingPolicy": {
                "vectorEmbeddings": self.pick([[], [embedding, {}]])
            },
        }
        return self.json_text(declaration)
