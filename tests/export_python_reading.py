"""A plain-Python reading of export lines, used to check the Spark parser line by line."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pyarrow.parquet as pq

FIELDS = [
    ("id", "whole"), ("name", "text"), ("host_id", "whole"), ("host_name", "text"),
    ("neighbourhood_group", "text"), ("neighbourhood", "text"), ("latitude", "decimal"),
    ("longitude", "decimal"), ("room_type", "text"), ("price", "whole"), ("minimum_nights", "whole"),
    ("number_of_reviews", "whole"), ("last_review", "date"), ("reviews_per_month", "decimal"),
    ("calculated_host_listings_count", "whole"), ("availability_365", "whole"),
]
WHOLE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$")
DECIMAL = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INT_RANGE = {"id": 2**63, "host_id": 2**63}


def split(line: str) -> list[str | None]:
    fields = next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True, strict=False)) if line else [""]
    return fields


def typed(name: str, kind: str, text):
    if text is None or text == "":
        return None
    if kind == "text":
        return text
    if kind == "whole":
        if not WHOLE.match(text):
            return None
        value = int(text.strip())
        bound = INT_RANGE.get(name, 2**31)
        return value if -bound <= value < bound else None
    if kind == "decimal":
        return float(text.strip()) if DECIMAL.match(text) else None
    if kind == "date":
        if not DATE.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    raise ValueError(kind)


def load(data_dir: str):
    table = pq.read_table(f"{data_dir}/listing_export.parquet").to_pylist()
    rows = []
    for r in table:
        if r["line_no"] == 0:
            continue
        line = r["raw"].decode("cp1251", errors="replace")
        fields = split(line)
        padded = fields + [None] * (len(FIELDS) - len(fields))
        values = {name: typed(name, kind, padded[i]) for i, (name, kind) in enumerate(FIELDS)}
        problems = []
        if len(fields) < len(FIELDS):
            problems.append("short")
        if len(fields) > len(FIELDS):
            problems.append("long")
        if padded[0] is None or padded[0] == "":
            problems.append("no_id")
        if any(padded[i] not in (None, "") and not WHOLE.match(padded[i]) for i, (n, k) in enumerate(FIELDS) if k == "whole") or any(
            padded[i] not in (None, "") and not DECIMAL.match(padded[i]) for i, (n, k) in enumerate(FIELDS) if k == "decimal"
        ):
            problems.append("bad_number")
        if any(padded[i] not in (None, "") and values[n] is None for i, (n, k) in enumerate(FIELDS) if k == "date"):
            problems.append("bad_date")
        rows.append({**r, "line": line, "values": values, "problems": problems})
    return rows


def snapshot(file_name: str) -> dt.date:
    return dt.date.fromisoformat(re.search(r"exports/(\d{4}-\d{2}-\d{2})/", file_name).group(1))


def latest(rows):
    best = {}
    for r in rows:
        v = r["values"]
        if v["id"] is None:
            continue
        order = (snapshot(r["file_name"]), r["received_at"], r["file_name"], r["line_no"])
        if v["id"] not in best or order > best[v["id"]][0]:
            best[v["id"]] = (order, v)
    return {k: (o[0], v) for k, (o, v) in best.items()}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b
