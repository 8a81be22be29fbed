"""A plain-Python statement of the manifest loading rules, to check the Spark jobs against.

It parses every line one at a time with the standard ``csv`` module, so it is
only meant for test-sized tables.
"""

from __future__ import annotations

import csv
import re

HEADERS = {
    "labelled": ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                 "Ticket", "Fare", "Cabin", "Embarked"],
}
HEADERS["unlabelled"] = [h for h in HEADERS["labelled"] if h != "Survived"]
INTEGERS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
NUMBERS = {"Age", "Fare"}
WIDTHS = {"Name": 128, "Sex": 8, "Ticket": 20, "Cabin": 15, "Embarked": 3}
PREFIXES = {"labelled": "inbound/labelled/", "unlabelled": "inbound/unlabelled/"}


def fields(line: str) -> list[str | None]:
    raw = next(csv.reader([line])) if line else [""]
    return [None if f == "" else f for f in raw]


def _is_int(v: str) -> bool:
    return re.fullmatch(r"\s*[+-]?\d+\s*", v) is not None


def _is_num(v: str) -> bool:
    return re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) is not None


def classify(kind: str, line_no: int, line: str) -> tuple[str, str | None, list]:
    """(status, reason, values) of one line of a file of ``kind``."""
    if line_no == 1:
        return "header", None, []
    vals = fields(line)
    if all(v is None for v in vals):
        return "dropped", None, vals
    header = HEADERS[kind]
    if len(vals) != len(header):
        return "rejected", "field_count", vals
    for h, v in zip(header, vals):
        if v is None:
            continue
        if (h in INTEGERS and not _is_int(v)) or (h in NUMBERS and not _is_num(v)):
            return "rejected", "bad_number", vals
    for h, v in zip(header, vals):
        if v is not None and h in WIDTHS and len(v) > WIDTHS[h]:
            return "rejected", "too_long", vals
    return "loaded", None, vals


def first_lines(rows) -> dict[tuple[str, int], str]:
    """Line text per (file_name, line_no) from its earliest delivery."""
    best: dict[tuple[str, int], tuple] = {}
    for r in rows:
        key = (r["file_name"], r["line_no"])
        if key not in best or r["received_at"] < best[key][0]:
            best[key] = (r["received_at"], r["line"])
    return {k: v[1] for k, v in best.items()}


def typed(kind: str, vals: list) -> tuple:
    out = []
    for h, v in zip(HEADERS[kind], vals):
        if v is None:
            out.append(None)
        elif h in INTEGERS:
            out.append(int(v))
        elif h in NUMBERS:
            out.append(float(v))
        else:
            out.append(v)
    return tuple(out)


def load(rows, kind: str) -> tuple[list, list, list]:
    """(loaded rows, rejected rows, dropped rows) of one kind, as the jobs return them."""
    loaded, rejected, dropped = [], [], []
    for (name, no), line in sorted(first_lines(rows).items()):
        if not name.startswith(PREFIXES[kind]):
            continue
        status, reason, vals = classify(kind, no, line)
        if status == "loaded":
            loaded.append((name, no, *typed(kind, vals)))
        elif status == "rejected":
            rejected.append((name, no, line, reason))
        elif status == "dropped":
            dropped.append((name, no, line == ""))
    return loaded, rejected, dropped
