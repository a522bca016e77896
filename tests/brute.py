"""Plain-Python statements of what the jobs compute, row by row, used as
brute-force references in the tests."""

from __future__ import annotations

import json
from urllib.parse import unquote_plus

import pyarrow.parquet as pq


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def distinct(records: list[dict], key: tuple[str, ...]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def form_log(body):
    """Value of the first form field named exactly 'log', decoded."""
    if body is None:
        return None
    for field in body.split("&"):
        name, _, value = field.partition("=")
        if name == "log":
            return unquote_plus(value)
    return None


def json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def ingest(requests: list[dict]) -> dict[int, dict]:
    """request_id -> expected outcome of the collector ingest."""
    out = {}
    for r in distinct(requests, ("request_id",)):
        log = form_log(r["body"])
        obj = json_object(log)
        millis = int(r["received_at"].timestamp() * 1000) if r["received_at"] else None
        if obj is None:
            out[r["request_id"]] = {"log": log, "value": None, "topic": None, "log_type": None,
                                    "reject_reason": "no_log" if log is None else "invalid_json",
                                    "line_type": "event"}
            continue
        startup = obj.get("type") == "startup"
        stamped = dict(obj)
        stamped["ts"] = millis
        out[r["request_id"]] = {
            "log": log, "value": stamped,
            "topic": "app_startup" if startup else "app_event",
            "log_type": "startup" if startup else "event",
            "reject_reason": None, "line_type": "startup" if startup else "event",
        }
    return out


def camel(name: str) -> str:
    parts = name.split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


def order_insert_entries(entries: list[dict], database="shop", table="order_info") -> list[dict]:
    return [e for e in distinct(entries, ("entry_id",))
            if e["entry_type"] == "ROWDATA" and e["database_name"] == database
            and e["table_name"] == table and e["event_type"] == "INSERT" and e["rows"]]


def cdc_documents(entries: list[dict]) -> dict[tuple[int, int], dict]:
    docs = {}
    for e in order_insert_entries(entries):
        for pos, columns in enumerate(e["rows"]):
            docs[(e["entry_id"], pos)] = {camel(c["name"]): c["value"] for c in columns}
    return docs
