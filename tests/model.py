"""A plain, sequential Python model of the ingestion rules, used as the
brute-force expectation in tests. It processes rows one at a time on the
test's machine and is only meant for small inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ASCII_WS = " \t\n\r\x0b\x0c"


class _Nan:
    pass


NAN = _Nan()


def _loads(text):
    def const(name):
        if name == "NaN":
            return NAN
        raise ValueError(name)
    return json.loads(text, parse_float=Decimal, parse_constant=const)


def _obj(text):
    try:
        v = _loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def parse_body(body):
    """List of parsed objects (None for an unparseable body)."""
    lines = [ln.strip(ASCII_WS) for ln in body.split("\n")]
    lines = [ln for ln in lines if ln != ""]
    objs = [_obj(ln) for ln in lines]
    if lines and all(o is not None for o in objs):
        return objs
    return [_obj(body)]


def records(landed_rows):
    """json_event_source records: dicts with file_name, landed_at, line_no,
    entity, parse_ok, fields."""
    out = []
    for r in landed_rows:
        name = r["file_name"]
        if not name.endswith(".json"):
            continue
        entity = name.split("_", 1)[0]
        for i, o in enumerate(parse_body(r["body"])):
            out.append({"file_name": name, "landed_at": r["landed_at"], "line_no": i + 1, "entity": entity,
                        "parse_ok": o is not None, "fields": o, "body": r["body"]})
    out.sort(key=lambda x: (x["landed_at"], x["file_name"], x["line_no"]))
    return out


def names(fields):
    return ",".join(sorted(fields))


def fingerprint(fields):
    return hashlib.md5(names(fields).encode("utf-8")).hexdigest()


def versions(recs, known):
    """Assign version, changed, prev names to parsed known records in order."""
    last = {}
    out = []
    for r in recs:
        if not r["parse_ok"] or r["entity"] not in known:
            continue
        fp = fingerprint(r["fields"])
        prev = last.get(r["entity"])
        if prev is None:
            v, changed, prev_names = 1, False, None
        else:
            changed = fp != prev[0]
            v = prev[1] + (1 if changed else 0)
            prev_names = prev[2]
        last[r["entity"]] = (fp, v, sorted(r["fields"]), r["landed_at"] if (changed or prev is None) else prev[3])
        out.append(dict(r, fingerprint=fp, version=v, changed=changed, prev_names=prev_names,
                        is_first=prev is None))
    return out, last


def _kind(v):
    if v is None or v is NAN:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, Decimal, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _dec(x, scale):
    try:
        d = Decimal(x)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def coerce(v, spark_type):
    """(value, bad) for a JSON value under a contract type."""
    k = _kind(v)
    if k == "null":
        return None, False
    t = spark_type.lower()
    if t == "string":
        if k == "string":
            return v, False
        if k in ("number", "boolean"):
            return json.dumps(v) if k == "boolean" else str(v), False
        return None, True
    if t.startswith("decimal") or t == "int":
        scale = int(t.split(",")[1].rstrip(")")) if t.startswith("decimal") else 0
        if k == "number":
            d = _dec(v, scale)
        elif k == "string":
            d = _dec(v.strip(ASCII_WS), scale)
        else:
            d = None
        if d is None:
            return None, True
        if t == "int":
            if not (-2**31 <= d <= 2**31 - 1):
                return None, True
            return int(d), False
        if len(d.as_tuple().digits) - (-d.as_tuple().exponent) > 14:
            return None, True
        return d, False
    if t == "timestamp_ntz":
        if k != "string":
            return None, True
        try:
            ts = dt.datetime.fromisoformat(v.strip(ASCII_WS))
        except ValueError:
            return None, True
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ts, False
    raise ValueError(t)


def conform(rec, spec):
    """(typed dict, rescued dict, key, status) of a record under its contract."""
    fields = rec["fields"]
    typed, bad, long_ = {}, False, False
    for c in spec["columns"]:
        val, b = coerce(fields.get(c["name"]), c["type"])
        typed[c["name"]] = val
        bad = bad or b
        if c["max_length"] is not None and isinstance(val, str) and len(val) > c["max_length"]:
            long_ = True
    key = typed[spec["key"]]
    status = "null_key" if key is None else "bad_type" if bad else "too_long" if long_ else "ok"
    rescued = {k: (None if v is NAN else v) for k, v in fields.items() if k not in typed}
    return typed, rescued, None if key is None else str(key), status


def specs_from_rows(rows):
    specs = {}
    for r in sorted(rows, key=lambda r: (r["entity"], r["ordinal"])):
        s = specs.setdefault(r["entity"], {"columns": [], "key": None})
        if any(c["name"] == r["column_name"] for c in s["columns"]):
            continue
        s["columns"].append({"name": r["column_name"], "type": r["spark_type"], "max_length": r["max_length"]})
        if r["is_key"] and s["key"] is None:
            s["key"] = r["column_name"]
    return specs


def ingest(landed_rows, contract_rows):
    """Everything the batch job derives, computed sequentially."""
    specs = specs_from_rows(contract_rows)
    recs = records(landed_rows)
    versioned, registry = versions(recs, specs)
    bronze = {e: {} for e in specs}
    valid = {e: {} for e in specs}
    rejects = []
    statuses = []
    for r in recs:
        if r["entity"] not in specs:
            rejects.append((r, "unknown_entity"))
        elif not r["parse_ok"]:
            rejects.append((r, "malformed_json"))
    for r in versioned:
        typed, rescued, key, status = conform(r, specs[r["entity"]])
        statuses.append(dict(r, record_key=key, status=status))
        if status != "ok":
            rejects.append((r, status))
            continue
        valid[r["entity"]][key] = valid[r["entity"]].get(key, 0) + 1
        if key not in bronze[r["entity"]]:
            bronze[r["entity"]][key] = dict(typed, _rescued_data=rescued, _schema_version=r["version"],
                                            _winner=(r["file_name"], r["landed_at"], r["line_no"]))
    return {"specs": specs, "records": recs, "versioned": versioned, "registry": registry, "bronze": bronze,
            "valid": valid, "rejects": rejects, "statuses": statuses}


def _rescued_kind(d, name):
    return _kind(d.get(name)) if name in d else None


def repaired_price(row):
    if row["price"] is not None:
        return row["price"]
    v = row["_rescued_data"].get("item_price")
    k = _rescued_kind(row["_rescued_data"], "item_price")
    if k == "number":
        return _dec(v, 6)
    if k == "string":
        return _dec(v.strip(ASCII_WS), 6)
    return None


def burst(row):
    v = row["_rescued_data"].get("burst_flag")
    if isinstance(v, bool):
        return v
    if isinstance(v, str):
        return v.strip(ASCII_WS).lower() == "true"
    return False


def tier(row):
    v = row["_rescued_data"].get("loyalty_tier")
    k = _kind(v) if "loyalty_tier" in row["_rescued_data"] else None
    if k == "string":
        return v
    if k == "boolean":
        return json.dumps(v)
    if k == "number":
        return str(v)
    return None


def event_time(row):
    v = row["_rescued_data"].get("original_timestamp")
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(v.strip(ASCII_WS)).replace(tzinfo=None)
        except ValueError:
            pass
    return row["emitted_at"]


def silver(bronze):
    items, pays = {}, {}
    for row in bronze["items"].values():
        a = items.setdefault(row["order_id"], [0, None, None, False])
        a[0] += 1
        p = repaired_price(row)
        if p is not None:
            a[1] = p if a[1] is None else a[1] + p
        if row["freight_value"] is not None:
            a[2] = row["freight_value"] if a[2] is None else a[2] + row["freight_value"]
        a[3] = a[3] or burst(row)
    for row in bronze["payments"].values():
        a = pays.setdefault(row["order_id"], [None, None])
        if row["payment_type"] is not None:
            a[0] = row["payment_type"] if a[0] is None else max(a[0], row["payment_type"])
        if row["payment_installments"] is not None:
            a[1] = row["payment_installments"] if a[1] is None else max(a[1], row["payment_installments"])
    out = {}
    for oid, o in bronze["orders"].items():
        c = bronze["customers"].get(o["customer_id"]) if o["customer_id"] is not None else None
        it = items.get(oid, [0, None, None, False])
        pa = pays.get(oid, [None, None])
        out[oid] = {"order_id": oid, "customer_state": c["customer_state"] if c else None,
                    "customer_city": c["customer_city"] if c else None, "order_status": o["order_status"],
                    "item_count": it[0], "total_value": it[1] if it[1] is not None else Decimal(0),
                    "freight_value": it[2] if it[2] is not None else Decimal(0),
                    "payment_type": pa[0], "payment_installments": pa[1], "event_timestamp": event_time(o),
                    "loyalty_tier": tier(o), "is_burst_event": it[3], "schema_version": o["schema_version"]}
    return out


def gold_state(silver_rows):
    g = {}
    for r in silver_rows.values():
        a = g.setdefault(r["customer_state"], [0, Decimal(0), 0, None])
        a[0] += 1
        a[1] += r["total_value"]
        a[2] += 1 if r["is_burst_event"] else 0
        a[3] = r["event_timestamp"] if a[3] is None else max(a[3], r["event_timestamp"])
    return {k: {"total_orders": a[0], "total_revenue": a[1],
                "avg_order_value": (a[1] / a[0]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
                "suspicious_burst_count": a[2], "latest_activity_at": a[3]} for k, a in g.items()}


def is_nan(x):
    return x is NAN or (isinstance(x, float) and math.isnan(x))
