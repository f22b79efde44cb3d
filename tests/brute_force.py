"""Plain-Python statements of the event rules, for checking the Spark plans row by row.

Written from the rules' definitions, not from the Spark code: JSON via the
standard library, money via ``decimal`` on each double's shortest text.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

FIELDS = [
    "event_id", "event_time", "order_id", "customer_id", "customer_email", "product_id", "category",
    "quantity", "unit_price", "order_amount", "currency", "payment_method", "sales_channel",
    "store_region", "ip_address", "is_test_event", "source_system",
]
DOUBLES = {"unit_price", "order_amount"}
UTC = dt.timezone.utc
TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def decode_text(text: str | None) -> dict:
    out = dict.fromkeys(FIELDS)
    if text is None:
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            continue
        if f == "quantity":
            if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
                out[f] = v
        elif f in DOUBLES:
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[f] = float(v)
        elif f == "is_test_event":
            if isinstance(v, bool):
                out[f] = v
        elif isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
    return out


def decode_bytes(value: bytes | None) -> dict:
    return decode_text(None if value is None else value.decode("utf-8", "replace"))


def parse_time(text: str | None):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t.replace(tzinfo=None)


def round2(x: float | None):
    if x is None:
        return None
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def normalise(s):
    return None if s is None else s.strip(" ").lower()


def _and3(*vals):
    if any(v is False for v in vals):
        return False
    if any(v is None for v in vals):
        return None
    return True


def _gt(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return True
    return a > b


def _le(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return False
    return a <= b


def _ge(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a):
        return True
    return a >= b


def clean(ev: dict, normalised=("customer_email", "category", "sales_channel"), max_amount=10000.0) -> dict:
    r = dict(ev)
    r["event_timestamp"] = parse_time(ev["event_time"])
    for c in normalised:
        r[c] = normalise(ev[c])
    q, p, a = ev["quantity"], ev["unit_price"], ev["order_amount"]
    r["computed_order_amount"] = None if q is None or p is None else round2(q * p)
    r["is_valid_quantity"] = None if q is None else q > 0
    r["is_valid_amount"] = _and3(_gt(a, 0.0), _le(a, max_amount))
    c = r["computed_order_amount"]
    r["is_amount_consistent"] = None if a is None or c is None else _le(abs(a - c), 0.05)
    ok = _and3(r["is_valid_quantity"], r["is_valid_amount"], r["is_amount_consistent"])
    r["quality_status"] = "valid" if ok is True else "invalid"
    return r


def reason(r: dict, profile: str = "default"):
    q, a = r["quantity"], r["order_amount"]
    if profile == "default":
        checks = [
            (q is not None and q <= 0, "non_positive_quantity"),
            (q is not None and q >= 20, "unusually_high_quantity"),
            (_ge(a, 5000.0) is True, "high_value_order"),
            (r["is_amount_consistent"] is False, "amount_mismatch"),
        ]
    else:
        checks = [
            (q is not None and q >= 20, "unusually_high_quantity"),
            (_ge(a, 5000.0) is True, "high_value_order"),
            (r["quality_status"] == "invalid", "quality_rule_failed"),
        ]
    for hit, name in checks:
        if hit:
            return name
    return None


def minute_metrics(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for r in rows:
        if r["quality_status"] != "valid" or r["event_timestamp"] is None:
            continue
        ts = r["event_timestamp"]
        start = ts.replace(second=0, microsecond=0)
        groups[(start, r["sales_channel"], r["category"], r["currency"])].append(r)
    out = {}
    for key, rs in groups.items():
        total = sum(Decimal(repr(r["order_amount"])) for r in rs)
        n = len(rs)
        out[key] = (
            n,
            float(total.quantize(Decimal("0.01"), ROUND_HALF_UP)),
            float((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP)),
            len({r["customer_id"] for r in rs if r["customer_id"] is not None}),
            sum(1 for r in rs if r["anomaly_reason"] is not None),
        )
    return out
