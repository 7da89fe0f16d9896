"""A plain-Python Type 2 history, applied batch by batch, to check the Spark fold."""

from __future__ import annotations

import datetime as dt

OPEN_END = dt.date(9999, 12, 31)
ATTRS = ["customer_name", "industry", "segment", "region_key"]


def _differs(a, b):
    return a is not None and b is not None and a != b


def brute_force_history(batches: list[tuple[dt.date, list[dict]]], null_safe: bool = False) -> list[tuple]:
    """batches: (as_of, rows) in application order; rows carry customer_key + ATTRS."""
    history = []  # dicts with customer_sk, key, attrs, valid_from, valid_to, is_current
    for as_of, rows in batches:
        distinct = {}
        for r in rows:
            distinct.setdefault(r["customer_key"], set()).add(tuple(r[a] for a in ATTRS))
        clean = {k: dict(zip(ATTRS, next(iter(v)))) for k, v in distinct.items() if len(v) == 1}
        current = {h["customer_key"]: h for h in history if h["is_current"]}
        for k, attrs in clean.items():
            cur = current.get(k)
            if cur is None:
                continue
            if null_safe:
                changed = cur["segment"] != attrs["segment"] or cur["region_key"] != attrs["region_key"]
            else:
                changed = _differs(cur["segment"], attrs["segment"]) or _differs(cur["region_key"], attrs["region_key"])
            if changed:
                cur["valid_to"] = as_of
                cur["is_current"] = False
        current = {h["customer_key"] for h in history if h["is_current"]}
        next_sk = max([h["customer_sk"] for h in history], default=0)
        for k in sorted(k for k in clean if k not in current):
            next_sk += 1
            history.append(
                dict(customer_sk=next_sk, customer_key=k, **clean[k], valid_from=as_of, valid_to=OPEN_END, is_current=True)
            )
    cols = ["customer_sk", "customer_key", *ATTRS, "valid_from", "valid_to", "is_current"]
    return sorted(tuple(h[c] for c in cols) for h in history)
