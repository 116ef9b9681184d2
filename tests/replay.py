"""A plain-Python replay of the batch load, used as a brute-force reference in tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _desc_nulls_last(v):
    return (0, v) if v is not None else (1, 0)


def replay(feed: pd.DataFrame, loads: tuple = ()) -> tuple[list[dict], list[tuple]]:
    """Final dimension rows and (OrderId, Product_SK) of every fact row, batch by batch.

    ``loads`` are the times of loads before the last one; a month they cut is several batches.
    """
    rows = [{k: _none(v) for k, v in r.items()} for r in feed.to_dict("records")]
    for r in rows:
        ts = pd.Timestamp(r["landed_at"])
        ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
        r["_ts"] = ts
        r["_month"] = (dt.date(ts.year, ts.month, 1), sum(ts > load for load in loads))
        if r["OrderDate"] is not None and not isinstance(r["OrderDate"], dt.date):
            r["OrderDate"] = pd.Timestamp(r["OrderDate"]).date()
    months = sorted({r["_month"] for r in rows})
    mark = None
    dim: list[dict] = []
    facts: list[tuple] = []
    for m in months:
        batch = [r for r in rows if r["_month"] == m]
        now = max(r["_ts"] for r in batch)
        today = now.date()
        new = [r for r in batch if r["OrderDate"] is not None and (mark is None or r["OrderDate"] > mark)]
        if new:
            mark = max(r["OrderDate"] for r in new)
        staged = {}
        for pid in {r["ProductId"] for r in new}:
            cands = [r for r in new if r["ProductId"] == pid]
            best = min(cands, key=lambda r: (
                (-r["OrderDate"].toordinal()),
                _desc_key(r["OrderId"]),
                (r["Category"] is not None, r["Category"] or ""),
                (r["SubCategory"] is not None, r["SubCategory"] or "")))
            staged[pid] = (best["Category"], best["SubCategory"])
        inserts = []
        for pid in sorted(staged, key=lambda p: (p is not None, p or "")):
            c, s = staged[pid]
            cur = None if pid is None else next(
                (d for d in dim if d["ProductId"] == pid and d["is_current"] == "Y"), None)
            if cur is None:
                inserts.append((pid, c, s))
                continue
            changed = any(a is not None and b is not None and a != b
                          for a, b in ((cur["Category"], c), (cur["SubCategory"], s)))
            if changed:
                cur["is_current"], cur["end_date"] = "N", today
                inserts.append((pid, c, s))
        next_key = max((d["Product_SK"] for d in dim), default=0)
        for pid, c, s in inserts:
            next_key += 1
            dim.append({"Product_SK": next_key, "ProductId": pid, "Category": c, "SubCategory": s,
                        "is_current": "Y", "start_date": today, "end_date": dt.date(3000, 1, 1)})
        for r in new:
            sk = None if r["ProductId"] is None else next(
                (d["Product_SK"] for d in dim if d["ProductId"] == r["ProductId"]
                 and d["is_current"] == "Y"), None)
            facts.append((None if r["OrderId"] is None else str(int(r["OrderId"])), sk))
    return dim, facts


def _desc_key(v):
    return (0, -int(v)) if v is not None else (1, 0)
