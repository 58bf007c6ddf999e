"""Plain-Python model of the warehouse rules, row by row, used only to check the Spark jobs.

Deliberately written the slow and obvious way (dicts, loops, ``json.loads``,
``datetime``) so that it shares no code or technique with the library. Loan rows
come with their borrower text ``repaired``; ``landed.loan_rows`` adds it, and
hand-written examples test that step on its own.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re
from collections import defaultdict

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,6}))?)?"
    r"(?:(Z)|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?")


def strip(s):
    return s.strip() if s is not None else None


def number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def money(s):
    return None if s is None else number(s.replace("$", "").replace(",", ""))


def integer(s):
    if s is None:
        return None
    t = s.strip()
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def make_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_date(s):
    if s is None:
        return None
    t = s.strip()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if m:
        return make_date(int(m[1]), int(m[2]), int(m[3]))
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", t)
    if m:
        if m[2].lower() not in MONTHS:
            return None
        return make_date(int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1]))
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        return make_date(int(m[3]), int(m[1]), int(m[2]))
    return None


def _reject_constant(name):
    raise ValueError(name)


def load_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def round_half_away(x):
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def _num_value(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v)
    return None


def borrower(obj):
    out, ok = {}, True
    for k in ("credit_score", "years_employed"):
        v = obj.get(k)
        if v is None:
            out[k] = None
            continue
        f = _num_value(v)
        r = round_half_away(f) if f is not None and math.isfinite(f) else None
        if r is None or not (-2**31 <= r < 2**31):
            out[k], ok = None, False
        else:
            out[k] = r
    v = obj.get("annual_income")
    if v is None:
        out["annual_income"] = None
    else:
        f = _num_value(v)
        out["annual_income"] = f
        ok = ok and f is not None
    e = obj.get("employment")
    out["employment"] = e if (e is None or isinstance(e, str)) else json.dumps(e)
    out["convertible"] = ok
    return out


def utc_timestamp(s):
    """(value, parsed) per the payment time rules."""
    if s is None:
        return None, True
    m = TS.fullmatch(s.strip())
    if not m:
        return None, False
    try:
        frac = (m[7] or "").ljust(6, "0")
        local = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4] or 0), int(m[5] or 0),
                            int(m[6] or 0), int(frac))
    except ValueError:
        return None, False
    off = 0
    if m[9]:
        off = (int(m[10]) * 60 + int(m[11] or 0)) * (-1 if m[9] == "-" else 1)
    return local - dt.timedelta(minutes=off), True


def flatten(pm_text, md_text):
    def get(obj, *path):
        for p in path:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(p)
        if obj is None:
            return None
        return obj if isinstance(obj, str) else json.dumps(obj)
    pm = _loads_any(pm_text)
    md = _loads_any(md_text)
    return {"payment_method_type": get(pm, "type"), "payment_last_four": get(pm, "details", "last_four"),
            "payment_bank": get(pm, "details", "bank"), "source": get(md, "source"),
            "user_agent": get(md, "user_agent")}


def _loads_any(t):
    if t is None:
        return None
    try:
        return json.loads(t)
    except ValueError:
        return None


# ------------------------------------------------------------------------ staging

LOAN_TEXT = ["loan_id", "customer_id", "product_type", "principal_amount", "interest_rate",
             "term_months", "origination_date", "origination_channel", "status", "borrower_info"]


def stage_loans(rows):
    """(staged dict by loan_id, rejects list of (loan_id, file, line, reason))."""
    order = sorted(rows, key=lambda r: (r["source_file"], r["line_number"]))
    seen, staged, rejects = set(), {}, []
    for r in order:
        lid = r["loan_id"]
        pos = (lid, r["source_file"], r["line_number"])
        if lid is None or lid == "":
            rejects.append(pos + ("missing_key",))
            continue
        if lid in seen:
            rejects.append(pos + ("duplicate",))
            continue
        seen.add(lid)
        principal = money(r["principal_amount"])
        date = parse_date(r["origination_date"])
        obj = load_object(r["repaired"])
        rate = number(r["interest_rate"])
        term = integer(r["term_months"])
        b = borrower(obj) if obj is not None else None
        reason = None
        if principal is None:
            reason = "bad_principal"
        elif date is None:
            reason = "bad_date"
        elif r["product_type"] is None:
            reason = "missing_product"
        elif obj is None:
            reason = "bad_borrower_json"
        elif rate is None:
            reason = "bad_rate"
        elif term is None:
            reason = "bad_term"
        elif not b["convertible"]:
            reason = "bad_borrower_fields"
        if reason:
            rejects.append(pos + (reason,))
            continue
        staged[lid] = {
            "loan_id": lid, "customer_id": r["customer_id"],
            "product_type": r["product_type"].strip().lower(), "principal_amount": principal,
            "interest_rate": rate, "term_months": term, "origination_date": date,
            "origination_channel": r["origination_channel"], "status": r["status"],
            "credit_score": b["credit_score"], "employment": b["employment"],
            "annual_income": b["annual_income"], "years_employed": b["years_employed"],
        }
    return staged, rejects


def stage_payments(rows):
    """(staged dict by payment_id, rejects list of (payment_id, file, line, reason))."""
    def key(r):
        t = r["timestamp"]
        return (t is None, t or "", r["source_file"], r["line_number"])
    groups = defaultdict(list)
    for r in rows:
        groups[r["payment_id"]].append(r)
    staged, rejects = {}, []
    for pid, rs in groups.items():
        rs = sorted(rs, key=key)
        win = rs[0]
        for r in rs[1:]:
            rejects.append((pid, r["source_file"], r["line_number"], "duplicate"))
        amt_text = win["amount"]
        amount = number(amt_text) if amt_text is not None else None
        ts, parsed = utc_timestamp(win["timestamp"])
        if amt_text is not None and amount is None:
            rejects.append((pid, win["source_file"], win["line_number"], "bad_amount"))
            continue
        if not parsed:
            rejects.append((pid, win["source_file"], win["line_number"], "bad_timestamp"))
            continue
        staged[pid] = {"payment_id": pid, "loan_id": win["loan_id"], "amount": amount,
                       "timestamp_utc": ts, **flatten(win["payment_method"], win["metadata"])}
    return staged, rejects


def dim_customers(staged_loans):
    best = {}
    for ln in staged_loans.values():
        c = ln["customer_id"]
        k = (-ln["origination_date"].toordinal(), ln["loan_id"])
        if c not in best or k < best[c][0]:
            best[c] = (k, ln)
    return {c: {"customer_id": c, **{a: ln[a] for a in
                                     ("credit_score", "employment", "annual_income", "years_employed")}}
            for c, (_, ln) in best.items()}


def fct(staged_pay, staged_loans):
    out = {}
    for pid, p in staged_pay.items():
        ln = staged_loans.get(p["loan_id"]) if p["loan_id"] is not None else None
        ts = p["timestamp_utc"]
        out[pid] = {**p, "customer_id": ln["customer_id"] if ln else None,
                    "payment_date_key": ts.year * 10000 + ts.month * 100 + ts.day if ts else None}
    return out


ELIGIBLE = {"active", "default", "charged_off"}


def payment_gaps(fact, staged_loans):
    by_loan = defaultdict(list)
    for p in fact.values():
        ln = staged_loans.get(p["loan_id"]) if p["loan_id"] is not None else None
        if ln and ln["status"] in ELIGIBLE:
            by_loan[p["loan_id"]].append(p)
    out = []
    for lid, ps in by_loan.items():
        ps.sort(key=lambda p: (p["timestamp_utc"] is None, p["timestamp_utc"] or dt.datetime.min,
                               p["payment_id"] is None, p["payment_id"] or ""))
        prev = None
        for i, p in enumerate(ps):
            prev_ts = ps[i - 1]["timestamp_utc"] if i else None
            ts = p["timestamp_utc"]
            days = (ts.date() - prev_ts.date()).days if ts and prev_ts else None
            out.append((lid, staged_loans[lid]["product_type"], p["payment_id"], ts, prev_ts, days))
            prev = p
        del prev
    return out


def delinquency(gaps, staged_loans, group=lambda ln: ln["product_type"]):
    flags = {}
    for lid, _prod, _pid, _ts, prev_ts, days in gaps:
        if prev_ts is not None:
            flags[lid] = max(flags.get(lid, 0), 1 if (days is not None and days > 60) else 0)
    per = defaultdict(lambda: [0, 0])
    for lid, f in flags.items():
        g = group(staged_loans[lid])
        per[g][0] += 1
        per[g][1] += f
    return flags, per


def calendar_days(staged_loans, staged_pay):
    ds = [ln["origination_date"] for ln in staged_loans.values()]
    ds += [p["timestamp_utc"].date() for p in staged_pay.values() if p["timestamp_utc"]]
    if not ds:
        return []
    lo, hi = min(ds), max(ds)
    out = []
    d = lo
    while d <= hi:
        out.append((d.year * 10000 + d.month * 100 + d.day, d, d.year, (d.month - 1) // 3 + 1,
                    d.month, d.day, (d.weekday() + 1) % 7))
        d += dt.timedelta(days=1)
    return out


def add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    y += d.year
    m += 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))
