"""Plain-Python file run over pandas frames: the slow, obvious version of the
Spark pipeline, used only to check it."""

from __future__ import annotations

import json
import re

import pandas as pd

from ledgerwash.functions import patterns as P
from ledgerwash.functions import rules as R

from .test_delimited import py_fields
from .test_rule_chains import FLOAT, py_text

INT = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?\d+[ \t\n\x0b\f\r]*\Z", re.ASCII)
MDY = re.compile(r"\d{1,2}/\d{1,2}/\d{4}", re.ASCII)
WS = re.compile(r"^\s+|\s+\Z")


def tokens(s):
    return [t.strip() for t in (s or "").split(",") if t.strip()]


def chain_fail(value, steps):
    """First failing step of (idx, rule) steps on one value, or None."""
    s, k = value, R.TEXT
    for idx, rule in steps:
        new_k, static = R.next_kind(k, rule)
        if static:
            return idx
        if rule == "make_to_decimal" and k == R.TEXT:
            if s is not None and not FLOAT.match(s):
                return idx
        elif k == R.TEXT and rule not in ("remove_column", "make_to_decimal"):
            s = py_text(rule, s)
        elif k == R.DOUBLE and rule in R.DOUBLE_TO_TEXT_RULES:
            s = None
        k = new_k
    return None


def date_ok(v):
    import datetime as dt
    if not MDY.fullmatch(v):
        return False
    try:
        dt.datetime.strptime(v, "%m/%d/%Y")
        return True
    except ValueError:
        return False


def numeric_ok(v):
    return bool(INT.match(v)) and -(2**63) <= int(v.strip()) < 2**63


class Catalog:
    def __init__(self, t: dict[str, pd.DataFrame]):
        self.clients = dict(zip(t["erp_clients"].client_id, t["erp_clients"].client_short))
        self.feeds = t["feeds"]
        self.maps = t["column_maps"]
        self.rc = t["ruleset_columns"]
        self.rules_by_id = dict(zip(t["transform_rules"].rule_id, t["transform_rules"].rule_name))
        self.uniq = dict(zip(t["rulesets"].ruleset_id, t["rulesets"].uniq_flds))

    def layout(self, settings_id):
        fm = self.maps[self.maps.settings_id == settings_id]
        return [(m.dest_column, m.source_column) for m in fm.sort_values(["ordinal", "detail_id"]).itertuples()]


def judge(cat: Catalog, feed, header, rows) -> tuple[int, str]:
    """Status and message of one unit: ``rows`` are lists of cell values bound to ``header``."""
    layout = cat.layout(feed.settings_id)
    dests = [d for d, _ in layout]
    records = []
    for vals in rows:
        cells = []
        for _, src in layout:
            if src == P.BLANK_SOURCE or src not in header:
                cells.append(None)
            else:
                i = header.index(src)
                cells.append(vals[i] if i < len(vals) else None)
        records.append(cells)
    rs = cat.rc[cat.rc.ruleset_id == feed.ruleset_id].sort_values(["ordinal", "rule_schema_id"])
    first = rs.drop_duplicates("column_name")
    ccy_default = any((first.column_name == "ccy1") & (first.column_length > 0)) and "ccy1" in dests

    def dval(cells, i):
        v = cells[i]
        return "USD" if v is None and ccy_default and dests[i] == "ccy1" else v

    errors = []
    key_names = tokens(cat.uniq.get(feed.ruleset_id))
    if key_names:
        keys = [tuple(c[dests.index(k)] if k in dests else None for k in key_names) for c in records]
        if len(keys) > len(set(keys)):
            errors.append({P.DUPLICATE_KEY: P.DUPLICATE_MESSAGE})
    for c in first.itertuples():
        if c.column_name not in dests:
            if str(c.column_type).lower() == "string":
                errors.append({f"{c.column_name}_": f"Invalid type for {c.column_name} expected string."})
            continue
        i = dests.index(c.column_name)
        n, t_ = c.column_name, str(c.column_type).lower()
        if c.required == 1 and any(r[i] is None or len(r[i]) == 0 for r in records):
            errors.append({n: f"{n} is required."})
        if c.column_length > 0 and any(dval(r, i) is not None and len(WS.sub("", dval(r, i))) > c.column_length for r in records):
            errors.append({f"{n}_length": f"{n} length greater than {c.column_length}"})
        vals = [dval(r, i) for r in records]
        if t_ == "currency" and any(v is not None and not FLOAT.match(v.replace("-", "").replace(",", "")) for v in vals):
            errors.append({f"{n}_": f"Invalid type for {n} expected float."})
        if t_ == "numeric" and any((c.required == 1) if v is None else not numeric_ok(v) for v in vals):
            errors.append({f"{n}_": f"Invalid type for {n} expected integer."})
        if t_ == "date" and any(v is not None and not date_ok(v) for v in vals):
            errors.append({f"{n}_": f"Invalid format for {n} expected MM/DD/YYYY."})
    if errors:
        return 400, json.dumps(errors)
    steps, idx, msgs = {}, 0, {}
    for r in rs.itertuples():
        for tok in tokens(r.rules):
            idx += 1
            rid = int(tok) if re.fullmatch(r"[+-]?\d+", tok) else None
            rule = cat.rules_by_id.get(rid, tok)
            steps.setdefault(r.column_name, []).append((idx, rule))
            msgs[idx] = f"Unable to apply the rule {rule} on column {r.column_name}"
    fails = []
    for col, st in steps.items():
        if col not in dests:
            fails.append(st[0][0])
            continue
        fails.append(chain_fail(None, st))
        for pos in [j for j, d in enumerate(dests) if d == col]:
            fails += [chain_fail(dval(r, pos), st) for r in records]
    fails = [f for f in fails if f is not None]
    if fails:
        return 400, msgs[min(fails)]
    return 200, P.SUCCESS_MESSAGE


def run_files(t: dict[str, pd.DataFrame]) -> dict[tuple, tuple]:
    cat = Catalog(t)
    out = {}
    for key, g in t["extract_lines"].groupby(["folder", "file_name", "arrived_at"], sort=False):
        folder, name, _ = key
        g = g.drop_duplicates("line_no").sort_values("line_no")
        cands = [f for f in cat.feeds.itertuples() if f.client_id in cat.clients and folder == "inbound/" + cat.clients[f.client_id]
                 and name.startswith(f.file_name_start) and name.endswith("." + f.file_name_format)]
        recs = [r for text in g.line_text for r in re.split(r"\r\n|\r|\n", text) if r]
        rows_in = max(len(recs) - 1, 0)
        if len(cands) != 1 or not cat.layout(cands[0].settings_id):
            out[key] = (None, 401, P.NO_CONFIG_MESSAGE, rows_in, 0)
            continue
        feed = cands[0]
        delim = P.DELIMITERS.get(feed.column_delimiter, "\t")
        header = py_fields(recs[0], delim)
        rows = [[None if v in P.NA_VALUES else v for v in py_fields(rec, delim)] for rec in recs[1:]]
        status, message = judge(cat, feed, header, rows)
        out[key] = (feed.settings_id, status, message, rows_in, rows_in if status == 200 else 0)
    return out


def json_text(v):
    from decimal import Decimal
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"))
    return v


def decode(filedata):
    """(header, rows) of a payload, or None when it is not a column-to-values object."""
    from decimal import Decimal
    try:
        o = json.loads(filedata, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    if not isinstance(o, dict) or not all(isinstance(v, (list, dict)) for v in o.values()):
        return None
    lens = {len(v) for v in o.values() if isinstance(v, list)}
    if len(lens) > 1:
        return None
    at = set(range(lens.pop() if lens else 0))
    at |= {int(k) for v in o.values() if isinstance(v, dict) for k in v if re.fullmatch(r"0|[1-9]\d*", k) and int(k) < 1 << 31}
    header = list(o)
    rows = []
    for i in sorted(at):
        rows.append([json_text((v[i] if i < len(v) else None) if isinstance(v, list) else v.get(str(i))) for v in o.values()])
    return header, rows


def run_payloads(t: dict[str, pd.DataFrame], run_stamp: str) -> dict[int, tuple]:
    cat = Catalog(t)
    codes = {r.dest_short: r for r in t["dest_types"].itertuples()}
    out = {}
    for r in t["api_requests"].drop_duplicates("request_id").itertuples():
        code = codes.get(r.type)
        dec = decode(r.filedata)
        rows_in = len(dec[1]) if dec else 0
        if code is None:
            out[r.request_id] = (None, 400, P.INVALID_TYPE_MESSAGE, None, rows_in)
            continue
        erp = 1 if pd.isna(r.erp_id) else r.erp_id
        elig = [f for f in cat.feeds.itertuples() if f.client_id == r.client_id and f.erp_id == erp and f.dest_file_id == code.dest_file_id]
        cands = [c for c in (f"{r.type}_{r.sid}_{r.cid}" if r.sid is not None and r.cid is not None else None,
                             f"{r.type}_{r.sid}" if r.sid is not None else None, r.type) if c is not None]
        feed = None
        for c in cands:
            hit = [f for f in elig if f.file_name_start == c]
            if hit:
                feed = hit[0] if len(hit) == 1 else None
                break
        if feed is None or not cat.layout(feed.settings_id):
            out[r.request_id] = (None, 401, P.NO_CONFIG_MESSAGE, None, rows_in)
            continue
        if dec is None:
            out[r.request_id] = (feed.settings_id, 400, P.INVALID_PAYLOAD_MESSAGE, None, rows_in)
            continue
        status, message = judge(cat, feed, dec[0], dec[1])
        name = f"{r.type or ''}_{r.sid or ''}_{r.cid or ''}_{run_stamp}.txt" if status == 200 else None
        out[r.request_id] = (feed.settings_id, status, message, name, rows_in)
    return out
