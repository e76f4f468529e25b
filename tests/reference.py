"""Plain-Python restatements of the rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np

MALFORMED = "url_params_row"
PROMOTED = ("source", "traffic_source_param", "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def clean(s):
    if s is None:
        return None
    t = java_trim(s)
    return None if t in ("", "[]", "null") else t


def parse_query(q):
    """(params, malformed) of query text."""
    if q is None or len(java_trim(q)) <= 1:
        return None, False
    pieces = q.split("?")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if pieces:
        entries = [java_trim(e) for e in pieces[-1].split("&")]
        pairs = [e.split("=") for e in entries]
        keys = [p[0] for p in pairs]
        if all(len(p) == 2 for p in pairs) and len(set(keys)) == len(keys):
            return dict(pairs), False
    return {MALFORMED: q}, True


def leftover_json(params):
    if params is None:
        return None
    rest = {k: v for k, v in params.items() if k not in PROMOTED}
    return json.dumps(dict(sorted(rest.items(), key=lambda kv: [ord(c) for c in kv[0]])), separators=(",", ":"),
                      ensure_ascii=False)


def url_query(u):
    if u is None or "?" not in u:
        return None
    return u.split("?")[1] if u.count("?") >= 1 else None


def url_path(u):
    if u is None:
        return None
    i = u.rfind(".com")
    return "" if i < 0 else u[i + 4:]


def section(path, client="any"):
    s = None if path is None else path.split("/")

    def part(i):
        return None if s is None or i >= len(s) else s[i]

    if clean(part(0)) is not None:
        return None
    p1, p2, p3 = part(1), part(2), part(3)
    if p1 == "account":
        v = p2
    elif p1 == "marketplace" and p2 is not None and re.fullmatch(r"[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*", p2.split("-")[0]) and p3 is not None:
        v = "marketplace:" + p3
    elif p1 == "alpha-picks" and p2 is not None:
        v = "alpha-picks:" + p2
    elif p1 == "https:":
        v = part(4)
    elif path == "/":
        v = "home"
    elif path is None and client is not None and client.startswith("Mobile Apps"):
        v = "home"
    else:
        v = p1
    return clean(v)


INTEGER_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def to_integral(v, kind="bigint"):
    lo, hi = RANGES[kind]
    if v is None:
        return None
    if isinstance(v, bool):
        v = int(v)
    if isinstance(v, str):
        t = java_trim(v)
        if not INTEGER_TEXT.fullmatch(t):
            return None
        sign = -1 if t.startswith("-") else 1
        digits = t.lstrip("+-").split(".")[0] or "0"
        n = sign * int(digits)
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        n = int(v)
    else:
        n = int(v)
    return n if lo <= n <= hi else None


def to_float32(v):
    if v is None:
        return None
    if isinstance(v, str):
        try:
            return float(np.float32(float(java_trim(v))))
        except ValueError:
            return None
    return float(np.float32(v))


def parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def decode_csv_line(line):
    """(id, agent, malformed) of one CSV line."""
    bad = (None, None, True)
    if "," not in line:
        return bad
    head, rest = line.split(",", 1)
    if not re.fullmatch(r"-?[0-9]+", head):
        return bad
    ident = int(head)
    if not -(2**63) <= ident < 2**63:
        return bad
    if rest.startswith('"'):
        buf, i = [], 1
        while i < len(rest):
            c = rest[i]
            if c == '"':
                if i + 1 < len(rest) and rest[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                return (ident, "".join(buf), False) if i == len(rest) - 1 else bad
            buf.append(c)
            i += 1
        return bad
    if '"' in rest or "," in rest:
        return bad
    return ident, (rest or None), False


def agent_family(ua):
    if ua is None:
        return "other"
    if re.match(r"demo-.*-wrapper", ua, re.S):
        return "app"
    if "com.example.webwrapper" in ua:
        return "web_wrapper"
    if re.search(r"Demo.*App", ua, re.S):
        return "legacy_app"
    return "other"


def family_fields(ua):
    fam = agent_family(ua)
    keys = ["agent_name", "agent_version", "agent_name_version", "agent_name_version_major",
            "operating_system_name", "operating_system_version", "operating_system_version_major"]
    empty = dict.fromkeys(keys)
    if fam == "other":
        return fam, empty
    t = ua.split(" ")
    while t and t[-1] == "":
        t.pop()
    need = {"web_wrapper": 6, "legacy_app": 11}.get(fam, 2 if t and t[0].startswith("demo-android-wrapper") else 1)
    if len(t) < need:
        return fam, empty
    osv_major = None
    if fam == "legacy_app":
        name, version = t[10].split("/")[-1], t[9].split("/")[-1]
        raw = t[6].split("/")[0]
        os_name = {"ios": "iOS", "android": "Android"}.get(raw.lower(), raw)
        os_version = t[6].split("/")[-1]
        osv_major = os_version
    else:
        name = t[0].split("/")[0].lower()
        version = t[0].split("/")[-1].split("(")[0]
        if fam == "web_wrapper":
            os_name, os_version = t[3], t[5].split(";")[0]
        elif t[0].startswith("demo-android-wrapper"):
            os_name = t[1].split("(")[-1].split(";")[0]
            os_version = t[-1].split(")")[0]
        else:
            os_name = t[-1].split("/")[0]
            os_version = t[-1].split("/")[-1].split(")")[0]
    vals = [name, version, f"{name} {version}", f"{name} {version}", os_name, os_version, osv_major]
    return fam, {k: ("Unknown" if v == "??" else v) for k, v in zip(keys, vals)}
