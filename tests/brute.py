"""Plain-Python versions of the cleaning, tokenising, tracking and scoring rules.

Written straight from the rules, row by row, with no Spark, so the Spark
queries can be compared with them on small tables.
"""

from __future__ import annotations

import html.entities
import json
import re
import unicodedata
from datetime import datetime, timezone

import regex

ENTITY_ORDER = (
    "Aacute aacute Acirc acirc Agrave agrave Aring aring Atilde atilde Auml auml AElig aelig "
    "Eacute eacute Ecirc ecirc Egrave egrave Euml euml ETH eth "
    "Iacute iacute Icirc icirc Igrave igrave Iuml iuml "
    "Oacute oacute Ocirc ocirc Ograve ograve Oslash oslash Otilde otilde Ouml ouml "
    "Uacute uacute Ucirc ucirc Ugrave ugrave Uuml uuml Ccedil ccedil Ntilde ntilde "
    "lt gt amp quot reg copy Yacute yacute THORN thorn szlig nbsp").split()


def decode(s):
    if s is None:
        return None
    for name in ENTITY_ORDER:
        rep = {"quot": "", "nbsp": " "}.get(name, chr(html.entities.name2codepoint.get(name, 0)))
        s = s.replace(f"&{name};", rep)
    return s


def strip_control(s):
    return None if s is None else regex.sub(r"\p{C}", "", s)


def strip_markup(s):
    if s is None:
        return None
    return re.sub(r"<[^>]*>", "", re.sub(r"<a [^>]+>[^<]*</a>", "", s))


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if ord(c) < 128)


def clean(s):
    if s is None:
        return None
    return fold(strip_markup(strip_control(decode(s)))).lower()


def tokens(s):
    return [] if s is None else re.findall(r"[a-z']{3,}", s.lower())


def track_tokens(s):
    return set(re.findall(r"[#@]?\w+", fold(s).lower(), flags=re.ASCII))


def watch_terms(lines):
    joined = "".join(line for _, line in sorted(lines))
    pieces = joined.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def tracked(text, terms):
    if text is None:
        return False
    toks = track_tokens(text)
    for term in terms:
        words = [w for w in fold(term).lower().split(" ") if w]
        if not words:
            continue
        ok = True
        for w in words:
            variants = {w} if w[0] in "#@" else {w, "#" + w, "@" + w}
            if not (variants & toks):
                ok = False
                break
        if ok:
            return True
    return False


def parse_feed_time(s):
    if not s or not re.match(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ", s):
        return None
    try:
        return datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y").astimezone(timezone.utc)
    except ValueError:
        return None


def sentiment_rows(statuses, terms, stops, polarity, affect):
    """Scored word rows as tuples (id, palavra, neg, pos, val, aro, dt, hour, batch_ms)."""
    pol, aff = {}, {}
    for w, n, p in polarity:
        if w is not None:
            pol.setdefault(w, []).append((n, p))
    for w, v, a in affect:
        if w is not None:
            aff.setdefault(w, []).append((v, a))
    stopset = {w.lower() for w in stops if w is not None}
    out = []
    for row in statuses:
        user = row["user"] or {}
        if user.get("lang") != "pt" or not tracked(row["text"], terms):
            continue
        ts = parse_feed_time(row["created_at"])
        buckets = (None, None, None) if ts is None else (
            ts.date(), ts.hour,
            int(ts.replace(second=0, microsecond=0).timestamp() * 1000))
        for tok in tokens(clean(row["text"])):
            if tok in stopset:
                continue
            for n, p in pol.get(tok, [(None, None)]):
                for v, a in aff.get(tok, [(None, None)]):
                    out.append((row["id"], tok, n, p, v, a, *buckets))
    return out


def message_kind(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return "corrupt"
    if isinstance(obj, dict):
        if "created_at" in obj:
            return "status"
        for k in ("delete", "limit", "scrub_geo", "warning", "disconnect"):
            if k in obj:
                return k
    return "unknown"


def zigzag_varint(n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)
