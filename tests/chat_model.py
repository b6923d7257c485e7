"""A plain-Python model of chat-record decoding, used to check the Spark jobs."""

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?$")
FIELDS = {"sender", "recipient", "message", "sentAt"}


def _reject_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(value):
    """(message dict, None) when the value decodes, else (None, reason)."""
    if value is None:
        return None, "null value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid UTF-8"
    try:
        doc = json.loads(text, object_pairs_hook=_reject_dupes)
    except ValueError:
        return None, "malformed JSON"
    if not isinstance(doc, dict) or set(doc) - FIELDS:
        return None, "shape"
    for f in ("sender", "recipient", "message"):
        if f in doc and doc[f] is not None and not isinstance(doc[f], str):
            return None, "shape"
    sa = doc.get("sentAt")
    if sa is None:
        sent = None
    elif isinstance(sa, list):
        if not (5 <= len(sa) <= 7) or not all(isinstance(x, int) and not isinstance(x, bool) for x in sa):
            return None, "sentAt"
        y, mo, d, h, mi = sa[:5]
        s = sa[5] if len(sa) > 5 else 0
        n = sa[6] if len(sa) > 6 else 0
        if not (0 <= s <= 59 and 0 <= n <= 999_999_999):
            return None, "sentAt"
        try:
            sent = dt.datetime(y, mo, d, h, mi, s, n // 1000)
        except ValueError:
            return None, "sentAt"
    elif isinstance(sa, str):
        m = ISO.match(sa)
        if not m:
            return None, "sentAt"
        y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
        s = int(m.group(6) or 0)
        frac = (m.group(7) or "").ljust(9, "0")
        try:
            sent = dt.datetime(y, mo, d, h, mi, s, int(frac) // 1000)
        except ValueError:
            return None, "sentAt"
    else:
        return None, "shape"
    return {
        "sender": doc.get("sender"), "recipient": doc.get("recipient"),
        "sent_at": sent, "message": doc.get("message"),
    }, None
