"""A plain-Python statement of the play parsing rules, used to check the Spark version."""

from __future__ import annotations

import decimal
import json
import re

FIELDS = ["song_id", "user_id", "timestamp", "song_name", "artist"]
_SHAPE = re.compile(r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$")


def _reject_constant(name):
    raise ValueError(name)


def _millis(value) -> int:
    if value is None or isinstance(value, (bool, dict, list)):
        return 0
    text = repr(value) if isinstance(value, float) else str(value)
    try:
        number = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return 0
    if not number.is_finite():
        return 0
    whole = int(number)
    return whole if -(2**63) <= whole < 2**63 else 0


def _text(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse(value: str | None):
    """Return (reason, play): reason is None for a play, else 'malformed' or 'missing_field'."""
    if value is None or not _SHAPE.match(value):
        return "malformed", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(f not in obj for f in FIELDS):
        return "missing_field", None
    return None, {f: (_millis(obj[f]) if f == "timestamp" else _text(obj[f])) for f in FIELDS}
