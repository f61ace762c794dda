"""Plain-Python versions of the cell rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal, InvalidOperation

NA = {"#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
      "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]" + TIME + ")?")
US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[ T]" + TIME + ")?")


def cell(value):
    if value is None or value == "" or value in NA:
        return None
    return value


def rating(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e9") else None


def epoch_date(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    try:
        seconds = Decimal(t)
    except InvalidOperation:
        return None
    if abs(seconds) > Decimal("1e15"):
        return None
    days = int(seconds.to_integral_value(rounding=ROUND_FLOOR)) // 86400
    lo, hi = dt.date(1678, 1, 1), dt.date(2261, 12, 31)
    epoch = dt.date(1970, 1, 1)
    if not ((lo - epoch).days <= days <= (hi - epoch).days):
        return None
    return epoch + dt.timedelta(days=days)


def text_date(text):
    if text is None:
        return None
    t = text.strip()
    m = ISO.fullmatch(t)
    if m:
        y, mo, d = m.group(1), m.group(2), m.group(3)
    else:
        m = US.fullmatch(t)
        if not m:
            return None
        mo, d, y = m.group(1), m.group(2), m.group(3)
    try:
        return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None


def has_text(text) -> bool:
    return text is not None and text.strip() != ""
