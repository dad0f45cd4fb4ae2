"""Reference implementations for parsing and normalizing field values."""

import re
import unicodedata
from datetime import date
from decimal import Decimal

import regex

from droveway.vocabulary import (
    COUNT_COLUMNS,
    COUNT_LABELS,
    SITE_TYPE_BY_LABEL,
    SPECIES_BY_LABEL,
)


def trim(value):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", value or "")


def text(value):
    value = trim(None if value is None else str(value))
    return None if value.lower() in ("", "nan", "none", "null") else value


def upper(value):
    return text(value) and text(value).upper()


def fold(value):
    if text(value) is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.lower().replace("\xa0", " "))
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def number(value):
    value = text(value) or ""
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        return Decimal(value) if Decimal(value).copy_abs() < 10**18 else None
    return None


def parse_integer(value):
    return None if number(value) is None else int(number(value))


def clean_id(value):
    value = text(value)
    if number(value) is None or not (value.endswith(".0") or "e" in value.lower()):
        return value
    fixed_point = format(number(value), "f") if number(value) else "0"
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point


def coordinate(value):
    value = re.sub("[ \xa0']", "", text(value) or "")
    decimal_separator = "," if value.rfind(",") > value.rfind(".") else "."
    parsed = number(
        value.replace("." if decimal_separator == "," else ",", "").replace(",", ".")
    )
    return None if parsed is None else float(parsed)


def parse_date_parts(year, month, day):
    parts = re.fullmatch(
        r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "-".join(map(trim, (year, month, day)))
    )
    try:
        return parts and date(*map(int, parts.groups()))
    except ValueError:
        return None


def parse_feed_date(value):
    for pattern, step in (
        (r"([0-9]+)-([0-9]+)-([0-9]+)", 1),
        (r"([0-9]+)/([0-9]+)/([0-9]+)", -1),
    ):
        if parts := re.fullmatch(pattern, text(value) or ""):
            return parse_date_parts(*parts.groups()[::step])
    return None


def file_year(file_name):
    return next(iter(re.findall("20[0-9][0-9]", file_name)), "unknown")


def site_type(value):
    return SITE_TYPE_BY_LABEL.get(upper(fold(value)), upper(fold(value)))


def species(value):
    return next(
        (
            name
            for label, name in SPECIES_BY_LABEL.items()
            if label in (fold(value) or "")
        ),
        fold(value),
    )


def herd(row):
    raw_counts = (
        row["own_counts"].items()
        if "own_counts" in row
        else zip(COUNT_LABELS, map(row.get, COUNT_COLUMNS))
    )
    amounts = ((label, parse_integer(raw_count)) for label, raw_count in raw_counts)
    return [
        {"label": label, "amount": amount}
        for label, amount in amounts
        if amount is not None and amount >= 0
    ]


def heads(movement):
    return sum(entry["amount"] or 0 for entry in movement["herd"] if entry)


def identifiers(site):
    pairs = (
        (entry["kind"], clean_id(entry["code"]))
        for entry in site.get("ext_ids") or []
        if entry
    )
    return {pair for pair in pairs if None not in pair}


def build_admin_lookup(admin_units, level):
    entries = sorted(
        (unit["admin_id"], parse_integer(unit["code"]))
        for unit in admin_units
        if unit["admin_level"] == level
    )
    return {code: admin_id for admin_id, code in entries if code is not None}
