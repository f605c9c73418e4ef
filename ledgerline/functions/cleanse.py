"""Cleansing rules for the silver layer, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces (tabs and other blanks stay)."""
    return F.trim(col_of(c))


def decode(c: Column | str, mapping: Mapping[str, Iterable[str] | str], default: str | None,
           *, trim: bool = True, upper: bool = True) -> Column:
    """Map coded values to labels.

    ``mapping`` sends each label to the code (or codes) that produce it; the
    value is upper-cased and/or trimmed first when asked.  Anything else,
    NULL included, becomes ``default``.
    """
    norm = col_of(c)
    if upper:
        norm = F.upper(norm)
    if trim:
        norm = F.trim(norm)
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = norm.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Code tables of the source systems (code -> label), as the silver layer decodes them.
MARITAL_STATUS = {"Married": "M", "Single": "S", "Divorced": "D", "Widowed": "W"}
CRM_GENDER = {"Male": "M", "Female": "F"}
PRODUCT_LINE = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
ERP_GENDER = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}
UNKNOWN = "Unknown"
# How the source system spelled an unrecognized ERP gender.
ERP_UNKNOWN_LITERAL = "Uknown"


def marital_status(c: Column | str) -> Column:
    """Upper-cased but not trimmed, so a padded code is unknown."""
    return decode(c, MARITAL_STATUS, UNKNOWN, trim=False)


def crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER, UNKNOWN)


def product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE, UNKNOWN)


def erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER, UNKNOWN)


def country_name(c: Column | str) -> Column:
    """Country codes to names, compared trimmed and case-sensitively.

    ``DE`` is Germany, ``US``/``USA`` the United States, blank or NULL is
    unknown; any other value passes through exactly as given.
    """
    raw = col_of(c)
    t = F.trim(raw)
    return (F.when(t == "DE", F.lit("Germany"))
            .when(t.isin("US", "USA"), F.lit("United States"))
            .when(raw.isNull() | (t == ""), F.lit(UNKNOWN))
            .otherwise(raw))


def int_to_date(c: Column | str) -> Column:
    """``yyyymmdd`` integer to date; NULL for 0, NULL, a wrong length or an impossible day.

    Pure integer arithmetic with an exact calendar check, then ``make_date``
    only for valid parts: much cheaper than parsing text, and it never
    raises under ANSI mode.
    """
    v = col_of(c).cast("long")
    y, m, d = (v / 10000).cast("int"), ((v / 100) % 100).cast("int"), (v % 100).cast("int")
    eight_digits = (v >= 10000000) & (v <= 99999999)
    month_ok = eight_digits & (m >= 1) & (m <= 12)
    days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when((d >= 1) & (d <= days), F.make_date(y, m, d)))


def iso_date_text(c: Column | str) -> Column:
    """The date a ``yyyy-mm-dd`` text spells once trimmed of spaces, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def strip_legacy_prefix(c: Column | str, marker: str = "NASA", drop: int = 3) -> Column:
    """Drop the first ``drop`` characters when the upper-cased id starts with ``marker``."""
    raw = col_of(c)
    return F.when(F.upper(raw).startswith(marker), F.substring(raw, drop + 1, 1 << 30)).otherwise(raw)


def remove_char(c: Column | str, char: str = "-") -> Column:
    return F.replace(col_of(c), F.lit(char), F.lit(""))


def category_id(prd_key: Column | str) -> Column:
    """Characters 1-5 of the product key with ``-`` written as ``_``."""
    return F.replace(F.substring(col_of(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column | str) -> Column:
    """The product key from character 7 on."""
    return F.substring(col_of(prd_key), 7, 1 << 30)


def repaired_sales(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Amount: quantity x |price| when missing, not positive or inconsistent with the raw values."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    bad = s.isNull() | (s <= 0) | F.coalesce(s != q * p, F.lit(False))
    return F.when(bad, q * F.abs(p)).otherwise(s)


def repaired_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: sales / quantity when missing or zero, |price| when negative."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    return (F.when(p.isNull() | (p == 0), F.try_divide(s, q.cast("double")))
            .when(p < 0, F.abs(p))
            .otherwise(p))


def repaired_quantity(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Units: sales / price rounded half to even when missing or not positive;
    NULL where that exceeds the int range."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    derived = F.bround(F.try_divide(s, p), 0).try_cast("int")
    return F.when(q.isNull() | (q <= 0), derived).otherwise(q)


def has_padding(c: Column | str) -> Column:
    """True where the value differs from itself trimmed; NULL for a NULL value,
    which a filter drops."""
    x = col_of(c)
    return x != F.trim(x)
