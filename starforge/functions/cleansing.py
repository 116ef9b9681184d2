"""Column expressions behind the cleansing and reporting rules.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation; none needs a Python UDF.  NULL handling follows SQL
three-valued logic on purpose: a comparison with NULL is not true, so the
``otherwise`` branch of a ``when`` keeps the original value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the CRM feeds: code -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Tour"}
# Gender spellings of the ERP demographics feed: label -> accepted spellings.
GENDER_SYNONYMS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# Country spellings normalized in the ERP location feed: label -> spellings.
COUNTRY_SYNONYMS = {"Germany": ("DE",), "United States": ("US", "USA")}
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs and inner spaces stay)."""
    return F.trim(_col(c))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and map a code to its label; anything else, NULL included, is ``default``."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == code, label) if out is None else out.when(key == code, label))
    return out.otherwise(default)


def decode_synonyms(c: Column | str, groups: Mapping[str, Sequence[str]],
                    default: str = UNKNOWN) -> Column:
    """Like ``decode_codes`` with several accepted spellings per label."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for label, spellings in groups.items():
        cond = key.isin(list(spellings))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def normalize_values(c: Column | str, groups: Mapping[str, Sequence[str]],
                     blank: str = UNKNOWN) -> Column:
    """Trim, map listed spellings (case-sensitive), turn blank/NULL into ``blank``, pass others."""
    t = F.trim(_col(c))
    out = None
    for label, spellings in groups.items():
        cond = t.isin(list(spellings))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    out = out.when(t.isNull() | (t == ""), blank)
    return out.otherwise(t)


def category_id(c: Column | str, width: int = 5) -> Column:
    """First ``width`` characters of a composite product key, '-' turned into '_'."""
    return F.replace(F.substring(_col(c), 1, width), F.lit("-"), F.lit("_"))


def product_number(c: Column | str, width: int = 5) -> Column:
    """The composite product key after the category id and its separator (may be empty)."""
    return F.substr(_col(c), F.lit(width + 2))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def parse_int_date(c: Column | str) -> Column:
    """An integer yyyyMMdd as a DATE; 0, NULL, not 8 digits or impossible dates give NULL.

    For an integer, "exactly 8 digits" is the range 10000000-99999999.
    """
    c = _col(c)
    return F.when(c.between(10_000_000, 99_999_999), F.try_to_date(c.cast("string"), "yyyyMMdd"))


def null_after(c: Column | str, today: date) -> Column:
    """NULL for a date after ``today``; earlier dates have no lower bound."""
    c = _col(c)
    return F.when(c <= F.lit(today), c)


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: ``qty * |price|`` when missing, not positive or inconsistent, else kept."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    expected = qty * F.abs(price)
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return F.when(bad, expected).otherwise(amount)


def repair_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: the raw ``amount / qty`` when missing or not positive (NULL for qty 0)."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    bad = price.isNull() | (price <= 0)
    return F.when(bad, F.try_divide(amount, qty)).otherwise(price)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is ``unknown`` or NULL, then ``fallback``, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def gross_amount(price: Column | str, qty: Column | str) -> Column:
    return _col(price) * _col(qty)


def net_amount(price: Column | str, qty: Column | str, discount_pct: Column | str) -> Column:
    """Line total after a percent discount, unrounded; NULL when any input is NULL."""
    return _col(price) * _col(qty) * (F.lit(1.0) - _col(discount_pct) / F.lit(100.0))


def parse_grouped_number(c: Column | str) -> Column:
    """Decimal text with thousands separators as a DOUBLE; any other text gives NULL.

    A cast alone would also read names of special values, type suffixes and hexadecimal.
    """
    cleaned = F.regexp_replace(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")),
                               r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  cleaned.try_cast("double"))


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale``; NULL when either is NULL or the denominator is 0."""
    r = F.try_divide(_col(num), F.nullif(_col(den), F.lit(0)))
    return r if scale == 1.0 else r * F.lit(scale)


def band_values(c: Column | str, bands: Sequence[tuple[Column, str]]) -> Column:
    """First matching (condition, label) pair; no match, NULL included, stays NULL."""
    out = None
    for cond, label in bands:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero; the result stays a DOUBLE."""
    return F.round(_col(c), scale).cast("double")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(value: datetime) -> Column:
    """A timestamp literal for an aware ``datetime`` (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
