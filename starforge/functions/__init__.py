"""Column-level functions used by the cleansing rules and reports."""

from starforge.functions.cleansing import (
    COUNTRY_SYNONYMS,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    UNKNOWN,
    _col,
    band_values,
    category_id,
    decode_codes,
    decode_synonyms,
    gross_amount,
    net_amount,
    normalize_values,
    null_after,
    parse_grouped_number,
    parse_int_date,
    prefer_source,
    product_number,
    ratio,
    remove_separator,
    repair_amount,
    repair_price,
    round_half_up,
    strip_prefix,
    trim_spaces,
    utc_date,
    utc_instant,
)

__all__ = [
    "COUNTRY_SYNONYMS",
    "GENDER_CODES",
    "GENDER_SYNONYMS",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "UNKNOWN",
    "_col",
    "band_values",
    "category_id",
    "decode_codes",
    "decode_synonyms",
    "gross_amount",
    "net_amount",
    "normalize_values",
    "null_after",
    "parse_grouped_number",
    "parse_int_date",
    "prefer_source",
    "product_number",
    "ratio",
    "remove_separator",
    "repair_amount",
    "repair_price",
    "round_half_up",
    "strip_prefix",
    "trim_spaces",
    "utc_date",
    "utc_instant",
]
