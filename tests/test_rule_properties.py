"""Cleansing rules on generated rows against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.functions import parse_int_date, repair_amount, repair_price

money = st.one_of(st.none(), st.sampled_from([0.0, -5.0, 2.5]),
                  st.integers(-50, 500).map(float))
quantity = st.one_of(st.none(), st.integers(-2, 9))
int_dates = st.one_of(st.none(), st.sampled_from([0, 1234, 20230229, 20240229, 99991231, -20240101]),
                      st.integers(19000101, 20301231))


def amount_rule(a, q, p):
    expected = None if q is None or p is None else q * abs(p)
    bad = a is None or a <= 0 or (expected is not None and a != expected)
    return expected if bad else a


def price_rule(a, q, p):
    if p is None or p <= 0:
        return None if a is None or not q else a / q
    return p


def date_rule(v):
    if v is None or not 10_000_000 <= v <= 99_999_999:
        return None
    s = str(v)
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(money, quantity, money, int_dates), min_size=1, max_size=60))
def test_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "a double, q int, p double, d int")
    got = df.select("a", "q", "p", "d", repair_amount("a", "q", "p").alias("amount"),
                    repair_price("a", "q", "p").alias("price"),
                    parse_int_date("d").alias("date")).collect()
    for r in got:
        assert r["amount"] == amount_rule(r["a"], r["q"], r["p"]), r
        assert r["price"] == price_rule(r["a"], r["q"], r["p"]), r
        assert r["date"] == date_rule(r["d"]), r


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(0, 10**9), st.floats(0, 1e7, allow_nan=False).map(lambda x: round(x, 2))),
                min_size=1, max_size=40),
       st.sampled_from(["", " ", "  "]))
def test_grouped_numbers_parse_back(spark, values, pad):
    from starforge.functions import parse_grouped_number

    texts = [(f"{pad}{v:,}{pad}",) for v in values] + [("n/a",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string")
           .select(parse_grouped_number("t")).collect()]
    assert got[:len(values)] == [float(v) for v in values]
    assert got[len(values):] == [None, None, None]
