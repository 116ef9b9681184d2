"""Texts a few edits apart, against comparing all with all."""

import random
from datetime import date

from pyspark.sql import functions as F

from starforge.operators.spelling import near_texts
from starforge.plans.warehouse.matching import country_spelling_candidates, match_accounts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_texts_miss_no_pair(spark):
    chance = random.Random(3)
    texts = ["".join(chance.choices("abc", k=chance.randint(0, 12))) for _ in range(150)]
    df = spark.createDataFrame([*enumerate(texts), (999, None)], "id int, text string")
    for allowed in (lambda n: n // 5, lambda n: 2):
        found = near_texts(df, "id", "text", lambda n: F.floor(n / 5) if allowed(3) == 0 else F.lit(2)).collect()
        wanted = {(i, j): distance(a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)
                  if i < j and distance(a, b) <= allowed(min(len(a), len(b)))}
        assert {tuple(sorted((r.one, r.other))): r.edits for r in found} == wanted and len(found) == len(wanted)


def test_accounts_of_one_person(spark):
    day = date(1980, 5, 1)  # persons are made up
    rows = [("1", day, "Anna", "Müller"), ("2", day, "ANNA", "MULLER"), ("3", date(1980, 5, 2), "Anna", "Müller"),
            ("4", day, "Bob", "Stone"), ("5", None, "Anna", "Müller"), ("6", day, "Anna", "")]
    pairs = match_accounts(spark.createDataFrame(rows, "account string, birthdate date, first_name string, "
                                                       "last_name string")).collect()
    assert [tuple(r) for r in pairs] == [("1", "2", day, 1)]


def test_country_spellings(spark):
    counts = {"Germany": 9, "Germny": 1, "de": 2, "Austria": 5, "Australia": 5, "Austri": 1, "United State": 1,
              "France": 3, "france": 3, "Unknown": 4}
    rows = [(country,) for country, count in counts.items() for _ in range(count)]
    found = {r.country: (r.location_rows, r.proposed_country, r.edits) for r in
             country_spelling_candidates(spark.createDataFrame(rows, "CNTRY string")).collect()}
    assert found == {"Germany": (9, None, None), "Germny": (1, "Germany", 1), "de": (2, "Germany", 0),
                     "Austria": (5, None, None), "Australia": (5, None, None), "Austri": (1, "Austria", 1),
                     "United State": (1, "United States", 1), "France": (3, None, None), "france": (3, "France", 0)}
