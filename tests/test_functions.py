"""Name parsing and derived flags on hand-built edge rows."""

from __future__ import annotations

from tabforge.functions import (
    family_bucket,
    family_size,
    mother_flag,
    raw_title,
    strip_spaces,
    surname,
    title_group,
)

# Made-up names covering the parsing edge cases.
NAMES = [
    ("Doe, Mr. John", "Doe", "Mr", "Mr"),
    ("van der Berg, the Countess. of X", "van der Berg", "theCountess", "Lady"),
    ("Roe, Prof. Ann", "Roe", "Prof", None),
    ("NoComma", "NoComma", None, None),
    ("Poe, Mr John", "Poe", "MrJohn", None),
    ("Loe, Jr., Mr. A", "Loe", "Jr", None),
    ("Tab,\tMr. B", "Tab", "\tMr", None),
    ("  Pad , Miss. C  ", "Pad", "Miss", "Miss"),
    ("MR, MR. D", "MR", "MR", None),
    (None, None, None, None),
]


def test_name_parsing(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "name string")
    got = df.select(surname("name"), raw_title("name"), title_group("name")).collect()
    assert [tuple(r) for r in got] == [(s, t, g) for _, s, t, g in NAMES]


def test_strip_spaces_keeps_other_whitespace(spark):
    df = spark.createDataFrame([("a b\tc d  e",), (None,)], "name string")
    assert [r[0] for r in df.select(strip_spaces("name")).collect()] == ["ab\tc de", None]


def test_flags_at_boundaries(spark):
    rows = [
        ("female", 18.0, 0, 1, "False", 2, "No_Family"),
        ("female", 18.5, 1, 1, "True", 3, "Family"),
        ("female", 30.0, 0, 0, "False", 1, "No_Family"),
        ("male", 40.0, 0, 2, "False", 3, "Family"),
        ("female", None, None, 1, "False", None, "No_Family"),
        ("Female", 40.0, 0, 1, "False", 2, "No_Family"),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "sex string, age double, sibsp int, parch int")
    got = df.select(
        mother_flag("sex", "age", "parch"), family_size("sibsp", "parch"), family_bucket(family_size("sibsp", "parch"))
    ).collect()
    assert [tuple(r) for r in got] == [r[4:] for r in rows]
