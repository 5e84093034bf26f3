"""Test the parsing functions against Python's parsers. Inputs are synthetic, and many are deliberately malformed."""

import csv
import re
from datetime import datetime
from itertools import product

from pyspark.sql.functions import col, transform

from caseledger.functions.codes import normalize_district_id, parse_group_code
from caseledger.functions.parsing import (
    parse_date,
    parse_integer,
    split_semicolon_fields,
    unquote,
)
from tests import made_up


def apply_column_function(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_parse_integer_matches_python_int(spark):
    def parse_expected(text):
        if (
            text
            and re.fullmatch(" *[+-]?[0-9]+ *", text)
            and -(2**63) <= int(text) < 2**63
        ):
            return int(text)
        return None

    boundary_values = [
        str(sign * 2**63 + offset) for sign in (1, -1) for offset in (-1, 0)
    ]
    texts = [
        *generate_all_strings(" +-07.\t\x7fL\xa0", 4),
        *boundary_values,
        "0" * 40 + "5",
        *made_up.INVALID_INTEGERS,
    ]
    assert apply_column_function(spark, parse_integer, texts) == {
        text: parse_expected(text) for text in texts
    }


def test_parse_date_matches_strptime(spark):
    def parse_expected(text):
        try:
            return datetime.strptime(text[:10].replace(" ", "?"), "%Y/%m/%d").date()
        except (TypeError, ValueError):
            return None

    date_parts = product(
        [
            "2020",
            "2021",
            "0000",
            "0001",
            "1582",
            "9999",
            "202",
            "20200",
            " 2020",
            "+2020",
            "-2020",
        ],
        ["/1", "/02", "/10", "/13", "/0", "/001", "/", "-1"],
        ["/1", "/09", "/29", "/31", "/0", "/ 1", "/", "", "-1"],
        ["", " ", " 00:00:00", "T23:30:00+02", "5", "\n", "/1"],
    )
    texts = [*map("".join, date_parts), *made_up.INVALID_DATES]
    assert apply_column_function(spark, parse_date, texts) == {
        text: parse_expected(text) for text in texts
    }


def test_split_semicolon_fields_matches_csv_reader(spark):
    texts = [*generate_all_strings(';"a ', 6)[1:], '1;"' + '""x' * 20_000 + '";2']
    actual = apply_column_function(
        spark, lambda line: transform(split_semicolon_fields(line), unquote), texts
    )
    assert actual == {text: next(csv.reader([text], delimiter=";")) for text in texts}


def test_parse_group_code(spark):
    cases = [
        ("M", "A15-A34", "m15_34"),
        ("w", "60 bis 79", "w60_79"),
        ("W", "A15–A34", "w15_34"),
        ("D", "A80+", "d80_pl"),
        ("M", "A60+", "m80_pl"),
        ("M", "5-14", "m5_14"),
        (" M", "A00-A04", " m00_04"),
        ("", "A00-A04", "00_04"),
        ("M", "A35-A59 (2)", None),
        ("M", "A٣٥", None),
        ("M", "unbekannt", None),
        ("M", None, None),
        (None, "A80+", None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "sex string, age string")
    assert df.select("*", parse_group_code(col("sex"), col("age"))).collect() == cases


def test_normalize_district_id_merges_only_berlin_boroughs(spark):
    ids_df = spark.createDataFrame(
        [(10999,), (11000,), (11999,), (12000,), (None,)], "id bigint"
    )
    keys = [key for (key,) in ids_df.select(normalize_district_id(col("id"))).collect()]
    assert keys == [10999, 11000, 11000, 12000, None]
