"""Column rules: amounts, integers, dates, codes, texts and vectors."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from civicspark.functions.dates import parse_compact_date, parse_iso_timestamp
from civicspark.functions.numbers import parse_digit_int, parse_eu_amount, parse_plain_amount, parse_plain_id
from civicspark.functions.text import clean_code, clean_text, combine_text, split_first_line, strip_ws


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_eu_amounts(spark):
    cases = {
        "1.234,56": Decimal("1234.56"), "1234.56": Decimal("123456.00"), "-1.000": Decimal("-1000.00"),
        "0,005": Decimal("0.01"), ",5": Decimal("0.50"), "1e3": Decimal("1000.00"),
        " 7,5 ": Decimal("7.50"), "1,2,3": None, "12 €": None, "-": None, "n/d": None,
        "NA": None, "null": None, "": None, None: None, "NaN": None, "1e30": None,
    }
    got = one_col(spark, list(cases), parse_eu_amount)
    assert got == list(cases.values())


def test_plain_numbers_and_ids(spark):
    assert one_col(spark, ["12.5", "1.234,5", "abc", " 3 "], parse_plain_amount) == [
        Decimal("12.5000000000"), None, None, Decimal("3.0000000000")]
    assert one_col(spark, ["-5", "+5", "07", "5.0", "x"], parse_plain_id) == [-5, 5, 7, None, None]


def test_plain_amounts_are_exact_or_null(spark):
    """Up to ten decimals, however they are written."""
    from decimal import Decimal
    texts = ["0.1234567891", "0.12345678915", "1.50000000000000", "1e-10", "1e-11", "1200e-12", "12.5E-10", "12.5e1", "-.5",
             "+5.", "0e-99", "0.000000000000", "1e17", "1e18", "1e99999999999", "100", "."]

    def expected(text):
        try:
            value = Decimal(text)
        except ArithmeticError:
            return None
        fits = not value or abs(value.adjusted()) < 18 and value == round(value, 10)
        return round(value, 10) if fits else None

    assert one_col(spark, texts, parse_plain_amount) == [expected(t) for t in texts]


def test_white_space_is_stripped_without_patterns(spark):
    """As Python strips it. Patterns took most of the time of long loads."""
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [w + "ñ" + w + "b\n" + w for w in spaces] + ["".join(spaces), "", "\u200bx\u200b", "a \n", None]
    assert one_col(spark, texts, strip_ws) == [t and t.strip() for t in texts]
    assert one_col(spark, [' "" 23" ', '"0"1"\n', '"'], clean_code) == ["023", '0"1', ""]
    plan = spark.range(1).select(strip_ws(F.col("id").cast("string")))._jdf.queryExecution().toString()
    assert "regexp" not in plan


def test_digit_ints(spark):
    assert one_col(spark, ["2023", "2023-24", "a", None, "99999999999"], parse_digit_int) == [
        2023, 202324, None, None, None]


def test_compact_dates(spark):
    got = one_col(spark, ["20230115", "20230230", "2023-01-15", "2023011", None], parse_compact_date)
    assert got == [dt.date(2023, 1, 15), None, None, None, None]


def test_iso_timestamps(spark):
    got = one_col(spark, ["2024-03-05", "2024-03-05T10:20:30", "2024-03-05 10:20:30",
                          "2024-03-05T10:20:30.5", "2024-03-05T10:20:60", "05/03/2024"], parse_iso_timestamp)
    assert got[0] == dt.datetime(2024, 3, 5, 0, 0)
    assert got[1] == got[2] == dt.datetime(2024, 3, 5, 10, 20, 30)
    assert got[3:] == [None, None, None]


def test_codes_and_text(spark):
    assert one_col(spark, ['  "23" ', "23", "023", "0023", None, " x "], clean_code) == [
        "023", "023", "023", "0023", "", "x"]
    assert one_col(spark, [None, "　a b\t"], clean_text) == ["", "a b"]


def test_combine_and_split(spark):
    df = spark.createDataFrame([("Obra", " fondos "), (None, "solo"), ("", None)], "a string, b string")
    assert [r[0] for r in df.select(combine_text("a", "b")).collect()] == ["Obra\nfondos", "solo", ""]
    docs = spark.createDataFrame([("Asunto\nDetalle\nmás",), ("sin salto",), (None,)], "t string")
    subject, description = split_first_line(F.col("t"))
    rows = docs.select(subject, description).collect()
    assert rows[0][0] == "Asunto" and rows[0][1] == "Detalle\nmás"
    assert rows[1][0] == "sin salto"
