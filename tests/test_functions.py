"""Tests for column expressions and the column name and data type helpers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from mergeproof.errors import SchemaError
from mergeproof.functions.amounts import sum_amounts, parse_amount
from mergeproof.functions.conditions import all_matching_labels, first_matching_label
from mergeproof.functions.names import (
    require_columns,
    build_select_list,
    string_literal,
)
from mergeproof.functions.text import ascii_upper, classify_difference
from mergeproof.functions.types import checksum_sql, common_type
from tests.support import to_multiset, table


def test_parse_amount_returns_decimal_or_null():
    expected = {
        "1255": Decimal("1255"),
        "1,255.5": Decimal("1255.5"),
        " 00125.05 ": Decimal("125.05"),
        ", -3": Decimal("-3"),
        "9" * 16: Decimal("9" * 16),
        **dict.fromkeys(
            ["9" * 17, "NIL", "", "1.", ".5", "1.234", "+1", "1e3", "1\n", "١", None]
        ),
    }
    df = table("text string", *zip(expected))
    assert dict(df.select("text", parse_amount(F.col("text"))).collect()) == expected


def test_sum_amounts_does_not_overflow_or_return_null():
    max_amount = "9" * 16 + ".99"
    df = table(
        "g int, amount decimal(18,2)", (1, max_amount), (1, max_amount), (2, None)
    )
    totals_df = df.groupBy("g").agg(sum_amounts(F.col("amount")))
    assert dict(totals_df.collect()) == {1: 2 * Decimal(max_amount), 2: 0}


def test_classify_difference_returns_first_matching_kind():
    # The corrupted strings are synthetic test data.
    cases = [
        (None, "  ", "blank"),
        ("a", None, "lost"),
        (None, "a", "unexpected"),
        ("a b", " ab", "spacing"),
        ("a b", "AB", "case"),
        ("abc", "", "cut"),
        ("Zoë 😀", "Zo? ?", "encoding"),
        ("é", "É", "value"),
        ("a\tb", "ab", "value"),
    ]
    df = table("expected string, actual string, kind string", *cases)
    kind = classify_difference(F.col("expected"), F.col("actual"))
    assert to_multiset(df.withColumn("kind", kind)) == to_multiset(cases)


def test_ascii_upper_preserves_non_ascii_letters():
    assert (
        table("t string", ("aéßz",)).select(ascii_upper(F.col("t"))).first()[0]
        == "AéßZ"
    )


def test_labels_treat_null_condition_as_false():
    conditions = {"positive": "n > 0", "odd": F.col("n") % 2 == 1}
    labelled_df = table("n int", (1,), (2,), (None,)).select(
        first_matching_label(conditions, otherwise="other"),
        all_matching_labels(conditions),
    )
    assert to_multiset(labelled_df) == to_multiset(
        [("positive", "positive,odd"), ("positive",) * 2, ("other", "")]
    )


def test_string_literal_round_trips_through_sql_parser(spark):
    text = "it's a \\n, not a \n"
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text


def test_build_select_list_preserves_column_order():
    assert build_select_list(["a", "B"], {"c": "2", "A": "1"}) == [
        "1 AS `A`",
        "`B`",
        "2 AS `c`",
    ]


def test_require_columns_reports_all_missing_columns():
    with pytest.raises(SchemaError, match="accounts has no column b, c"):
        require_columns(["A"], ["a", "b", "c"], "accounts")


@pytest.mark.parametrize(
    "left, right, common",
    [
        (IntegerType(), LongType(), LongType()),
        (LongType(), DecimalType(5, 2), DecimalType(21, 2)),
        (DecimalType(38, 0), DecimalType(5, 2), StringType()),
        (FloatType(), IntegerType(), DoubleType()),
        (DateType(), TimestampNTZType(), TimestampNTZType()),
        (StringType(), IntegerType(), StringType()),
    ],
)
def test_common_type(left, right, common):
    assert common_type(left, right) == common_type(right, left) == common


def test_checksum_distinguishes_null_positions_and_column_boundaries():
    df = table(
        "a string, b string, c array<int>",
        ("x", None, None),
        (None, "x", None),
        ("x", "", None),
        ("ab", "c", None),
        ("a", "bc", None),
        (None, None, [1, None]),
        (None, None, [None, 1]),
    )
    checksum = checksum_sql({field.name: field.dataType for field in df.schema})
    assert len(to_multiset(df.selectExpr(checksum))) == 7
