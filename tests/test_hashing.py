import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_arrow_df, md5, rows_of, values_of
from vaultloom.functions.floats import format_float
from vaultloom.functions.hashing import add_fingerprint, add_hashes
from vaultloom.functions.sql import literal

cell_strategy = st.none() | st.text(max_size=12)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(cell_strategy, cell_strategy, cell_strategy), min_size=1),
    st.text(max_size=3),
    st.text(max_size=4),
)
def test_hash_is_md5_of_concatenated_values(spark, rows, delimiter, null_token):
    source_df = create_arrow_df(spark, rows, "a STRING, b STRING, c STRING")
    hashed_df = add_hashes(
        source_df, {"h": ["c", "a", "b"]}, delimiter=delimiter, null_token=null_token
    )
    for a, b, c, digest in rows_of(hashed_df):
        assert digest == md5(
            delimiter.join(null_token if v is None else v for v in (c, a, b))
        )


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("BIGINT", {7: "7", -(2**63): "-9223372036854775808", None: "None"}),
        ("BOOLEAN", {True: "True", False: "False", None: "None"}),
        ("DOUBLE", {1.0: "1.0", 2.5e7: "25000000.0", None: "None"}),
        ("DECIMAL(38,9)", {Decimal(t): t for t in ("0", "40", "4.5", "-0.000000001")}),
        ("DECIMAL(10,0)", {Decimal(100): "100"}),
        ("DATE", {date(1, 2, 3): "0001-02-03"}),
        ("BINARY", {b"\x00\xff": "00FF"}),
        (
            "TIMESTAMP",
            {
                datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "2024-03-10 02:30:00.000000",
                datetime(
                    1969, 12, 31, 23, 59, 59, 120, UTC
                ): "1969-12-31 23:59:59.000120",
            },
        ),
        ("TIMESTAMP_NTZ", {datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000"}),
    ],
)
def test_each_type_is_hashed_as_its_canonical_string(spark, data_type, texts):
    source_df = create_arrow_df(
        spark, [(value,) for value in texts], f"value {data_type}"
    )
    hashes = dict(rows_of(add_fingerprint(source_df, "h")))
    assert hashes == {value: md5(text) for value, text in texts.items()}


def test_format_float_returns_shortest_round_trip_representation(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, math.inf, -math.inf, math.nan, 1e-4, 1e16, 1e23, 2e23, -1.5e-5]
    values += [2.0**power for power in range(-1074, 1024)]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(10_000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 38) for _ in range(20_000)]
    values += [
        float(f"{rng.randint(1, 999)}e{rng.randint(-30, 40)}") for _ in range(5_000)
    ]
    source_df = create_arrow_df(
        spark, [(repr(value), value) for value in values], "wanted STRING, x DOUBLE"
    )
    formatted_df = source_df.selectExpr("wanted", f"{format_float('x')} AS text")
    assert rows_of(formatted_df.where("NOT (wanted <=> text)")) == []


def test_empty_column_list_adds_no_hash_column(spark):
    assert add_hashes(spark.range(1), {"h": []}).columns == ["id"]
    assert add_fingerprint(spark.range(1), "h", []).columns == ["id"]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="nowhere"):
        add_hashes(spark.range(1), {"h": ["id", "nowhere"]})


def test_rejects_nested_type(spark):
    with pytest.raises(TypeError, match="array<bigint>"):
        add_fingerprint(spark.range(1).selectExpr("array(id) AS ids"), "h")


def test_supports_special_characters_in_column_names(spark):
    source_df = spark.range(1).selectExpr("'x' AS `a.b`", "'y' AS `se``lect`")
    assert values_of(add_fingerprint(source_df, "h"), "h") == [md5("x|y")]


def test_literal_escapes_sql_syntax_and_variable_substitution(spark):
    text = "it's \\n ${spark.app.name} \\u0041 % _\n"
    assert values_of(spark.range(1), literal(text)) == [text]
