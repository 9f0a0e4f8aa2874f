from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.helpers import create_arrow_df, rows_of
from vaultloom.functions.times import utc_day
from vaultloom.model import Field
from vaultloom.operators.staging import cast_fields

PARSEABLE_VALUES = {
    "INTEGER": {
        "007": 7,
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    },
    "FLOAT": {"8": 8.0, " -8.250": -8.25, "1" * 22: float("1" * 22)},
    "NUMERIC": {
        "04": Decimal(4),
        "0.0000000005": Decimal("1e-9"),
        "-0.0000000005": Decimal("-1e-9"),
        "0." + "3" * 60: Decimal("0.333333333"),
        "9" * 29: Decimal("9" * 29),
    },
    "DATE": {"2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
    "TIMESTAMP": {
        "2021": datetime(2021, 1, 1, tzinfo=UTC),
        " 2022-06": datetime(2022, 6, 1, tzinfo=UTC),
        "2022-06-05": datetime(2022, 6, 5, tzinfo=UTC),
        "2024-03-10 02:30:00.25  ": datetime(2024, 3, 10, 2, 30, 0, 250_000, UTC),
    },
    "BOOL": {"True": True, " false": False},
}
UNPARSEABLE_VALUES = {
    "INTEGER": ["3.0", "$500", "9223372036854775808", "\t7", "7\n", "٧", "1 2"],
    "FLOAT": ["7,5", "1e3", ".5", "5.", "NaN", "inf", "1d"],
    "NUMERIC": ["N/A", "1" + "0" * 29, "9" * 29 + ".9999999995", "1" * 50],
    "DATE": ["2023-02-30", "2024-1-5", "0000-01-01", "2024-01", "2024-01-05 10:00:00"],
    "TIMESTAMP": [
        "2021     x",
        "0000",
        "2024-13",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00.1234567",
    ],
    "BOOL": ["yes", "1"],
}


@pytest.mark.parametrize("declared", PARSEABLE_VALUES)
def test_cast_fields_parses_only_supported_formats(spark, declared):
    expected = {
        raw: (value, 0)
        for raw, value in {**PARSEABLE_VALUES[declared], None: None}.items()
    }
    expected |= {raw: (None, 1) for raw in ["", "  ", *UNPARSEABLE_VALUES[declared]]}
    source_df = create_arrow_df(
        spark, [(raw, raw) for raw in expected], "raw STRING, cell STRING"
    )
    typed_df = cast_fields(
        source_df, [Field("cell", declared)], count_unreadable="unreadable"
    )
    assert {raw: (value, count) for raw, value, count in rows_of(typed_df)} == expected


def test_date_and_timestamp_columns_are_cast_in_utc(spark):
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 7)
    utc_ts = naive_ts.replace(tzinfo=UTC)
    schema = "a TIMESTAMP_NTZ, b DATE, c TIMESTAMP"
    source_df = create_arrow_df(spark, [(naive_ts, naive_ts.date(), utc_ts)], schema)
    typed_df = cast_fields(
        source_df,
        [Field("a", "TIMESTAMP"), Field("b", "TIMESTAMP"), Field("c", "DATE")],
    )
    assert rows_of(typed_df) == [
        (utc_ts, datetime(2024, 3, 10, tzinfo=UTC), date(2024, 3, 10))
    ]


def test_utc_day_floors_pre_epoch_timestamps(spark):
    source_df = create_arrow_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)], "at TIMESTAMP"
    )
    assert rows_of(source_df, utc_day("at")) == [(date(1969, 12, 31),)]
