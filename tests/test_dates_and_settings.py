from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage import Settings
from patronage.functions.dates import (
    elapsed_days,
    in_window,
    utc_midnight,
    ceil_to_utc_midnight,
    rolling_cutoffs,
    utc_date,
)
from patronage.models.tuning import Split, build_temporal_splits
from tests.shops import parse_utc
from tests.support import assert_rows_equal

DAY = date(2018, 8, 31)


def test_rolling_cutoffs_step_back_from_previous_cutoff():
    assert rolling_cutoffs(DAY, 4, 3) == [
        DAY,
        date(2018, 5, 31),
        date(2018, 2, 28),
        date(2017, 11, 28),
    ]
    assert rolling_cutoffs(DAY, 1, 3) == [DAY]


@given(
    st.dates(date(2000, 1, 1), date(2040, 1, 1)),
    st.integers(1, 14),
    st.integers(1, 400),
)
def test_training_label_window_ends_by_validation_cutoff(
    cutoff, step_months, horizon_days
):
    (split,) = build_temporal_splits([cutoff], step_months, horizon_days)
    assert (
        horizon_days
        <= (split.validation - split.train).days
        < horizon_days + 31 * step_months
    )


def test_default_training_cutoff_is_two_steps_before_holdout():
    assert build_temporal_splits([DAY], 3, 180) == [Split(date(2018, 2, 28), DAY)]


@pytest.mark.parametrize(
    ("instant", "days_before", "day", "closing", "inside"),
    [
        ("2018-08-30 01:00", 0, date(2018, 8, 30), "2018-08-31", False),
        ("2018-08-31 00:00", 0, DAY, "2018-08-31", False),
        ("2018-08-31 00:00:00.000001", -1, DAY, "2018-09-01", True),
        ("2019-02-27 00:00", -180, date(2019, 2, 27), "2019-02-27", True),
        ("2019-02-27 00:00:01", -181, date(2019, 2, 27), "2019-02-28", False),
    ],
)
def test_date_functions_use_utc(spark, instant, days_before, day, closing, inside):
    df = spark.range(1).select(F.lit(parse_utc(instant)).alias("t"))
    date_exprs = (
        elapsed_days("t", utc_midnight(DAY)),
        utc_date("t"),
        ceil_to_utc_midnight("t"),
        in_window("t", DAY, 0, 180),
    )
    assert_rows_equal(
        df.select(*date_exprs), [(days_before, day, parse_utc(closing), inside)]
    )


def test_score_date_defaults_to_today_unless_run_date_is_set():
    assert (datetime.now(UTC).date() - Settings().score_date).days in (0, -1)
    assert Settings(run_date=DAY).score_date == DAY


@pytest.mark.parametrize(
    "values", [{"splits": 0}, {"horizon_days": -1}, {"treated_fraction": 1.5}]
)
def test_rejects_out_of_range_settings(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)
