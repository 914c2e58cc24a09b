import numpy as np
import pandas as pd
import pytest
from keepwell.queries.features import approx_active_subscribers, approx_usage_quantiles
from keepwell.queries.monitoring import approx_roc_auc, evaluate_batch_runs
from tests.builders import sorted_rows


@pytest.fixture(scope="module")
def usage(medium_dir):
    logs_pdf = pd.read_parquet(
        f"{medium_dir}/user_logs.parquet", dtype_backend="numpy_nullable"
    )
    date_strings = logs_pdf.log_date.astype("string")
    dates = pd.to_datetime(
        date_strings.where(date_strings.str.len() == 8),
        format="%Y%m%d",
        errors="coerce",
    )
    return logs_pdf.assign(
        day=dates, total_secs=logs_pdf.total_secs.astype(float)
    ).dropna(subset="day")


def assert_is_quantile(value, values, quantile, rank_error):
    assert value in values
    assert (values < value).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= value).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_active_subscribers_are_close_to_exact_counts(spark, medium_dir, usage):
    valid_pdf = usage.dropna(subset="msno")
    estimates = sorted_rows(approx_active_subscribers(spark, medium_dir))
    assert [day for day, *_ in estimates] == sorted(set(valid_pdf.day.dt.date))
    for day, row_count, daily_active, rolling_active in estimates:
        days_ago = (pd.Timestamp(day) - valid_pdf.day).dt.days
        assert row_count == (days_ago == 0).sum()
        assert daily_active == pytest.approx(
            valid_pdf.msno[days_ago == 0].nunique(), rel=0.03, abs=1
        )
        assert rolling_active == pytest.approx(
            valid_pdf.msno[days_ago.between(0, 29)].nunique(), rel=0.03, abs=1
        )


def test_approx_usage_quantiles_are_within_rank_error(spark, medium_dir, usage):
    valid_pdf = usage.dropna(subset="total_secs")
    seconds_by_month = {
        month: group.total_secs.to_numpy()
        for month, group in valid_pdf.groupby(valid_pdf.day.dt.strftime("%Y-%m"))
    }
    quantiles = sorted_rows(approx_usage_quantiles(spark, medium_dir))
    assert len(quantiles) == 8 * len(seconds_by_month)
    for month, per_mille, row_count, seconds in quantiles:
        assert row_count == len(seconds_by_month[month])
        assert_is_quantile(seconds, seconds_by_month[month], per_mille / 1000, 0.0005)


def test_batch_run_approx_auc_is_close_to_exact_auc(spark, medium_dir):
    exact_metrics = sorted_rows(evaluate_batch_runs(spark, medium_dir).drop("log_loss"))
    assert sorted_rows(approx_roc_auc(spark, medium_dir)) == [
        (*run, pytest.approx(auc, abs=0.0024)) for *run, auc in exact_metrics
    ]
