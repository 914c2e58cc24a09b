from datetime import date

import pytest
from pyspark.sql import functions as F
from keepwell.operators.features import (
    ActivityTables,
    build_features,
    check_row_count,
    build_feature_groups,
    build_features_as_of,
)
from keepwell.operators.inputs import (
    drop_constant_columns,
    input_names,
    build_model_inputs,
    screen_feature_columns,
)
from keepwell.operators.members import build_member_features
from keepwell.operators.payments import (
    clean_transactions,
    order_transactions,
    transaction_features,
)
from keepwell.operators.usage import merge_usage_partials, usage_features
from keepwell.queries.features import build_features_sampled_usage
from keepwell.schemas import (
    FEATURES,
    LABELS,
    MEMBERS,
    PAYMENT_FEATURES,
    PAYMENTS,
    USAGE_FEATURES,
    USER_LOGS,
)
from keepwell.settings import FeatureDates
from tests.builders import make_df, sorted_rows
from tests.compare import assert_tables_equal

DATES = FeatureDates()


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, LABELS, [("a", 0), ("b", 1), ("c", 0), ("d", 1), ("e", 0)])


@pytest.fixture(scope="module")
def activity(spark):
    members = [
        ("a", 1, 18, "male", 7, 20170301),
        ("b", 1, 150, None, 9, 20170231),
        ("c", None, -5, "", 3, 20170410),
        ("e", 1, None, None, 4, 20160331),
        ("A", 2, 40, "female", 3, 20100101),
    ]
    payments = [
        (1, "a", 30, 149, 149, 1, 20170301, 20170331, 0),
        (2, "a", 30, 149, 99, 0, 20170301, 20170301, 1),
        (3, "a", 30, 149, 10, 1, 20170301, 20170228, 0),
        (4, "a", 90, 300, 301, 1, 20170101, 20170401, 0),
        (5, "b", 30, 149, 149, 1, 20170201, 20170303, 0),
        (6, "b", 7, 35, None, 1, 20170405, 20170412, 0),
        (7, "c", 30, 149, 149, 1, 20171301, 20180101, 0),
        (8, "e", 30, 149, 149, 1, 20170301, 99991231, 0),
        (9, None, 30, 149, 149, 1, 20170301, 20170331, 0),
        (10, "a ", None, None, None, None, 20170301, 20170331, None),
        (11, "c", 30, 149, 149, 1, None, 20180101, 0),
    ]
    usage = [
        ("a", 20161130, 500.0),
        ("a", 20161201, 100000.0),
        ("a", 20170228, -5.0),
        ("a", 20170301, 21600.0),
        ("a", 20170230, 7.0),
        ("b", 20170405, 60.0),
        ("b", 20170405, 60.0),
        ("c", 20170310, None),
        ("c", 20170311, float("nan")),
        ("e", 20170115, 40.0),
        ("z", 20170310, 9.0),
        (None, 20170310, 9.0),
    ]
    logs = [(key, day, 1, 1, 1, 1, 1, None, seconds) for key, day, seconds in usage]
    return ActivityTables(
        make_df(spark, MEMBERS, members),
        make_df(spark, PAYMENTS, payments),
        make_df(spark, USER_LOGS, logs),
    )


@pytest.fixture(scope="module")
def features(labels, activity):
    return build_features(labels, activity).cache()


def test_feature_table_matches_schema(spark, features):
    assert features.dtypes == make_df(spark, FEATURES, []).dtypes


def test_member_columns(features):
    columns = (
        "msno",
        "city",
        "bd",
        "gender",
        "registration_init_time",
        "tenure_days",
        "age_group",
    )
    assert sorted_rows(features, *columns) == [
        ("a", 1, 18, "male", date(2017, 3, 1), 30, "0-18"),
        ("b", 1, 100, "unknown", None, 0, "51+"),
        ("c", 0, 0, "", date(2017, 4, 10), -10, None),
        ("d", 0, 0, None, None, 0, None),
        ("e", 1, 0, "unknown", date(2016, 3, 31), 365, None),
    ]


def test_payment_columns(features):
    assert sorted_rows(features, *PAYMENT_FEATURES.names) == [
        ("a", 0, 1, 30, 99, 1, 1, 0.5, 200, 400, 2, 89),
        ("b", 1, 0, 7, 0, 0, 0, 1, 149, 149, 2, 58),
        *((key, *[0] * 11) for key in "cde"),
    ]


def test_usage_columns(features):
    columns = (
        "msno",
        "num_25_sum",
        "num_unq_sum",
        "total_secs_sum",
        "recent_total_secs",
        "recent_secs_ratio",
    )
    assert sorted_rows(features, *columns) == [
        ("a", 3, 0, 108000, 21600, 0.2),
        ("b", 2, 0, 120, 120, 1),
        ("c", 2, 0, 0, 0, 0),
        ("d", 0, 0, 0, 0, 0),
        ("e", 1, 0, 40, 0, 0),
    ]


def test_age_group_upper_bounds_are_inclusive(spark):
    expected_groups = {
        0: None,
        1: "0-18",
        18: "0-18",
        19: "19-35",
        35: "19-35",
        36: "36-50",
        50: "36-50",
        51: "51+",
        999: "51+",
    }
    members_df = make_df(
        spark, MEMBERS, [{"city": age, "bd": age} for age in expected_groups]
    )
    assert (
        dict(
            sorted_rows(
                build_member_features(members_df, DATES.cutoff), "city", "age_group"
            )
        )
        == expected_groups
    )


def test_all_null_payment_values_yield_null_averages_and_zero_sums(activity):
    result_df = transaction_features(activity.payments, DATES.cutoff).filter(
        F.col("msno") == "a "
    )
    assert sorted_rows(result_df) == [
        ("a ", None, None, None, None, 0, 0, None, None, 0, 1, 30)
    ]


def test_discount_does_not_overflow_on_extreme_amounts(spark):
    payment_df = make_df(
        spark, PAYMENTS, [(1, "a", 30, 2**31 - 1, -(2**31), 1, 20170301, 20170331, 0)]
    )
    assert sorted_rows(
        clean_transactions(payment_df), "discount_amount", "has_discount"
    ) == [(2**32 - 1, 1)]


def test_order_transactions_assigns_sequence_number_and_status(activity, many_tasks):
    assert sorted_rows(
        order_transactions(activity.payments), "src_seq", "history_no", "status"
    ) == [
        (1, 2, "superseded"),
        (2, 3, "kept"),
        (3, 4, "after_expiry"),
        (4, 1, "kept"),
        (5, 1, "kept"),
        (6, 2, "kept"),
        (7, 1, "invalid_date"),
        (8, 1, "invalid_date"),
        (9, None, "no_key"),
        (10, 1, "kept"),
        (11, 2, "invalid_date"),
    ]


def test_merged_usage_partials_match_full_aggregation(activity):
    is_before_march = F.col("log_date") < 20170301
    partials = (
        usage_features(activity.user_logs.filter(predicate), DATES)
        for predicate in (is_before_march, ~is_before_march)
    )
    assert_tables_equal(
        merge_usage_partials(*partials), usage_features(activity.user_logs, DATES)
    )


def test_extra_numeric_columns_pass_through_as_model_inputs(labels, activity):
    members_df = activity.members.withColumns(
        {"devices": F.lit(2), "nickname": F.lit("x")}
    )
    features_df = build_features(labels, activity._replace(members=members_df))
    assert set(input_names(features_df)) & {"devices", "nickname"} == {"devices"}
    assert dict(sorted_rows(features_df, "msno", "devices")) == {
        "a": 2,
        "b": 2,
        "c": 2,
        "d": 0,
        "e": 2,
    }


def test_point_in_time_features_exclude_activity_after_cutoff(labels, activity):
    dates_by_cutoff = {
        cutoff: FeatureDates.ending_on(cutoff)
        for cutoff in (date(2017, 2, 28), date(2017, 3, 1))
    }
    snapshots_df = build_features_as_of(labels, activity, dates_by_cutoff)
    for cutoff, dates in dates_by_cutoff.items():
        cutoff_int = int(f"{cutoff:%Y%m%d}")
        activity_as_of = activity._replace(
            payments=activity.payments.filter(F.col("transaction_date") <= cutoff_int),
            user_logs=activity.user_logs.filter(F.col("log_date") <= cutoff_int),
        )
        assert_tables_equal(
            snapshots_df.filter(F.col("as_of") == cutoff).drop("as_of"),
            build_features(labels, activity_as_of, dates),
        )


def test_usage_sampling_only_zeroes_usage_of_unsampled_users(
    spark, medium_dir, medium_features
):
    sampled_df = build_features_sampled_usage(spark, medium_dir)
    assert sampled_df.filter("in_sample").count() == 150
    masked_columns = {
        name: F.when(F.col("in_sample"), F.col(name)).otherwise(0)
        for name in USAGE_FEATURES.names[1:]
    }
    assert_tables_equal(
        sampled_df,
        medium_features.join(
            sampled_df.select("msno", "in_sample"), "msno"
        ).withColumns(masked_columns),
    )


def test_age_group_encoding_is_fixed_with_nulls_last(features):
    assert dict(sorted_rows(build_model_inputs(features), "msno", "age_group")) == {
        "a": 0,
        "b": 3,
        "c": 4,
        "d": 4,
        "e": 4,
    }


def test_constant_columns_are_excluded_from_model_inputs(features):
    missing_age_df = features.filter("msno IN ('c', 'd', 'e')")
    screening_df = screen_feature_columns(missing_age_df)
    selected_columns = [
        name
        for _, name in sorted_rows(
            screening_df.filter("verdict = 'input'"), "input_no", "column_name"
        )
    ]
    assert selected_columns[:3] == ["city", "registered_via", "tenure_days"]
    assert selected_columns == input_names(drop_constant_columns(missing_age_df))
    assert sorted_rows(
        screening_df.filter("column_name IN ('age_group', 'bd', 'gender')")
    ) == [
        ("age_group", "constant", None, None, None),
        ("bd", "constant", None, 0, 0),
        ("gender", "dropped", None, None, None),
    ]
