import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from keepwell.queries import scoring
from tests import brute_force
from tests.builders import leaf, random_features, random_model, sorted_rows, split

FEATURE_NAMES = ("bd", "age_group", "city", "avg_paid", "total_paid", "trans_count")


@pytest.fixture(scope="module")
def model():
    return random_model(11, FEATURE_NAMES)


@pytest.fixture(scope="module")
def features(spark, model):
    return random_features(spark, 11, model.feature_names, 40)


@pytest.fixture(scope="module")
def exact(features, model):
    return {
        row.msno: brute_force.shapley_values(model, row.asDict())
        for row in features.collect()
    }


def sort_by_abs_impact(impacts):
    return sorted(impacts, key=lambda name: -round(abs(impacts[name]), 12))


def build_full_tree(rng, depth):
    if not depth:
        return leaf(rng.choice([0.0, rng.uniform(-1, 1)]), rng.randint(1, 200))
    feature = rng.choice(FEATURE_NAMES)
    condition = (0, rng.randint(1, 4)) if feature == "age_group" else rng.randint(0, 3)
    return split(
        feature,
        condition,
        build_full_tree(rng, depth - 1),
        build_full_tree(rng, depth - 1),
    )


def test_saved_model_impacts_and_base_value_sum_to_log_odds(spark, small_dir):
    totals = (
        scoring.feature_impacts(spark, small_dir)
        .groupBy("msno")
        .agg(F.max("base_value") + F.sum("impact"))
    )
    features, model = scoring.features_and_model(spark, small_dir)
    expected = {
        row.msno: brute_force.log_odds(model, row.asDict())
        for row in features.collect()
    }
    assert dict(sorted_rows(totals)) == pytest.approx(expected, abs=1e-10)
