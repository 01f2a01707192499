import numpy as np
import pyarrow as pa
import pytest
from visitcast.evaluation import thresholds


@pytest.fixture
def scored(spark):
    def create_scores_df(probabilities, labels):
        columns = {
            "appointment_id": range(len(labels)),
            "probability": probabilities,
            "label": labels,
        }
        return spark.createDataFrame(pa.table(columns))

    return create_scores_df


def test_tied_savings_select_lowest_threshold(scored):
    # Calling the five lowest-scored patients breaks even: four false positives offset one true positive.
    sweep_df = thresholds.sweep_thresholds(
        scored([0.2] * 5 + [0.9] * 3, [0, 0, 0, 0, 1, 1, 1, 1]), []
    )
    best = {
        row.strategy: row for row in thresholds.best_thresholds(sweep_df, []).collect()
    }
    assert (best["call"].step, best["call"].savings) == (0, pytest.approx(0.3))
    assert (best["double_booking"].step, best["double_booking"].savings) == (20, 0.75)


def test_best_thresholds_supports_custom_strategy(scored):
    letter_strategy = thresholds.Strategy(
        "letter", fn_cost=10, fp_cost=1.5, tp_cost=6.5, tn_cost=0.25
    )
    sweep_df = thresholds.sweep_thresholds(scored([0.1, 0.5, 0.5], [0, 0, 1]), [])
    best = thresholds.best_thresholds(sweep_df, [], [letter_strategy]).first()
    assert (best.step, best.savings) == (10, pytest.approx((10 - 8.25) / 10))
