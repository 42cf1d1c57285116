import pytest

from scoreloom.llm.calibration import calibrate

SURE, UNSURE = "array(9D, 0D)", "array(1.5D, 0D)"


def held_out(spark, n_right, n_wrong):
    """Build a held-out set of predictions.

    Most are high-confidence and correct. The low-confidence remainder has ``n_right`` correct
    and ``n_wrong`` incorrect predictions.
    """
    n_low_confidence = n_right + n_wrong
    return spark.range(100 * n_low_confidence).selectExpr(
        f"IF(id < {n_low_confidence}, {UNSURE}, {SURE}) AS logits",
        f"int(id < {n_wrong}) AS label",
    )


@pytest.mark.parametrize(
    "n_right, n_wrong, is_accepted", [(5, 5, True), (500, 500, False), (800, 200, True)]
)
def test_threshold_increases_only_for_statistically_significant_loss(
    spark, n_right, n_wrong, is_accepted
):
    calibration = calibrate(held_out(spark, n_right, n_wrong), error_cost=1.5)
    high_confidence, low_confidence = (
        spark.range(1).selectExpr(*map(calibration.confidence, (SURE, UNSURE))).first()
    )
    assert high_confidence >= calibration.threshold and low_confidence > 0.6
    assert (low_confidence >= calibration.threshold) == is_accepted


def test_empty_input_uses_break_even_threshold(spark):
    calibration = calibrate(held_out(spark, 0, 0), error_cost=3)
    assert (calibration.temperature, calibration.threshold) == (1, 0.75)
