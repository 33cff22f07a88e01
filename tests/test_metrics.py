import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from panelcast.models.evaluation import Confusion
from panelcast.operators.metrics import classification_metrics
from panelcast.runtime import create_small_dataframe

CONFUSION_COUNTS = {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 3, (2, 1): 3}


@pytest.fixture
def scored(spark):
    rows = [
        {"label": y, "prediction": p}
        for (y, p), n in CONFUSION_COUNTS.items()
        for _ in range(n)
    ]
    return create_small_dataframe(spark, rows, "label double, prediction double")


@pytest.mark.parametrize(
    ("name", "mllib_name", "value"),
    [
        ("f1", "f1", 0.418182),
        ("accuracy", "accuracy", 0.5),
        ("weighted_precision", "weightedPrecision", 0.371429),
        ("weighted_recall", "weightedRecall", 0.5),
    ],
)
def test_metrics_match_mllib_when_a_class_is_never_predicted(
    scored, name, mllib_name, value
):
    mllib_value = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
        scored
    )
    assert mllib_value == pytest.approx(value, abs=1e-6)
    assert classification_metrics(scored).first()[name] == pytest.approx(mllib_value)
    assert Confusion.of(scored, 4).summary()[name] == pytest.approx(mllib_value)


def test_metrics_support_custom_column_names_and_label_values(scored):
    renamed_df = scored.selectExpr("label + 7 AS seen", "prediction + 7 AS said")
    result = classification_metrics(renamed_df, label="seen", prediction="said").first()
    assert tuple(result) == pytest.approx(tuple(classification_metrics(scored).first()))


def test_metrics_are_none_for_empty_input(scored):
    confusion = Confusion.of(scored.limit(0), 2)
    assert (confusion.n_rows, confusion.accuracy, confusion.f1) == (0, None, None)
