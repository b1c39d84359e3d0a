import pytest

from safetylake.domain import SEVERITIES
from safetylake.errors import InvalidInputError
from safetylake.model import metrics
from tests.support import rows


@pytest.fixture
def scored(table):
    """Return a factory that builds test-split predictions from a confusion matrix."""

    def make_predictions(*matrix: tuple[int, int, int]):
        cells = [
            (code, *cell)
            for code, row in enumerate(matrix, 1)
            for cell in zip(SEVERITIES, row, strict=True)
        ]
        counts_df = table("severity int, predicted_severity string, n int", cells)
        return counts_df.selectExpr(
            "severity",
            "predicted_severity",
            "explode(array_repeat('test', n)) AS split",
        )

    return make_predictions


def test_overall_metrics_match_hand_computed_values(scored):
    assert metrics.compute_overall_metrics(scored((1, 2, 1), (0, 4, 2), (1, 2, 7))) == {
        "macro_f1": 0.53492,
        "weighted_f1": 0.5881,
        "accuracy": 0.6,
        "balanced_accuracy": 0.53889,
        "ksi_false_negative_rate": 0.3,
        "ksi_recall": 0.7,
        "precision_fatal": 0.5,
        "recall_fatal": 0.25,
        "f1_fatal": 0.33333,
        "precision_serious": 0.5,
        "recall_serious": 0.66667,
        "f1_serious": 0.57143,
        "precision_slight": 0.7,
        "recall_slight": 0.7,
        "f1_slight": 0.7,
    }


def test_absent_classes_count_in_macro_f1_but_not_in_balanced_accuracy(scored):
    actual = metrics.compute_overall_metrics(scored((0, 0, 0), (0, 0, 0), (0, 0, 5)))
    assert (
        actual["macro_f1"],
        actual["balanced_accuracy"],
        actual["precision_fatal"],
    ) == (0.33333, 1, 0)
    assert actual["ksi_false_negative_rate"] is actual["ksi_recall"] is None


def test_empty_split_raises_unless_allow_empty_is_set(scored):
    test_only_df = scored((0, 1, 0), (0, 0, 0), (0, 0, 2))
    with pytest.raises(InvalidInputError, match="valid"):
        metrics.held_out_counts(test_only_df)
    counts = metrics.held_out_counts(test_only_df, allow_empty=True)
    matrix = rows(metrics.confusion_matrix(counts))
    assert matrix[::3] == [
        ("test", "Fatal", 0, 1, 0, 1),
        ("valid", "Fatal", 0, 0, 0, 0),
    ]
    assert ("test", "Slight", 1, 1, 1, 2) in rows(metrics.class_report(counts))
    assert metrics.metric_rows(counts).count() == 30
