"""Classification metrics, all derived from one aggregation of the nine confusion matrix counts per group."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame

from safetylake.domain import SEVERITIES
from safetylake.functions.numbers import round_half_even, ratio, ratio_or_zero
from safetylake.functions.sql import literal, named_columns, explode_structs, struct
from safetylake.model.splits import HELD_OUT_SPLITS
from safetylake.operators.frames import collect_expected_groups, collect_summary

METRIC_DECIMALS = 5

_KSI, _NOT_KSI = SEVERITIES[:2], SEVERITIES[2:]


def _confusion_cell_name(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}".lower()


_CONFUSION_CELLS = {
    _confusion_cell_name(
        actual, predicted
    ): f"count_if(severity = {code} AND predicted_severity = '{predicted}')"
    for code, actual in enumerate(SEVERITIES, start=1)
    for predicted in SEVERITIES
}


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _count_expr(
    truths: Iterable[str] = SEVERITIES, predictions: Iterable[str] = SEVERITIES
) -> str:
    return _sum_expr(
        _confusion_cell_name(actual, predicted)
        for actual in truths
        for predicted in predictions
    )


def _class_metric_exprs(label: str) -> dict[str, str]:
    true_positives = _confusion_cell_name(label, label)
    support = _count_expr(truths=[label])
    predicted = _count_expr(predictions=[label])
    return {
        "precision": ratio_or_zero(true_positives, predicted),
        "recall": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(f"2 * {true_positives}", f"{support} + {predicted}"),
    }


def _metric_exprs() -> dict[str, str]:
    class_scores = {label: _class_metric_exprs(label) for label in SEVERITIES}
    support = {label: _count_expr(truths=[label]) for label in SEVERITIES}
    ksi_fnr = ratio(_count_expr(_KSI, _NOT_KSI), _count_expr(_KSI))
    metrics = {
        "macro_f1": f"{_sum_expr(scores['f1'] for scores in class_scores.values())} / {len(SEVERITIES)}",
        "weighted_f1": ratio(
            _sum_expr(
                f"{class_scores[label]['f1']} * {support[label]}"
                for label in SEVERITIES
            ),
            _count_expr(),
        ),
        "accuracy": ratio(
            _sum_expr(_confusion_cell_name(label, label) for label in SEVERITIES),
            _count_expr(),
        ),
        "balanced_accuracy": ratio(
            _sum_expr(scores["recall"] for scores in class_scores.values()),
            _sum_expr(f"int({n} > 0)" for n in support.values()),
        ),
        "ksi_false_negative_rate": ksi_fnr,
        "ksi_recall": f"1 - {ksi_fnr}",
        **{
            f"{metric}_{label.lower()}": expr
            for label, scores in class_scores.items()
            for metric, expr in scores.items()
        },
    }
    return {
        name: round_half_even(expr, METRIC_DECIMALS) for name, expr in metrics.items()
    }


def _group_columns(counts_df: DataFrame) -> list[str]:
    return [name for name in counts_df.columns if name not in _CONFUSION_CELLS]


def confusion_counts(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``severity`` and ``predicted_severity`` pairs per group, as input to the metric functions below."""
    return scored_df.groupBy(*group_cols).agg(*named_columns(**_CONFUSION_CELLS))


def held_out_counts(scored_df: DataFrame, *, allow_empty: bool = False) -> DataFrame:
    """Return validation and test confusion counts. An empty ``split`` raises, or is zero-filled if ``allow_empty``."""
    return collect_expected_groups(
        confusion_counts(scored_df, "split"),
        "split",
        HELD_OUT_SPLITS,
        fill=0 if allow_empty else None,
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return predicted class counts and support per group and true class, including classes with no rows."""
    row_structs = (
        struct(
            true_class=literal(actual),
            **{
                f"pred_{predicted.lower()}": _confusion_cell_name(actual, predicted)
                for predicted in SEVERITIES
            },
            support=_count_expr(truths=[actual]),
        )
        for actual in SEVERITIES
    )
    return counts_df.selectExpr(
        *_group_columns(counts_df), explode_structs(row_structs)
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per group and class. A metric with a zero denominator is 0."""
    row_structs = (
        struct(
            true_class=literal(label),
            **{
                metric: round_half_even(expr, METRIC_DECIMALS)
                for metric, expr in _class_metric_exprs(label).items()
            },
            support=_count_expr(truths=[label]),
        )
        for label in SEVERITIES
    )
    return counts_df.selectExpr(
        *_group_columns(counts_df), explode_structs(row_structs)
    )


def model_card(counts_df: DataFrame) -> DataFrame:
    """Return 15 metric columns per group.

    The KSI false-negative rate is the proportion of fatal or serious collisions predicted as slight.
    """
    return counts_df.select(
        *_group_columns(counts_df), *named_columns(**_metric_exprs())
    )


def compute_overall_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the model card metrics across all scored rows."""
    return model_card(confusion_counts(scored_df)).first().asDict()


def collect_metrics_by_group(
    counts_df: DataFrame, group_col: str
) -> dict[Any, dict[str, float | None]]:
    """Collect the model card metrics, keyed by a low-cardinality column such as split or version."""
    return {
        metrics.pop(group_col): metrics
        for metrics in collect_summary(model_card(counts_df))
    }


def summarize_evaluation(counts_df: DataFrame) -> dict[str, Any]:
    """Collect the metrics, confusion matrix and class report from a model's :func:`held_out_counts`."""
    return {
        "metrics": collect_metrics_by_group(counts_df, "split"),
        "confusion_matrix": collect_summary(confusion_matrix(counts_df)),
        "class_report": collect_summary(class_report(counts_df)),
    }


def metric_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot the model card to one (metric, metric_value) row per group and metric."""
    return model_card(counts_df).unpivot(
        _group_columns(counts_df), None, "metric", "metric_value"
    )
