"""Confusion counts, rates and money cost as aggregate Columns.

A pair is flagged when its score reaches the threshold. Cells count
(label, flagged) = (1,1) TP, (0,1) FP, (0,0) TN, (1,0) FN; other labels fall
in no cell but still count as pairs. Rates round to 4 decimals, money to 2
after summing; Spark's round is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.config import COST_PER_REVIEW

METRIC_COLUMNS = (
    "TP", "FP", "TN", "FN", "precision", "recall", "false_positive_rate",
    "false_negative_rate", "fraud_rate", "alert_rate", "expected_loss_usd",
    "review_cost_usd", "total_cost_usd",
)

NO_PAIRS_ERROR = "No matching data between features and scoring"


def cell_aggregates(score: Column, label: Column, amount: Column, threshold: Column) -> dict[str, Column]:
    """Aggregate expressions for one threshold: TP, FP, TN, FN and missed-fraud loss."""
    flag = score >= threshold
    pos = label == F.lit(1)
    neg = label == F.lit(0)
    return {
        "TP": F.count_if(pos & flag),
        "FP": F.count_if(neg & flag),
        "TN": F.count_if(neg & ~flag),
        "FN": F.count_if(pos & ~flag),
        "_loss": F.coalesce(F.sum(F.when(pos & ~flag, amount)), F.lit(0.0)),
    }


def _ratio4(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.round(num / den, 4)).otherwise(F.lit(0.0))


def _metric_exprs(pairs: Column) -> dict[str, Column]:
    tp, fp, tn, fn, loss = (F.col(c) for c in ("TP", "FP", "TN", "FN", "_loss"))
    review = fp.cast("double") * F.lit(COST_PER_REVIEW)
    return {
        "TP": tp, "FP": fp, "TN": tn, "FN": fn,
        "precision": _ratio4(tp, tp + fp),
        "recall": _ratio4(tp, tp + fn),
        "false_positive_rate": _ratio4(fp, fp + tn),
        "false_negative_rate": _ratio4(fn, fn + tp),
        "fraud_rate": _ratio4(tp + fn, pairs),
        "alert_rate": _ratio4(tp + fp, pairs),
        "expected_loss_usd": F.round(loss, 2),
        "review_cost_usd": F.round(review, 2),
        "total_cost_usd": F.round(loss + review, 2),
    }


def metric_columns(pairs: Column | None = None) -> list[Column]:
    """Final metric Columns from TP, FP, TN, FN, _loss and the pair count (default column _pairs)."""
    return [c.alias(k) for k, c in _metric_exprs(F.col("_pairs") if pairs is None else pairs).items()]


def null_metric_columns(has_pairs: Column) -> list[Column]:
    """Metric Columns that are null when there are no pairs."""
    return [F.when(has_pairs, c).alias(k) for k, c in _metric_exprs(F.col("_pairs")).items()]
