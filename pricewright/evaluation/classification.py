"""Accuracy, weighted F1 and exact ROC AUC for multiple classifiers at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from pricewright.functions.numbers import finite_or_null
from pricewright.functions.sql import array, literal, quoted, stack_rows, total
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import add_running_totals
from pricewright.runtime import checkpoint_with_size


def classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    scores: Mapping[Any, str],
    n_rows: str = "1",
) -> DataFrame:
    """Compute n_rows, accuracy, f1, roc_aucs and roc_auc per group for rows with `label` and `prediction`.

    `scores` maps each class value to its score expression. `f1` is weighted by class support.
    `roc_aucs` lists each class's one-vs-rest AUC in the order of `scores`, null if the class has no
    positives or no negatives, and `roc_auc` is their macro average. `n_rows` is a SQL expression for
    each row's frequency weight.
    """
    metrics_df = join_lookup(
        _confusion_metrics(scored_df, group_cols, n_rows),
        checkpoint_with_size(_roc_auc_scores(scored_df, group_cols, scores, n_rows)),
        group_cols,
    )
    auc_exprs = [f"roc_aucs[{index}]" for index in range(len(scores))]
    return metrics_df.selectExpr(
        "*", f"{total(auc_exprs)} / {len(auc_exprs)} AS roc_auc"
    )


def _confusion_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], n_rows: str
) -> DataFrame:
    weight = f"bigint({n_rows})"
    count_rows = [
        ("label", weight, "0L", f"{weight} * int(label = prediction)"),
        ("prediction", "0L", weight, "0L"),
    ]
    stacked_df = scored_df.selectExpr(
        *quoted(group_cols),
        stack_rows(count_rows, ["class", "actual", "guessed", "hits"]),
    )
    counts_df = aggregate(
        stacked_df,
        [*group_cols, "class"],
        {name: f"sum({name})" for name in ("actual", "guessed", "hits")},
    )
    metric_exprs = {
        "n_rows": "sum(actual)",
        "accuracy": "sum(hits) / sum(actual)",
        "f1": "sum(2D * hits / (actual + guessed) * actual) / sum(actual)",
    }
    return aggregate(counts_df, group_cols, metric_exprs)


def _roc_auc_scores(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    scores: Mapping[Any, str],
    n_rows: str,
) -> DataFrame:
    """Compute each class's one-vs-rest ROC AUC from cumulative counts over distinct scores."""
    class_rows = [
        (str(index), finite_or_null(score), f"label = {literal(class_value)}")
        for index, (class_value, score) in enumerate(scores.items())
    ]
    stacked_df = scored_df.selectExpr(
        *quoted(group_cols),
        f"{n_rows} AS _n",
        stack_rows(class_rows, ["class", "score", "member"]),
    )
    curve_keys = [*group_cols, "class"]
    count_exprs = {
        "members": "sum(IF(member, _n, 0))",
        "others": "sum(IF(NOT member, _n, 0))",
    }
    counts = checkpoint_with_size(
        aggregate(
            stacked_df.filter("score IS NOT NULL"), [*curve_keys, "score"], count_exprs
        )
    )
    auc_expr = "try_divide(sum(members * (others_before + others / 2)), double(sum(members)) * sum(others))"
    auc_df = aggregate(
        add_running_totals(counts, curve_keys, ["score"], ["others"]),
        curve_keys,
        {"area": auc_expr},
    )
    ordered_aucs = array(
        f"max(IF(class = {index}, area, NULL))" for index in range(len(scores))
    )
    return aggregate(auc_df, group_cols, {"roc_aucs": ordered_aucs})
