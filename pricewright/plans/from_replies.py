"""Run a pipeline using plans parsed from a planning service's stored replies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.plans.documents import DEFAULT_PLANS, read_plan
from pricewright.plans.preprocessing import replace_unknown_methods
from pricewright.plans.replies import parse_replies
from pricewright.plans.run import PlannedRun, Plans, run_planned
from pricewright.sources.files import load_table
from pricewright.sources.folders import Folder

# Replies run without review, so only these models are allowed. The first key found in a model name is used.
REPLY_MODELS = {
    "randomforest": "RandomForest",
    "gradient": "GradientBoosting",
    "linear": "LinearRegression",
    "ridge": "Ridge",
    "lasso": "Lasso",
    "logistic": "LogisticRegression",
}


@dataclass(frozen=True)
class SelectedReplies:
    """A run ID, with the ID and text of the latest parseable reply for each stage that has one."""

    run_id: int | None
    reply_ids: Mapping[str, int]
    texts: Mapping[str, str]


def select_replies(replies: DataFrame, run_id: int | None = None) -> SelectedReplies:
    """Select the replies for `run_id`, defaulting to the run with the most parseable stages (latest on ties)."""
    replies = replies.select("reply_id", "run_id", "stage", "reply")
    replies = replies if run_id is None else replies.filter(F.col("run_id") == run_id)
    latest_ids = [
        F.max(F.expr(f"IF(parsed AND stage = '{stage}', reply_id, NULL)"))
        for stage in DEFAULT_PLANS
    ]
    runs_df = (
        parse_replies(replies, "")
        .groupBy("run_id")
        .agg(F.array_compact(F.array(*latest_ids)).alias("ids"))
    )
    run_id, reply_ids = runs_df.orderBy(
        F.size("ids").desc(), F.desc("run_id")
    ).first() or (run_id, [])
    rows = replies.filter(F.col("reply_id").isin(reply_ids)).collect()
    return SelectedReplies(
        run_id,
        {row.stage: row.reply_id for row in rows},
        {row.stage: row.reply for row in rows},
    )


def run_from_replies(
    spark: SparkSession,
    source: str | DataFrame,
    replies: str | DataFrame,
    output_dir: str | None,
    run_id: int | None = None,
    key: str | None = None,
    is_test: str | None = None,
    stratify: str | None = None,
) -> tuple[SelectedReplies, PlannedRun]:
    """Call `run_planned` with one run's plans from a table of (reply_id, run_id, stage, reply).

    Unknown methods and stages without a parseable reply fall back to their defaults. `replies.json`
    records which replies were used and which requested models were skipped.
    """
    output = Folder.for_run(spark, "planned-run", output_dir)
    selected = select_replies(load_table(spark, replies), run_id)
    modeling_plan = read_plan(selected.texts.get("modeling"), DEFAULT_PLANS["modeling"])
    models = {
        name: next(
            (
                model
                for substring, model in REPLY_MODELS.items()
                if substring in name.lower()
            ),
            None,
        )
        for name in modeling_plan["model_types"]
    }
    skipped = [name for name, model in models.items() if model is None]
    metadata = {
        "run_id": selected.run_id,
        "reply_ids": selected.reply_ids,
        "skipped_models": skipped,
    }
    output.write_document("replies", metadata)
    plans = Plans(
        selected.texts.get("dataset"),
        selected.texts.get("feature"),
        replace_unknown_methods(selected.texts.get("preprocessing")),
        modeling_plan | {"model_types": list(filter(None, models.values()))},
    )
    return selected, run_planned(
        spark, source, output.path, plans, key, is_test, stratify
    )
