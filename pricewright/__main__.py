"""Command-line interface: `python -m pricewright train|plan|score`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs.scoring import score_table
from pricewright.jobs.training import DEFAULT_MODELS, TrainingOptions, run_training
from pricewright.models.catalog import REGRESSORS
from pricewright.plans.from_replies import run_from_replies
from pricewright.plans.run import Plans, run_planned
from pricewright.runtime import build_session
from pricewright.sources.files import FORMATS, load_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    spark = build_session()
    options.run(spark, load_table(spark, options.input, options.format), options)


def _run_train_command(
    spark: SparkSession, table: DataFrame, options: argparse.Namespace
) -> None:
    option_names = ("target", "key", "test_share", "seed", "stratify", "models", "tune")
    training_options = TrainingOptions(
        **{name: getattr(options, name) for name in option_names}
    )
    run = run_training(spark, table, options.output, training_options)
    run.results.select(
        "model_name", "test_rmse", "test_mae", "test_r2", "is_best"
    ).show(truncate=False)
    if run.tuned is not None:
        run.tuned.show(truncate=False)


def _plan(spark: SparkSession, table: DataFrame, options: argparse.Namespace) -> None:
    split_options = {"key": options.key, "stratify": options.stratify}
    if options.replies:
        _, run = run_from_replies(
            spark,
            table,
            options.replies,
            options.output,
            options.run_id,
            **split_options,
        )
    else:
        plan_paths = {
            stage.name: getattr(options, f"{stage.name}_plan")
            for stage in fields(Plans)
        }
        plans = Plans(
            **{
                stage: path.read_text(encoding="utf-8")
                for stage, path in plan_paths.items()
                if path
            }
        )
        run = run_planned(spark, table, options.output, plans, **split_options)
    run.results.show(truncate=False)


def _run_score_command(
    spark: SparkSession, table: DataFrame, options: argparse.Namespace
) -> None:
    score_table(
        spark,
        table,
        options.model,
        options.output,
        options.keep,
        options.include_inputs,
        options.csv,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Train and apply price models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="a CSV or Parquet file, or a folder of them"
    )
    io_parser.add_argument(
        "--format", choices=FORMATS, help="by default the first file tells the format"
    )
    io_parser.add_argument(
        "--output", required=True, help="a new folder for the results"
    )
    split_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    split_parser.add_argument(
        "--key", help="a column that identifies rows; without it they are numbered"
    )
    split_parser.add_argument(
        "--stratify",
        help="a column whose values each keep their share of the held-out rows",
    )

    train = subparsers.add_parser(
        "train",
        parents=[split_parser],
        help="explore a table, train models and save the best",
    )
    train.add_argument("--target", default="price", help="the column to predict")
    train.add_argument(
        "--test-share", type=float, default=0.2, help="the share of rows held out"
    )
    train.add_argument(
        "--seed", type=int, default=42, help="the seed of the split and the folds"
    )
    train.add_argument(
        "--models", nargs="+", choices=list(REGRESSORS), default=DEFAULT_MODELS
    )
    train.add_argument(
        "--tune", action="store_true", help="also grid-search the three best models"
    )
    train.set_defaults(run=_run_train_command)

    plan = subparsers.add_parser(
        "plan", parents=[split_parser], help="run all stages from JSON plans"
    )
    for stage in fields(Plans):
        plan.add_argument(
            f"--{stage.name}-plan",
            type=Path,
            help=f"a file that holds the {stage.name} plan",
        )
    plan.add_argument(
        "--replies", help="a table of planning replies to take the plans from instead"
    )
    plan.add_argument(
        "--run-id",
        type=int,
        help="the run whose replies to use; by default the most complete",
    )
    plan.set_defaults(run=_plan)

    score = subparsers.add_parser(
        "score", parents=[io_parser], help="price a table with a saved model"
    )
    score.add_argument("--model", required=True, help="the folder of a saved model")
    score.add_argument(
        "--keep", nargs="+", default=(), help="input columns to write beside the price"
    )
    score.add_argument(
        "--include-inputs",
        action="store_true",
        help="write all input columns beside the price",
    )
    score.add_argument(
        "--csv", action="store_true", help="write CSV as well as Parquet"
    )
    score.set_defaults(run=_run_score_command)
    return parser


if __name__ == "__main__":
    main()
