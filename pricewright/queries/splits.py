"""Train/test splits and cross-validation folds for the offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.splitting import (
    add_split,
    consecutive_fold_expr,
    shuffled_fold_expr,
)
from pricewright.runtime import run_concurrently
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Create an exact, reproducible 80/20 train/test split of the offers, and write both sets."""
    split_df = add_split(read_table(spark, data_dir, "offers"), "offer_id", seed=seed)
    output = Folder.for_run(spark, "train_test_split", output_dir)
    return output.write_table("offers", split_df, partition_by="split").select(
        "offer_id", "split"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Create an exact 80/20 train/test split stratified by brand, and write both sets."""
    split_df = add_split(
        read_table(spark, data_dir, "offers"), "offer_id", seed=seed, stratify="brand"
    )
    output = Folder.for_run(spark, "stratified_split", output_dir)
    return output.write_table("offers", split_df, partition_by="split").select(
        "offer_id", "brand", "split"
    )


def kfold_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign every offer to one of five equal folds, both in ID order and shuffled."""
    offers = read_table(spark, data_dir, "offers")
    consecutive_expr, shuffled_expr = run_concurrently(
        spark,
        lambda: consecutive_fold_expr(offers, "offer_id"),
        lambda: shuffled_fold_expr(offers, "offer_id", seed=seed),
    )
    return offers.selectExpr(
        "offer_id", f"{consecutive_expr} AS fold", f"{shuffled_expr} AS shuffled_fold"
    )
