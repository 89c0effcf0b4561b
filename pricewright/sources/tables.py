"""Schemas and batch and streaming readers for the laptop-price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAPTOP_SPECS = (
    "company string, typename string, inches double, screenresolution string, cpu string, "
    "ram string, memory string, gpu string, opsys string, weight string"
)
# Columns parsed from the lines of an uploaded file.
UPLOAD_SCHEMA = f"{LAPTOP_SPECS}, seller_note string, price double"

SCHEMAS = {
    "offers": (
        "offer_id bigint, model_id bigint, shop string, listed_at timestamp_ntz, title string, "
        "status string, brand string, segment string, storage_type string, gpu string, touch boolean, "
        "in_stock int, battery_wh string, release_date string, ram_gb int, storage_gb int, "
        "cpu_speed double, screen double, weight_kg double, final_price double"
    ),
    "laptops": f"laptop_id bigint, {LAPTOP_SPECS}, price double",
    "new_laptops": f"request_id bigint, listing_id bigint, sent_at timestamp_ntz, {LAPTOP_SPECS}",
    "upload_lines": "file_id bigint, line_no bigint, line string",
    "valuations": (
        "valuation_id bigint, model_name string, split string, valued_at timestamp_ntz, "
        "actual_price double, quoted_price double"
    ),
    "tier_guesses": (
        "guess_id bigint, model_name string, actual_tier string, guessed_tier string, "
        "p_budget double, p_mid double, p_premium double"
    ),
    "search_trials": (
        "trial_id bigint, search_id bigint, model_name string, method string, "
        "params struct<alpha: double, l1_ratio: double, learning_rate: double, max_depth: int, "
        "min_samples_leaf: int, n_estimators: int>, train_scores array<double>, test_scores array<double>"
    ),
    "plan_replies": "reply_id bigint, run_id bigint, stage string, reply string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (a file or a folder) with its declared schema, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read `<name>.parquet` as a stream, processing each file once as it arrives."""
    # The file source accepts only directories and globs; the braces form a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
