"""File-based streaming queries. Each call processes new files; reuse `output_dir` to resume a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.evaluation.regression import select_scored_rows
from pricewright.models.fitted import FittedModel
from pricewright.queries.inputs import PRICE, publish_price_model
from pricewright.sources.folders import Folder
from pricewright.sources.tables import stream_table
from pricewright.streaming import jobs


def stream_price_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming laptop requests with a saved model, processing each request exactly once."""
    output = Folder.for_run(spark, "stream_price_scoring", output_dir)
    model = FittedModel.load(publish_price_model(spark, data_dir, output))
    requests = stream_table(spark, data_dir, "new_laptops")
    return jobs.price_requests(
        requests, model, "request_id", ["listing_id"], output
    ).result()


def stream_latest_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest predicted price for each listing as requests and their revisions arrive."""
    output = Folder.for_run(spark, "stream_latest_price_upsert", output_dir)
    model = FittedModel.load(publish_price_model(spark, data_dir, output))
    return jobs.track_latest_prices(
        stream_table(spark, data_dir, "new_laptops"), model, output
    ).result()


def stream_daily_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily price statistics per status, including late-arriving offers."""
    output = Folder.for_run(spark, "stream_daily_price", output_dir)
    offers = stream_table(spark, data_dir, "offers")
    return jobs.track_daily_prices(
        offers, "listed_at", "status", PRICE, output
    ).result()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's monthly error metrics on the test split as actual prices arrive."""
    output = Folder.for_run(spark, "stream_error_monitor", output_dir)
    test_df = stream_table(spark, data_dir, "valuations").filter("split = 'test'")
    predictions_df = select_scored_rows(
        test_df, "actual_price", "quoted_price", ["model_name", "valued_at"]
    )
    return jobs.track_monthly_errors(
        predictions_df, "valued_at", "model_name", output
    ).result()
