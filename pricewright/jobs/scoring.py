"""Scoring job: predict prices for a table using a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import require_columns
from pricewright.functions.sql import quoted
from pricewright.models.fitted import FittedModel
from pricewright.sources.files import load_table
from pricewright.sources.folders import Folder

PREDICTION = "predicted_price"


def score_table(
    spark: SparkSession,
    source: str | DataFrame,
    model_dir: str,
    output_dir: str | None,
    keep: Sequence[str] = (),
    include_inputs: bool = False,
    csv: bool = False,
) -> DataFrame:
    """Write `predicted_price` for every row of a CSV or Parquet table to `predictions`, and return the result.

    The output includes the `keep` columns, or all input columns with `include_inputs`. `csv` also writes a copy
    to `predictions_csv`. A missing model or column raises an error before anything is written.
    """
    model = FittedModel.load(Folder(spark, str(model_dir)))
    df = load_table(spark, source)
    require_columns(df, keep)
    scored_df = model.predict(df, PREDICTION)
    output = Folder.for_run(spark, "scoring", output_dir)
    predictions_df = output.write_table(
        "predictions",
        scored_df if include_inputs else scored_df.select(*quoted(keep), PREDICTION),
    )
    if csv:
        output.write_csv("predictions_csv", predictions_df)
    return predictions_df
