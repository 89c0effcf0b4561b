"""Column sets, datasets and models shared across queries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_number
from pricewright.functions.sql import quote
from pricewright.models.fitted import FittedModel
from pricewright.models.linear import Ridge
from pricewright.models.preprocessing import Dataset, prepare_dataset
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table

PRICE = "final_price"
SPECS = ("ram_gb", "storage_gb", "cpu_speed", "screen", "weight_kg")
SPECS_AND_PRICE = (*SPECS, PRICE)
LAPTOP_NUMERIC_COLUMNS = ("inches",)
LAPTOP_CATEGORICAL_COLUMNS = ("company", "typename", "ram", "opsys")

# Use every fifth ID as a fixed holdout set, so all models are evaluated on the same rows and split
# assignments stay stable as the tables grow. Training rows are assigned to folds by the next base-5 digit.
OFFER_TEST_CONDITION = "offer_id % 5 = 0"
LAPTOP_TEST_CONDITION = "laptop_id % 5 = 0"
KEY_WITHOUT_LAST_DIGIT = "(key DIV 5 - int(key % 5 < 0))"
TRAINING_FOLD = f"pmod({KEY_WITHOUT_LAST_DIGIT}, 5)"


def build_offer_dataset(
    spark: SparkSession, data_dir: str, is_test: str = OFFER_TEST_CONDITION
) -> Dataset:
    """Build a dataset of priced offers, with spec features mean-imputed and standardised using training statistics."""
    offers = read_table(spark, data_dir, "offers")
    return prepare_dataset(
        offers, "offer_id", as_number(offers, PRICE), SPECS, is_test=is_test
    )


def build_laptop_dataset(
    spark: SparkSession, data_dir: str, is_test: str = "FALSE"
) -> Dataset:
    """Build a dataset of priced laptops, with screen size and one-hot encoded company, type, RAM and OS as features."""
    laptops = read_table(spark, data_dir, "laptops")
    return prepare_dataset(
        laptops,
        "laptop_id",
        as_number(laptops, "price"),
        LAPTOP_NUMERIC_COLUMNS,
        LAPTOP_CATEGORICAL_COLUMNS,
        is_test,
    )


def publish_price_model(spark: SparkSession, data_dir: str, output: Folder) -> Folder:
    """Fit a ridge price model on the full laptop catalogue, save it and return its folder.

    A fully saved model already in `output` is reused, so a restarted stream scores with the same model.
    Each attempt writes to a unique folder, so partial output from a failed attempt cannot block a retry.
    """
    models_dir = output / "models"
    if saved_models := models_dir.folders_holding("model.json"):
        return models_dir / saved_models[0]
    dataset = build_laptop_dataset(spark, data_dir)
    folder = models_dir / uuid.uuid4().hex
    FittedModel(dataset.preprocessor, Ridge().fit(dataset.train)).save(folder)
    return folder


def conform_to_schema(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Select exactly the (name, type) columns in `schema`, adding any missing ones as typed nulls."""
    return df.selectExpr(
        *(
            (
                quote(name)
                if name in df.columns
                else f"CAST(NULL AS {dtype}) AS {quote(name)}"
            )
            for name, dtype in schema
        )
    )
