"""Feature engineering queries: encoding, scaling and derived features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_number, is_text
from pricewright.functions.numbers import fast_round
from pricewright.functions.sql import aliased, array, literal, quoted, stack_rows
from pricewright.functions.text import extract_category, extract_flag, extract_number
from pricewright.operators import features, scaling, times
from pricewright.operators.binning import Binner
from pricewright.operators.categories import RareCategoryMerger
from pricewright.operators.encoding import encode_categories, label_encode
from pricewright.operators.frames import with_expressions
from pricewright.operators.profiling import infer_roles
from pricewright.operators.summaries import summarize
from pricewright.queries.inputs import PRICE, SPECS, conform_to_schema
from pricewright.runtime import run_concurrently, create_small_dataframe
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table

SPEC_TEXT_FEATURES = {
    "ram_gb": extract_number("ram", "([0-9]+)GB"),
    "ssd_gb": extract_number("memory", "([0-9]+)GB SSD"),
    "cpu_ghz": extract_number("cpu", r"([0-9]+(?:\.[0-9]+)?)GHz"),
    "weight_kg": extract_number("weight", r"([0-9]+(?:\.[0-9]+)?)kg"),
    "res_x": extract_number("screenresolution", "([0-9]+)x([0-9]+)", group=1),
    "res_y": extract_number("screenresolution", "([0-9]+)x([0-9]+)", group=2),
    "storage_kind": extract_category(
        "memory",
        {
            storage_type: storage_type
            for storage_type in ("SSD", "HDD", "eMMC", "Hybrid")
        },
    ),
    "is_touch": extract_flag("screenresolution", "touch"),
    "is_ips": extract_flag("screenresolution", "ips"),
}


def encode_categories_auto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply integer, one-hot or label encoding to the offers' categorical columns based on cardinality."""
    columns = ["in_stock", "touch", "status", "brand", "segment", "storage_type"]
    encoded = encode_categories(read_table(spark, data_dir, "offers"), columns)
    encoded_df = Folder.for_run(
        spark, "encode_categories_auto", output_dir
    ).write_table("encoded", encoded.table)
    return encoded_df.selectExpr(
        "offer_id", f"CAST({array(quoted(encoded.columns))} AS ARRAY<INT>) AS encoded"
    )


def label_encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the high-cardinality shop and title columns with consecutive codes in sorted order."""
    text_df = read_table(spark, data_dir, "offers").selectExpr(
        "offer_id", "shop AS shop_code", "title AS title_code"
    )
    return label_encode(text_df, ["shop_code", "title_code"])


def scale_numeric_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply standard, min-max and robust scaling to the spec columns, and save the scalers for reuse."""
    offers = read_table(spark, data_dir, "offers")
    summaries = summarize(offers, SPECS)
    scalers = {
        method: scaling.Scaler.fit(offers, SPECS, method, summaries)
        for method in scaling.METHODS
    }
    output = Folder.for_run(spark, "scale_numeric_columns", output_dir)
    output.write_document(
        "scalers", {method: asdict(scaler) for method, scaler in scalers.items()}
    )
    row_exprs = [
        (literal(method), *scaler.expressions(offers).values())
        for method, scaler in scalers.items()
    ]
    scaled_df = offers.selectExpr("offer_id", stack_rows(row_exprs, ["method", *SPECS]))
    return with_expressions(scaled_df, {column: fast_round(column) for column in SPECS})


def rare_category_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands, storage types, GPUs and shops that appear in under 1% of offers into 'Other'."""
    offers = read_table(spark, data_dir, "offers")
    columns = ["brand", "storage_type", "gpu", "shop"]
    return (
        RareCategoryMerger.fit(offers, columns)
        .transform(offers)
        .select("offer_id", *columns)
    )


def spec_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric features, storage type and screen flags from the laptop spec strings."""
    return read_table(spark, data_dir, "laptops").selectExpr(
        "laptop_id", *aliased(SPEC_TEXT_FEATURES)
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise products, ratios, sums and differences of RAM, storage, weight and battery capacity."""
    offers = read_table(spark, data_dir, "offers")
    columns = ["ram_gb", "storage_gb", "weight_kg", "battery_wh"]
    numeric_df = offers.selectExpr(
        "offer_id", *aliased({column: as_number(offers, column) for column in columns})
    )
    return numeric_df.selectExpr(
        "offer_id",
        *aliased(
            features.build_interaction_features(numeric_df, combinations(columns, 2))
        ),
    )


def auto_feature_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features based on correlation, merge rare categories, write the table and summarise each new feature."""
    offers = read_table(spark, data_dir, "offers")
    features_by_kind, merger = run_concurrently(
        spark,
        lambda: features.build_features_by_correlation(offers, SPECS, PRICE),
        lambda: RareCategoryMerger.fit(offers, _find_categorical_text_columns(offers)),
    )
    feature_exprs = {
        name: expression
        for group in features_by_kind.values()
        for name, expression in group.items()
    }
    output = Folder.for_run(spark, "auto_feature_build", output_dir)
    engineered_df = output.write_table(
        "engineered",
        with_expressions(offers, merger.expressions(offers) | feature_exprs),
    )
    summaries = summarize(engineered_df, list(feature_exprs))
    rows = (
        {"feature": name, "kind": kind, **asdict(summaries[name])}
        for kind in features_by_kind
        for name in features_by_kind[kind]
    )
    return create_small_dataframe(
        spark,
        rows,
        "feature string, kind string, n_values bigint, mean double, min double, max double",
    )


def group_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each offer with price statistics aggregated by laptop model and by shop."""
    offers = read_table(spark, data_dir, "offers").select(
        "offer_id", "model_id", "shop", PRICE
    )
    return features.add_group_statistics(offers, ["model_id", "shop"], [PRICE]).drop(
        "model_id", "shop", PRICE
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, time-of-day and cyclical features from the listing timestamp."""
    offers = read_table(spark, data_dir, "offers")
    features_df = offers.selectExpr(
        "offer_id", *aliased(times.time_features(offers, "listed_at", prefix=""))
    )
    datetime_fields = [
        (part, "int") for part in (*times.CALENDAR_PARTS, "hour", "minute", "second")
    ]
    cyclical_fields = [
        (f"{part}_{trig_fn}", "double")
        for part in ("month", "dayofweek", "hour")
        for trig_fn in ("sin", "cos")
    ]
    return conform_to_schema(
        features_df,
        [
            ("offer_id", "bigint"),
            *datetime_fields,
            *cyclical_fields,
            ("is_weekend", "int"),
        ],
    )


def date_column_expansion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect the offers' date columns, including those stored as strings, and replace them with date parts."""
    output = Folder.for_run(spark, "date_column_expansion", output_dir)
    expanded_df = output.write_table(
        "expanded", times.expand_dates(read_table(spark, data_dir, "offers"))
    )
    parts = (*times.CALENDAR_PARTS, "is_weekend", "hour", "minute")
    datetime_fields = [
        (f"{column}_{part}", "int")
        for column in ("listed_at", "release_date")
        for part in parts
    ]
    return conform_to_schema(expanded_df, [("offer_id", "bigint"), *datetime_fields])


def bins_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise price and weight into five equal-width bins with range labels."""
    return _assign_labelled_bins(
        read_table(spark, data_dir, "offers"), [PRICE, "weight_kg"], "uniform"
    )


def bins_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise price and RAM size into up to five quantile bins with range labels."""
    return _assign_labelled_bins(
        read_table(spark, data_dir, "offers"), [PRICE, "ram_gb"], "quantile"
    )


def bins_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise CPU speed into five bins using one-dimensional k-means."""
    offers = read_table(spark, data_dir, "offers")
    bins = Binner.fit(offers, ["cpu_speed"], strategy="kmeans").bins["cpu_speed"]
    speed_expr = as_number(offers, "cpu_speed")
    return offers.selectExpr(
        "offer_id",
        f"{bins.index(speed_expr)} AS bin",
        f"{bins.centre(speed_expr)} AS centre",
    )


def _assign_labelled_bins(
    offers: DataFrame, columns: Sequence[str], strategy: str
) -> DataFrame:
    row_exprs = [
        (
            literal(column),
            bins.index(as_number(offers, column)),
            bins.label(as_number(offers, column)),
        )
        for column, bins in Binner.fit(offers, columns, strategy=strategy).bins.items()
    ]
    return offers.selectExpr(
        "offer_id", stack_rows(row_exprs, ["column_name", "bin", "label"])
    )


def _find_categorical_text_columns(df: DataFrame) -> list[str]:
    return infer_roles(
        df.selectExpr(*quoted(c for c in df.columns if is_text(df, c)))
    ).having("categorical")
