"""Preprocessing that converts a raw table to feature arrays, fitted on the training split only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import (
    as_category,
    as_number,
    is_missing,
    is_numeric,
    require_columns,
)
from pricewright.functions.sql import aliased, all_of, array, literal, quote
from pricewright.models.base import TrainingSet
from pricewright.models.indicators import one_hot
from pricewright.operators import encoding, missing, scaling
from pricewright.operators.categories import (
    RareCategoryMerger,
    Vocabulary,
    most_frequent,
    collect_low_cardinality_vocabularies,
)
from pricewright.operators.frames import Stage, apply_stages, with_expressions
from pricewright.operators.lookup import join_lookup
from pricewright.operators.missing import Imputer
from pricewright.operators.outliers import Clipper, OutlierFilter
from pricewright.operators.ranking import row_numbers
from pricewright.operators.scaling import Scaler
from pricewright.operators.splitting import split_name_expr
from pricewright.operators.steps import require_choice
from pricewright.operators.summaries import summarize
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    ensure_parallelism,
    checkpoint_with_size,
)
from pricewright.sources.folders import Folder

OUTLIER_METHODS = ("none", "clip", "winsorize", "remove")

# Above this cardinality, values go in a lookup table instead of the query plan, and one-hot encoding stays sparse.
_MAX_INLINED_VALUES = 256


@dataclass(frozen=True)
class PreprocessingOptions:
    """Feature preprocessing settings, listed in the order they are applied.

    Dropping incomplete rows and removing outliers affect training rows only: every other row
    still gets a prediction.
    """

    drop_incomplete_rows: bool = False
    max_missing_share: float = 1.0
    min_category_share: float = 0.0
    numeric_fill: str = "mean"
    category_fill: str = "most_frequent"
    outliers: str = "none"
    outlier_threshold: float = 3.0
    scaling: str = "standard"
    encoding: str = "onehot"
    drop_first: bool = False

    def __post_init__(self) -> None:
        require_choice("numeric_fill", self.numeric_fill, missing.NUMERIC_FILLS)
        require_choice("category_fill", self.category_fill, missing.CATEGORY_FILLS)
        require_choice("outliers", self.outliers, OUTLIER_METHODS)
        require_choice("scaling", self.scaling, ("none", *scaling.METHODS))
        require_choice("encoding", self.encoding, encoding.METHODS)


@dataclass(frozen=True)
class Preprocessor:
    """A fitted pipeline of SQL projections that needs no Python UDFs and supports streaming DataFrames.

    Element i of the output `features` array is named `feature_names[i]` and derived from the
    column `feature_sources[i]`. High-cardinality columns are encoded by joining their lookup table in
    `dictionaries`. If such a column is one-hot encoded, `levels[i]` is the number of indicators its code expands to.
    """

    inputs: Sequence[str]
    stages: Sequence[Stage]
    features: str
    feature_names: Sequence[str]
    feature_sources: Sequence[str]
    levels: Sequence[int] = ()
    dictionaries: Mapping[str, SizedCheckpoint] = field(default_factory=dict)

    def transform(self, df: DataFrame, passthrough: Mapping[str, str]) -> DataFrame:
        """Return `features` and the `passthrough` columns, which are expressions evaluated on the raw input."""
        require_columns(df, self.inputs)
        temp_names = {name: f"_kept{index}" for index, name in enumerate(passthrough)}
        input_df = df.selectExpr(
            "*",
            *aliased(
                {
                    temp_names[name]: expression
                    for name, expression in passthrough.items()
                }
            ),
        )
        processed_df = apply_stages(input_df, self.stages)
        for column, lookup in self.dictionaries.items():
            joined_df = join_lookup(
                processed_df.selectExpr("*", f"{quote(column)} AS _value"),
                lookup,
                ["_value"],
            )
            processed_df = with_expressions(
                joined_df, {column: "double(coalesce(_code, -1))"}
            ).drop("_value", "_code")
        return processed_df.selectExpr(
            *aliased(temp_names), f"{self.features} AS features"
        )

    def written_out_features(self) -> list[tuple[str, str]]:
        """Return the feature name and source column for each model weight, expanding one-hot codes to indicators."""
        expanded = []
        for name, source, n_levels in zip_longest(
            self.feature_names, self.feature_sources, self.levels
        ):
            values = (
                sorted(
                    self.dictionaries[source].frame.select("_code", "_value").collect()
                )
                if n_levels
                else []
            )
            expanded += [(f"{source}_{value}", source) for _, value in values] or [
                (name, source)
            ]
        return expanded

    def written_out_table(self, spark: SparkSession) -> DataFrame:
        """Return `written_out_features` as (index, feature, source_column) rows without collecting the lookup tables."""
        local_rows, indicator_dfs, offset = [], [], 0
        for name, source, n_levels in zip_longest(
            self.feature_names, self.feature_sources, self.levels
        ):
            if n_levels:
                indicator = F.concat(F.lit(f"{source}_"), "_value")
                indicator_dfs.append(
                    self.dictionaries[source].frame.select(
                        F.col("_code") + offset, indicator, F.lit(source)
                    )
                )
            else:
                local_rows.append(
                    {"index": offset, "feature": name, "source_column": source}
                )
            offset += n_levels or 1
        local_df = create_small_dataframe(
            spark, local_rows, "index bigint, feature string, source_column string"
        )
        return reduce(lambda acc, df: acc.union(df), indicator_dfs, local_df)

    def save(self, folder: Folder) -> None:
        """Write `preprocessor.json` and a table per dictionary."""
        for index, lookup in enumerate(self.dictionaries.values()):
            folder.write_table(f"dictionary{index}", lookup.frame)
        folder.write_document(
            "preprocessor", vars(self) | {"dictionaries": list(self.dictionaries)}
        )

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        """Load a preprocessor written by `save`."""
        metadata = folder.read_document("preprocessor")
        lookup_columns = enumerate(metadata.pop("dictionaries", []))
        return cls(
            **metadata,
            dictionaries={
                column: checkpoint_with_size(folder.read_table(f"dictionary{i}"))
                for i, column in lookup_columns
            },
        )


@dataclass(frozen=True)
class Dataset:
    """Preprocessed `rows` of (key, split, label, features), with their training split and fitted preprocessor."""

    preprocessor: Preprocessor
    rows: DataFrame
    train: TrainingSet

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.filter("split = 'test'")

    @property
    def test_set(self) -> TrainingSet:
        """The test split as a `TrainingSet`, for cross-validating the selected hyperparameters on it."""
        return TrainingSet(
            self.test.drop("split"), self.train.width, levels=self.train.levels
        )

    def spread_out(self) -> Dataset:
        """Return the dataset with enough partitions to use all cores when scoring expensive models."""
        return self._with_rows(
            ensure_parallelism(self.rows, self.train.n_rows, ["key"])
        )

    def checkpointed(self) -> Dataset:
        """Repartition if needed and checkpoint the dataset, to avoid recomputing slow sources or features."""
        dataset = self.spread_out()
        return (
            self._with_rows(checkpoint(self.rows))
            if dataset.rows is self.rows
            else dataset
        )

    def _with_rows(self, df: DataFrame) -> Dataset:
        train = TrainingSet(
            _select_training_rows(df),
            self.train.width,
            self.train.n_rows,
            self.train.levels,
        )
        return replace(self, rows=df, train=train)


def prepare_dataset(
    df: DataFrame,
    key: str,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    is_test: str = "FALSE",
    options: PreprocessingOptions = PreprocessingOptions(),
    derived: Sequence[Stage] = (),
) -> Dataset:
    """Fit the preprocessing on the training rows and apply it to all rows.

    `label` and `is_test` are SQL expressions; rows with a null label are dropped. The `derived` stages
    run first, so `numeric_columns` and `categorical_columns` may reference their output. The two column
    groups are fitted concurrently, in one pass each plus an extra pass if clipping changes the scale.
    """
    passthrough = {
        "_key": quote(key),
        "_split": split_name_expr(is_test),
        "_label": f"double({label})",
    }
    labeled_df = apply_stages(
        df.selectExpr("*", *aliased(passthrough)).filter("_label IS NOT NULL"), derived
    )
    train_df = labeled_df.filter("_split = 'train'")
    train_filter = _build_training_filter(
        train_df, numeric_columns, categorical_columns, options
    )
    train_df = train_df.filter(train_filter)
    numeric_branch, categorical_branch = run_concurrently(
        df.sparkSession,
        lambda: _fit_numeric_columns(train_df, numeric_columns, options),
        lambda: _fit_categorical_columns(train_df, categorical_columns, options),
    )
    blocks = [*numeric_branch.blocks, *categorical_branch.blocks]
    if not blocks:
        raise ValueError("No feature remains after preprocessing")
    levels = [block.levels for block in blocks for _ in block.names]
    preprocessor = Preprocessor(
        inputs=[block.source for block in blocks if block.source in df.columns],
        stages=[*numeric_branch.stages, *categorical_branch.stages],
        features=f"concat({', '.join(block.values for block in blocks)})",
        feature_names=[name for block in blocks for name in block.names],
        feature_sources=[block.source for block in blocks for _ in block.names],
        levels=levels if any(levels) else [],
        dictionaries={block.source: block.codes for block in blocks if block.codes},
    )
    filtered_df = labeled_df.filter(f"_split = 'test' OR {train_filter}")
    prepared_df = preprocessor.transform(
        filtered_df, {name.lstrip("_"): name for name in passthrough}
    )
    n_train = max(numeric_branch.n_rows, categorical_branch.n_rows)
    return Dataset(
        replace(preprocessor, stages=[*derived, *preprocessor.stages]),
        prepared_df,
        TrainingSet(
            _select_training_rows(prepared_df),
            len(levels),
            n_train,
            preprocessor.levels,
        ),
    )


@dataclass(frozen=True)
class _FeatureBlock:
    """The features derived from one source column; `values` is a SQL array expression."""

    source: str
    names: Sequence[str]
    values: str
    codes: SizedCheckpoint | None = None
    levels: int = 0


@dataclass(frozen=True)
class _FittedBranch:
    """The fitted numeric or categorical branch of a preprocessor, with its training row count."""

    n_rows: int
    stages: Sequence[Stage] = ()
    blocks: Sequence[_FeatureBlock] = ()


def _select_training_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'").drop("split")


def _build_training_filter(
    train_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    options: PreprocessingOptions,
) -> str:
    conditions = []
    if options.drop_incomplete_rows:
        conditions += [
            f"{as_number(train_df, column)} IS NOT NULL" for column in numeric_columns
        ]
        conditions += [
            f"NOT {is_missing(train_df, column)}" for column in categorical_columns
        ]
    if options.outliers == "remove":
        filtered_df = train_df.filter(all_of(conditions))
        conditions.append(
            OutlierFilter.fit(
                filtered_df, numeric_columns, options.outlier_threshold
            ).condition
        )
    return all_of(conditions)


def _fit_numeric_columns(
    train_df: DataFrame, columns: Sequence[str], options: PreprocessingOptions
) -> _FittedBranch:
    raw_summaries = summarize(train_df, columns)
    n_rows = max((summary.n_rows for summary in raw_summaries.values()), default=0)
    valid_columns = [
        column
        for column in columns
        if raw_summaries[column].missing_share <= options.max_missing_share
    ]
    if not valid_columns:
        return _FittedBranch(n_rows)

    if options.numeric_fill == "mean":
        fitted_values = {column: raw_summaries[column].mean for column in valid_columns}
    else:
        fitted_values = Imputer.fit(
            train_df, valid_columns, numeric_fill=options.numeric_fill
        ).numbers
    fill_values = {column: value or 0.0 for column, value in fitted_values.items()}
    summaries = {
        column: raw_summaries[column].filled(fill_values[column])
        for column in valid_columns
    }
    stages = [Imputer(fill_values).expressions(train_df)]
    train_df = with_expressions(train_df, stages[-1])

    if options.outliers in ("clip", "winsorize"):
        if options.outliers == "clip":
            clipper = Clipper.at_deviations(summaries, options.outlier_threshold)
        else:
            clipper = Clipper.at_fences(train_df, summaries, options.outlier_threshold)
        stages.append(
            {column: clipper.clipped(column, quote(column)) for column in valid_columns}
        )
        train_df = with_expressions(train_df, stages[-1])
        summaries = None

    if options.scaling != "none":
        scaler = Scaler.fit(train_df, valid_columns, options.scaling, summaries)
        stages.append(
            {column: scaler.scaled(column, quote(column)) for column in valid_columns}
        )
    return _FittedBranch(
        n_rows,
        stages,
        [
            _FeatureBlock(column, [column], array([quote(column)]))
            for column in valid_columns
        ],
    )


def _fit_categorical_columns(
    train_df: DataFrame, columns: Sequence[str], options: PreprocessingOptions
) -> _FittedBranch:
    vocabularies = collect_low_cardinality_vocabularies(
        train_df, columns, _MAX_INLINED_VALUES
    )
    branches = [_fit_inlined_vocabularies(train_df, vocabularies, options)]
    if high_cardinality_columns := [
        column for column in columns if column not in vocabularies
    ]:
        if options.min_category_share:
            merge_stage = RareCategoryMerger.fit(
                train_df, high_cardinality_columns, options.min_category_share
            ).expressions(train_df)
            merged_branch = _fit_categorical_columns(
                with_expressions(train_df, merge_stage),
                high_cardinality_columns,
                replace(options, min_category_share=0.0),
            )
            branches.append(
                replace(merged_branch, stages=[merge_stage, *merged_branch.stages])
            )
        else:
            branches += [
                _fit_distributed_dictionary(train_df, column, options)
                for column in high_cardinality_columns
            ]
    return _FittedBranch(
        max(branch.n_rows for branch in branches),
        [stage for branch in branches for stage in branch.stages],
        sorted(
            (block for branch in branches for block in branch.blocks),
            key=lambda b: columns.index(b.source),
        ),
    )


def _fit_distributed_dictionary(
    train_df: DataFrame, column: str, options: PreprocessingOptions
) -> _FittedBranch:
    """Build a distributed lookup table that maps a column's distinct values to integer codes."""
    category_expr = as_category(train_df, column)
    n_rows, n_non_null = train_df.selectExpr(
        "count(1)", f"count({category_expr})"
    ).first()
    if (n_rows - n_non_null) / n_rows > options.max_missing_share:
        return _FittedBranch(n_rows)
    fill_value = (
        missing.UNKNOWN
        if options.category_fill == "constant"
        else most_frequent(train_df, [column])[column]
    )
    imputed_expr = f"coalesce({category_expr}, {literal(fill_value)})"
    sort_keys = (
        [F.expr("try_cast(_value AS DOUBLE)"), "_value"]
        if is_numeric(train_df, column)
        else ["_value"]
    )
    indexed_df = row_numbers(
        checkpoint_with_size(
            train_df.selectExpr(f"{imputed_expr} AS _value").distinct()
        ),
        [],
        sort_keys,
    )
    is_one_hot = options.encoding == "onehot"
    first_position = 2 if is_one_hot and options.drop_first else 1
    lookup = checkpoint_with_size(
        indexed_df.selectExpr("_value", f"position - {first_position} AS _code").filter(
            "_code >= 0"
        )
    )
    block = _FeatureBlock(
        column,
        [column],
        array([quote(column)]),
        lookup,
        lookup.n_rows if is_one_hot else 0,
    )
    return _FittedBranch(n_rows, [{column: imputed_expr}], [block])


def _fit_inlined_vocabularies(
    train_df: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    options: PreprocessingOptions,
) -> _FittedBranch:
    n_rows = max((vocab.n_rows for vocab in vocabularies.values()), default=0)
    valid_vocabs = {
        column: vocab
        for column, vocab in vocabularies.items()
        if vocab.missing_share <= options.max_missing_share
    }
    category_exprs = {column: as_category(train_df, column) for column in valid_vocabs}
    if options.min_category_share:
        frequent_values = {
            column: vocab.common(options.min_category_share)
            for column, vocab in valid_vocabs.items()
        }
        category_exprs = RareCategoryMerger(frequent_values).expressions(train_df)
        valid_vocabs = {
            column: vocab.merged(frequent_values[column])
            for column, vocab in valid_vocabs.items()
        }

    if options.category_fill == "constant":
        fill_values = dict.fromkeys(valid_vocabs, missing.UNKNOWN)
    else:
        fill_values = {
            column: vocab.most_frequent
            for column, vocab in valid_vocabs.items()
            if vocab.counts
        }
    encoded = (
        _encode_column(column, valid_vocabs[column].filled(value), options)
        for column, value in fill_values.items()
    )
    blocks = [block for block in encoded if block.names]
    impute_stage = {
        block.source: f"coalesce({category_exprs[block.source]}, {literal(fill_values[block.source])})"
        for block in blocks
    }
    return _FittedBranch(n_rows, [impute_stage], blocks)


def _encode_column(
    column: str, vocabulary: Vocabulary, options: PreprocessingOptions
) -> _FeatureBlock:
    """One-hot or label encode a column. Unseen values map to all zeros or -1, respectively."""
    values = list(vocabulary.counts)
    if options.encoding == "label" or (
        options.encoding == "auto"
        and len(values) >= encoding.MIN_LABEL_ENCODING_CARDINALITY
    ):
        return _FeatureBlock(
            column,
            [column],
            f"array(double(array_position({literal(values)}, {quote(column)}) - 1))",
        )
    values = values[1:] if options.drop_first else values
    code_expr = f"array_position({literal(values)}, {quote(column)}) - 1"
    return _FeatureBlock(
        column,
        [f"{column}_{value}" for value in values],
        one_hot(code_expr, len(values)),
    )
