"""A fitted model bundled with its preprocessor, for saving, loading and scoring raw data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.sql import aliased, literal, quote
from pricewright.models.adaboost import WeightedMedian
from pricewright.models.base import OnIndicators, Predictor
from pricewright.models.batches import indexed_values
from pricewright.models.classifiers import (
    ClassForest,
    OneAgainstRest,
    SoftmaxModel,
    VotingForest,
)
from pricewright.models.linear import CodedLinearModel, LinearModel
from pricewright.models.neighbours import NeighbourModel
from pricewright.models.neural import Network
from pricewright.models.preprocessing import Preprocessor
from pricewright.models.support_vector import KernelModel
from pricewright.models.trees import Forest, PrunedTree, TreeEnsemble
from pricewright.operators.ranking import row_numbers
from pricewright.runtime import checkpoint_with_size
from pricewright.sources.folders import Folder

_PREDICTORS = {
    predictor.__name__: predictor
    for predictor in (
        LinearModel,
        CodedLinearModel,
        PrunedTree,
        TreeEnsemble,
        Forest,
        ClassForest,
        WeightedMedian,
        NeighbourModel,
        Network,
        KernelModel,
        SoftmaxModel,
        VotingForest,
        OneAgainstRest,
    )
}


@dataclass(frozen=True)
class FittedModel:
    """A fitted preprocessor and predictor. For classifiers, `classes` holds the class names."""

    preprocessor: Preprocessor
    predictor: Predictor
    classes: Sequence[str] | None = None

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions to `df` as `output_col`. Raise a ValueError naming any missing input column."""
        aliases = {
            name: f"input{index}"
            for index, name in enumerate(df.columns)
            if name != output_col
        }
        features_df = self.preprocessor.transform(
            df, {alias: quote(name) for name, alias in aliases.items()}
        )
        prediction_expr = (
            f"{literal(self.classes)}[int(prediction)]"
            if self.classes
            else "prediction"
        )
        return self.predictor.transform(features_df).selectExpr(
            *aliased(aliases | {output_col: prediction_expr})
        )

    def importances(self, spark: SparkSession) -> DataFrame | None:
        """Rank features by descending importance or signed coefficient. Return None if the model has neither."""
        weights = self.predictor.importances()
        if weights is None:
            return None
        importances_df = indexed_values(spark, weights).withColumnRenamed(
            "value", "importance"
        )
        joined_df = self.preprocessor.written_out_table(spark).join(
            importances_df.hint("merge"), "index"
        )
        ranked_df = row_numbers(
            checkpoint_with_size(joined_df),
            [],
            [F.desc("importance"), "feature", "index"],
        )
        return ranked_df.selectExpr(
            "feature", "source_column", "importance", "int(position) AS position"
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder. `model.json` is written last so that a partial save cannot be loaded."""
        self.preprocessor.save(folder)
        predictor = (
            self.predictor.model
            if isinstance(self.predictor, OnIndicators)
            else self.predictor
        )
        predictor.save(folder / "predictor")
        folder.write_document(
            "model", {"predictor": type(predictor).__name__, "classes": self.classes}
        )

    @classmethod
    def load(cls, folder: Folder) -> FittedModel:
        """Load a saved model. It contains SQL that will be executed, so only load from trusted folders."""
        metadata = folder.read_document("model")
        predictor = _PREDICTORS[metadata["predictor"]].load(folder / "predictor")
        preprocessor = Preprocessor.load(folder)
        if preprocessor.levels and not isinstance(predictor, CodedLinearModel):
            predictor = OnIndicators(predictor, preprocessor.levels)
        return cls(preprocessor, predictor, metadata["classes"])
