"""Scoring and persistence for a fitted model and its preprocessing."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.sql import case_when, literal, quoted
from ogive.models.linear import INVERSE_LINKS, LinearPredictor, select_model_estimate
from ogive.models.nearest import NearestPredictor
from ogive.models.target import Target
from ogive.models.trees.predictors import PartitionedForest, SingleTree, TreeEnsemble
from ogive.operators.encoding import Encoder
from ogive.sources.files import Folder

METADATA_FILE = "model.json"

Predictor = (
    LinearPredictor | NearestPredictor | SingleTree | TreeEnsemble | PartitionedForest
)

_PREDICTORS = {
    predictor_cls.__name__: predictor_cls for predictor_cls in Predictor.__args__
}


@dataclass(frozen=True)
class Model:
    """A fitted model with all the state needed for scoring. Nothing is fitted on the data being scored."""

    name: str
    target: Target
    encoder: Encoder
    predictor: Predictor
    settings: Mapping[str, object] = field(default_factory=dict)
    threshold: float | None = None

    def predict(self, df: DataFrame, threshold: str | None = None) -> DataFrame:
        """Add the task's prediction columns.

        Depending on the task, these are ``predicted_value``; ``probability`` and ``predicted_positive``; or
        ``class_probabilities`` and ``predicted_class``. ``threshold`` is a SQL expression that overrides the
        saved threshold.
        """
        prepared_df, (estimate_expr,) = add_prediction_columns(df, [self])
        threshold = threshold or (
            None if self.threshold is None else literal(self.threshold)
        )
        scored_df = prepared_df.selectExpr(
            *map(quoted, df.columns), f"{estimate_expr} AS _estimate"
        )
        return scored_df.selectExpr(
            *map(quoted, df.columns), *self.target.predictions("_estimate", threshold)
        )

    def identity(self) -> str:
        """Return a content-based run ID that is stable across refits and unique to this model.

        Parameters are hashed at single precision so that summation order does not affect the ID. Models backed by
        stored rows (nearest neighbours and partitioned forests) get a new random ID on every call.
        """
        if not isinstance(self.predictor, LinearPredictor | TreeEnsemble):
            return str(uuid.uuid4())
        scaling = [
            (feature.fill or 0, feature.centre, feature.scale)
            for feature in self.encoder.numbers
        ]
        parameters = (
            np.concatenate([scaling, *self.predictor.parameters], axis=None)
            .round(9)
            .astype(np.float32)
            + 0
        )
        metadata = (
            self.name,
            asdict(self.target),
            self.encoder.terms,
            self.settings,
            self.threshold,
        )
        fill_values = [category.fill for category in self.encoder.categories]
        return str(
            uuid.uuid5(
                uuid.NAMESPACE_OID,
                json.dumps([metadata, fill_values]).encode() + parameters.tobytes(),
            )
        )

    def save(self, folder: Folder, run_id: str) -> None:
        """Save the model to a new folder. The metadata file is written last and serves as the completion marker."""
        metadata = {
            "run_id": run_id,
            "name": self.name,
            "target": asdict(self.target),
            "encoder": asdict(self.encoder),
            "kind": type(self.predictor).__name__,
            "predictor": self.predictor.save(folder),
            "settings": self.settings,
            "threshold": self.threshold,
        }
        folder.write_text(
            METADATA_FILE, json.dumps(metadata, default=lambda value: value.tolist())
        )

    @classmethod
    def load(cls, folder: Folder, run_id: str) -> "Model":
        """Load a saved model, verifying that it belongs to the given run."""
        if not folder.has(METADATA_FILE):
            raise FileNotFoundError(f"No model is saved for run {run_id}.")
        metadata = json.loads(folder.read_text(METADATA_FILE))
        if metadata["run_id"] != run_id:
            raise ValueError(
                f"The model stored for run {run_id} belongs to run {metadata['run_id']}."
            )
        predictor = _PREDICTORS[metadata["kind"]].load(folder, metadata["predictor"])
        encoder = Encoder.from_dict(metadata["encoder"])
        return cls(
            metadata["name"],
            Target(**metadata["target"]),
            encoder,
            predictor,
            metadata["settings"],
            metadata["threshold"],
        )


def add_prediction_columns(
    df: DataFrame, models: Sequence[Model]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with the models' deduplicated helper columns, and a SQL expression for each raw output."""
    helpers = {}
    for model in models:
        model.encoder.require_inputs(df)
        helpers |= model.predictor.helpers(model.encoder)
    for add_column in helpers.values():
        df = add_column(df)
    return df, [model.predictor.estimate(model.encoder) for model in models]


def add_selected_prediction_columns(
    df: DataFrame, models: Sequence[Model], index_expr: str
) -> tuple[DataFrame, str]:
    """Like :func:`add_prediction_columns`, but return one SQL expression for the model selected by ``index_expr``."""
    prepared_df, estimate_exprs = add_prediction_columns(df, models)
    if len(models) == 1:
        return prepared_df, estimate_exprs[0]
    signatures = {
        (
            isinstance(m.predictor, LinearPredictor) and m.predictor.link,
            tuple(m.encoder.features),
        )
        for m in models
    }
    (link, _), *other_signatures = signatures
    if link in INVERSE_LINKS and not other_signatures:
        return prepared_df, select_model_estimate(
            [m.encoder for m in models], [m.predictor for m in models], index_expr
        )
    return prepared_df, case_when(
        (f"{index_expr} = {i}", estimate_expr)
        for i, estimate_expr in enumerate(estimate_exprs)
    )
