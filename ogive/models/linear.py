"""Linear and generalized linear models, scored with native Spark SQL expressions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.sql import array, constant, literal, number, quoted
from ogive.operators.encoding import CategoryInput, Encoder
from ogive.sources.files import Folder

# SQL templates that map the linear predictor to the response, for single-output links.
INVERSE_LINKS = {
    "identity": "({})",
    "log": "exp({})",
    "logit": "(1 / (1 + exp(-({}))))",
}


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model with an identity, log, logit, softmax or cumulative link.

    Each row of ``coefficients`` starts with the intercept. Statistical fits also store the coefficient
    ``covariance``. For least squares it is unscaled and must be multiplied by ``error_variance``, which
    was estimated with ``degrees`` degrees of freedom.
    """

    link: str
    coefficients: Sequence[Sequence[float]]
    cuts: Sequence[float] = ()
    covariance: Sequence[Sequence[float]] | None = None
    error_variance: float = 1.0
    degrees: float | None = None

    @property
    def parameters(self) -> list[Sequence]:
        """The fitted parameters that determine the predictions."""
        return [self.coefficients, self.cuts]

    def helpers(self, encoder: Encoder) -> dict[str, Callable[[DataFrame], DataFrame]]:
        """Return a transform that adds the linear predictors as a helper column, if the estimate reuses them."""
        if self.link in INVERSE_LINKS:
            return {}
        scores_expr = array(encoder.linear(row) for row in self.coefficients)
        return {
            self._scores: lambda df: df.selectExpr(
                "*", f"{scores_expr} AS {self._scores}"
            )
        }

    def estimate(self, encoder: Encoder) -> str:
        """Build the SQL expression for the expected value, positive-class probability or class probabilities."""
        if self.link in INVERSE_LINKS:
            return INVERSE_LINKS[self.link].format(encoder.linear(self.coefficients[0]))
        scores = [f"{self._scores}[{i}]" for i in range(len(self.coefficients))]
        if self.link == "softmax":
            return array(
                f"1 / ({' + '.join(f'exp({other} - {score})' for other in scores)})"
                for score in scores
            )
        cumulative_probs = [
            "0",
            *(
                INVERSE_LINKS["logit"].format(f"{literal(cutpoint)} - {scores[0]}")
                for cutpoint in self.cuts
            ),
            "1",
        ]
        return array(
            f"{upper} - {lower}"
            for lower, upper in zip(cumulative_probs, cumulative_probs[1:])
        )

    def save(self, folder: Folder) -> dict:
        """Serialize the predictor to a dict for the model metadata. No additional files are written."""
        return asdict(self)

    @classmethod
    def load(cls, folder: Folder, metadata: dict) -> "LinearPredictor":
        """Restore a predictor from the output of :meth:`save`."""
        return cls(**metadata)

    @property
    def _scores(self) -> str:
        return f"_scores_{id(self)}"


def select_model_estimate(
    encoders: Sequence[Encoder], predictors: Sequence[LinearPredictor], index_expr: str
) -> str:
    """Build the SQL expression for the estimate of the model selected by ``index_expr``.

    All models must share the same features and single-output link. Parameters are looked up in constant
    arrays, so the generated code does not grow with the number of models.
    """

    def lookup(values: Iterable[float | None]) -> str:
        return f"{constant(list(values))}[{index_expr}]"

    weights = [np.asarray(predictor.coefficients[0][1:]) for predictor in predictors]
    term_exprs = [lookup(predictor.coefficients[0][0] for predictor in predictors)]
    for i, inputs in enumerate(
        zip(*(encoder.numbers for encoder in encoders), strict=True)
    ):
        centred_expr = f"coalesce({number(inputs[0].name)}, {lookup(x.fill for x in inputs)}) - {lookup(x.centre for x in inputs)}"
        term_exprs.append(
            f"({centred_expr}) * {lookup(w[i] / x.scale for w, x in zip(weights, inputs, strict=True))}"
        )
    for blocks in zip(*(encoder.blocks() for encoder in encoders), strict=True):
        name = blocks[0][0].name
        levels = sorted({level for category, _ in blocks for level in category.levels})
        effects = [
            dict(zip(c.levels, w[block], strict=True))
            for w, (c, block) in zip(weights, blocks, strict=True)
        ]
        effect_table = constant(
            [[effect.get(level, 0) for level in levels] for effect in effects],
            "array<array<double>>",
        )
        level_effect = f"coalesce(get({effect_table}[{index_expr}], {CategoryInput(name, levels).index}), 0D)"
        imputed_effect = lookup(
            effect.get(category.fill, 0)
            for effect, (category, _) in zip(effects, blocks, strict=True)
        )
        term_exprs.append(
            f"IF({quoted(name)} IS NULL, {imputed_effect}, {level_effect})"
        )
    return INVERSE_LINKS[predictors[0].link].format(" + ".join(term_exprs))
