"""Target column definition: task type, training row selection and prediction columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    array,
    columns,
    case_when,
    is_not_missing,
    literal,
    number,
    is_in,
    quoted,
)
from ogive.operators.cleaning import filter_complete_cases
from ogive.tables import ROW_ID
from ogive.tasks import (
    BINARY,
    CLASSIFICATION_TASKS,
    COUNT_REGRESSION,
    MULTICLASS,
    NUMERIC_TASKS,
    ORDINAL,
    REGRESSION,
)
from ogive.validation import require, require_columns, require_numeric

MIN_ROWS = 3
MAX_CLASSES = 100


@dataclass(frozen=True)
class LabelStats:
    """Training label statistics: row count, mean, variance and, for classification, per-class row counts."""

    rows: int
    mean: float
    variance: float
    class_rows: Sequence[int] = ()


@dataclass(frozen=True)
class Target:
    """The column to predict.

    ``classes`` is ordered (negative, positive) for binary tasks, reference class first for multiclass tasks, and
    lowest first for ordinal tasks.
    """

    name: str
    task: str = REGRESSION
    classes: Sequence = ()

    def __post_init__(self):
        require(
            self.task in (*NUMERIC_TASKS, *CLASSIFICATION_TASKS),
            f"Unknown task type {self.task}.",
        )
        require(len(set(self.classes)) == len(self.classes), "A class is listed twice.")
        require(
            self.task != BINARY or len(self.classes) == 2,
            f"{self.name} must have exactly two classes.",
        )
        require(
            not self.has_many_classes or len(self.classes) >= 3,
            f"{self.name} must have at least three classes.",
        )

    @classmethod
    def of_classes(cls, df: DataFrame, name: str, positive: object = None) -> "Target":
        """Infer the classes from the column: binary if ``positive`` is given, otherwise multiclass in sorted order."""
        distinct_rows = (
            filter_complete_cases(df, [name])
            .select(quoted(name))
            .distinct()
            .take(MAX_CLASSES + 1)
        )
        require(
            len(distinct_rows) <= MAX_CLASSES, f"{name} has over {MAX_CLASSES} classes."
        )
        classes = sorted(row[0] for row in distinct_rows)
        if positive is None:
            return cls(name, MULTICLASS, classes)
        require(
            positive in classes,
            f"The positive class {positive} does not occur in {name}.",
        )
        return cls(
            name, BINARY, [*(other for other in classes if other != positive), positive]
        )

    @property
    def has_many_classes(self) -> bool:
        """Whether the task is multiclass or ordinal, so that a prediction has one probability per class."""
        return self.task in (MULTICLASS, ORDINAL)

    @property
    def label(self) -> str:
        """SQL expression for the numeric training label: the target value or its class index."""
        if not self.classes:
            return number(self.name)
        return case_when(
            (f"{quoted(self.name)} = {literal(value)}", f"{i}D")
            for i, value in enumerate(self.classes)
        )

    @property
    def outcome(self) -> str:
        """SQL expression for the observed outcome, aliased to its column name in the prediction log."""
        if self.has_many_classes:
            return f"get({self.class_texts}, INT({self.label})) AS actual_class"
        return (
            f"{self.label} = 1 AS is_positive"
            if self.task == BINARY
            else f"{self.label} AS actual_value"
        )

    def predictions(self, estimate: str, threshold: str | None = None) -> list[str]:
        """Return SQL expressions that derive the prediction columns from a model's raw output.

        Without a threshold, the most probable class is predicted and ties go to the class listed first.
        """
        if self.has_many_classes:
            labels = self.class_texts
            indices = range(len(self.classes))
            structs = (
                f"struct({labels}[{i}] AS label, {estimate}[{i}] AS probability)"
                for i in indices
            )
            argmax = f"INT(array_position({estimate}, array_max({estimate}))) - 1"
            return [
                f"{array(structs)} AS class_probabilities",
                f"get({labels}, {argmax}) AS predicted_class",
            ]
        if self.task == BINARY:
            positive = (
                f"{estimate} >= {threshold}" if threshold else f"{estimate} > 0.5D"
            )
            return [f"{estimate} AS probability", f"{positive} AS predicted_positive"]
        return [f"{estimate} AS predicted_value"]

    def usable_rows(
        self, df: DataFrame, features: Sequence[str], key: str = ROW_ID
    ) -> DataFrame:
        """Select the key, feature and target columns, dropping rows with a missing target or an unlisted class."""
        require_columns(df, features)
        require(
            self.name not in features,
            f"The target {self.name} cannot also be a feature.",
        )
        (require_columns if self.classes else require_numeric)(df, [self.name])
        has_valid_label = (
            is_in(quoted(self.name), self.classes)
            if self.classes
            else is_not_missing(df, self.name)
        )
        selected_columns = [
            name for name in df.columns if name in (key, self.name, *features)
        ]
        return df.where(has_valid_label).select(*map(quoted, selected_columns))

    def unlisted_labels(self, df: DataFrame) -> DataFrame:
        """Return the row count of each non-missing target value that is not in ``classes``."""
        unlisted_df = filter_complete_cases(df, [self.name]).where(
            f"NOT {is_in(quoted(self.name), self.classes)}"
        )
        return unlisted_df.groupBy(
            *columns(f"STRING({quoted(self.name)}) AS label")
        ).agg(*columns("count(*) AS row_count"))

    def check(self, df: DataFrame, min_class_rows: int = 1) -> LabelStats:
        """Validate that the usable rows in ``df`` can train this task, and return their label statistics."""
        class_counts = array(f"count_if(y = {i})" for i in range(len(self.classes)))
        *stats, num_invalid = (
            df.selectExpr(f"{self.label} AS y")
            .selectExpr(
                "count(*)",
                "avg(y)",
                "var_samp(y)",
                class_counts,
                "count_if(y < 0 OR y <> rint(y))",
            )
            .first()
        )
        stats = LabelStats(*stats)
        rare_classes = [
            str(name)
            for name, count in zip(self.classes, stats.class_rows, strict=True)
            if count < min_class_rows
        ]
        require(
            not rare_classes,
            f"{self.name} needs {len(self.classes)} classes of at least {min_class_rows} row(s) each; "
            f"too few rows have: {', '.join(rare_classes)}.",
        )
        require(
            stats.rows >= MIN_ROWS,
            f"A model of {self.name} needs at least {MIN_ROWS} usable rows.",
        )
        require(
            self.task != COUNT_REGRESSION or not num_invalid,
            f"{num_invalid} values of {self.name} are negative or fractional.",
        )
        return stats

    @property
    def class_texts(self) -> str:
        """SQL expression for the array of class labels cast to strings."""
        return array(f"STRING({literal(value)})" for value in self.classes)
