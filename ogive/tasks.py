"""Prediction task types, as stored in run records and the prediction log."""

REGRESSION = "regression"
COUNT_REGRESSION = "count_regression"
BINARY = "binary_classification"
MULTICLASS = "multiclass_classification"
ORDINAL = "ordinal_classification"

NUMERIC_TASKS = (REGRESSION, COUNT_REGRESSION)
CLASSIFICATION_TASKS = (BINARY, MULTICLASS, ORDINAL)

# Minimum probability for classifying a row as positive, unless overridden by the run or the request.
DEFAULT_THRESHOLD = 0.5
