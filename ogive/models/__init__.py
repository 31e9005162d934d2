"""Statistical and machine-learning models: fitting, selection, diagnostics, explanation and scoring."""
