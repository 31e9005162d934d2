"""Jobs that fit, validate, explain and apply models."""
