"""MLlib models for churn, delivery time, delivery failure and restaurant segmentation."""

SEED = 42
