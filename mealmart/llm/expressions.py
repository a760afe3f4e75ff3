"""Shared column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, from_json, lit, transform, translate


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
