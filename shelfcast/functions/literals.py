"""Helpers for building large literals and arrays with few Py4J calls during plan construction."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(values: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds.

    Using ``F.lit`` directly would take one call and one expression per element.
    """
    return from_json(lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def sql_array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
