"""Helpers for building large literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (``lit`` makes several per element)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
