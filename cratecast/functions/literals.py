"""Collection literals, each sent to the JVM in one call rather than one per element and constant-folded once."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable[str | int | float], element_type: str) -> Column:
    """Build an array literal that keeps its element type even when empty."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
