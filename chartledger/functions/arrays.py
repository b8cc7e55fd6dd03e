"""Arrays as constants of a plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Numbers, texts or dates as one constant. `lit` would make a JVM call and a node for each."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
