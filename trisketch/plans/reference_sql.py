"""All reference SQL, by query name: DuckDB over the tables registered as views under their names."""

from __future__ import annotations

from trisketch.plans.frequency_sql import FREQUENCY_SQL
from trisketch.plans.graph_sql import GRAPH_SQL


def reference_sql() -> dict[str, str]:
    return {**GRAPH_SQL, **FREQUENCY_SQL}
