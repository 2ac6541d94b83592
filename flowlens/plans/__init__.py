"""Jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (packets, frames,
flow_records, training_flows, traffic_records, alerts, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, used to test it."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
