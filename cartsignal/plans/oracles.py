"""DuckDB SQL stating what jobs return, over the input tables as views under their names.

Each file NAME.sql beside the jobs states one job's result, written join by join
and independently of the Spark code; tests compare the two on the test tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("cartsignal.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
