"""DuckDB SQL stating what several queries return, independently of Spark.

Each ``brewline/sql/<query>.sql`` file is named after the query it states
and runs over the landed feeds registered as views under their feed names.
Files starting with ``_`` are shared steps (clean billing lines, settled
versions, customers, outlets, repaired invoices); every query is prefixed
with all of them as common table expressions, and DuckDB inlines only the
ones a query uses. ``{date:COL}`` stands for the ERP date parsing of a column.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared steps, in dependency order: (CTE name, fragment file or inline SQL).
_STEPS = (
    ("clean_billing", "_clean_billing"),
    ("settled_billing", "_settled_billing"),
    ("kept_billing", "_kept_billing"),
    ("invoices", "SELECT * FROM kept_billing WHERE billing_type = 'F2'"),
    ("credit_memos", "SELECT * FROM kept_billing WHERE billing_type = 'G2'"),
    ("customers", "_customers"),
    ("dim_outlet", "_dim_outlet"),
    ("repaired", "_repaired"),
    ("materials", "_materials"),
    ("dim_product", "_dim_product"),
    ("dim_date", "_dim_date"),
    ("dim_distributor", "_dim_distributor"),
    ("order_rows", "_order_rows"),
    ("orders_clean", "_orders_clean"),
    ("region_names", "_region_names"),
    ("outlet_history", "_outlet_history"),
)


def _read(name: str) -> str:
    return resources.files("brewline.sql").joinpath(f"{name}.sql").read_text()


def _expand_dates(sql: str) -> str:
    template = "\n".join(line for line in _read("_erp_date").splitlines() if not line.startswith("--"))
    return re.sub(r"\{date:(\w+)\}", lambda m: "(" + template.replace("{x}", m.group(1)) + ")", sql)


def prelude() -> str:
    """The shared steps as one WITH clause."""
    parts = []
    for name, src in _STEPS:
        body = _read(src) if src.startswith("_") else src
        parts.append(f"{name} AS (\n{_expand_dates(body).strip()}\n)")
    return "WITH " + ",\n".join(parts) + "\n"


def query(name: str) -> str:
    """Complete SQL of one query."""
    body = _expand_dates(_read(name)).strip()
    if body.upper().startswith("WITH "):
        return prelude().rstrip() + ",\n" + body[5:]
    return prelude() + body


def all_queries() -> dict[str, str]:
    """Query name to complete SQL, for every SQL file shipped with the library."""
    names = sorted(f.name[:-4] for f in resources.files("brewline.sql").iterdir()
                   if f.name.endswith(".sql") and not f.name.startswith("_"))
    return {n: query(n) for n in names}
