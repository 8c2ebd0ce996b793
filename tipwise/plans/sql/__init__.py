"""DuckDB reference SQL for the reports, used by the tests as an independent check.

Each ``<name>.sql`` computes the same result as the report of that name over
the raw inputs registered as views (basket_orders, basket_lines, tip_labels,
predict_template). Files that start with ``-- needs: conformed`` are
prefixed with ``conformed_inputs.sql``, the shared definition of valid
orders, labels and lines.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    body = _read(name)
    if body.lstrip().startswith("-- needs: conformed"):
        return _read("conformed_inputs") + ",\n" + body
    return body


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "conformed_inputs.sql")
