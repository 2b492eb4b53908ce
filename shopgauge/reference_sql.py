"""Reference SQL for the reports, in DuckDB's dialect, over the raw export tables.

Each statement restates one job's result in plain SQL against the raw tables
(registered as views under their raw names); the tests run both and compare.
The shared prefix defines the loaded tables, the lifetime RFM segments and
the default dashboard scope as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Dashboard jobs that also run over the first half of 2022.
FIRST_HALF_2022 = "CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'"
HALF_YEAR_VARIANTS = {
    "executive_kpis_first_half_2022": "executive_kpis",
    "monthly_revenue_first_half_2022": "monthly_revenue",
    "category_performance_first_half_2022": "category_performance",
    "payment_methods_first_half_2022": "payment_methods",
    "delivery_by_state_first_half_2022": "delivery_by_state",
}


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def loaded_tables_prefix() -> str:
    return _read("shopgauge.sources.sql", "loaded_tables.sql")


def available() -> list[str]:
    names = sorted(
        p.name[: -len(".sql")] for p in resources.files("shopgauge.plans.sql").iterdir() if p.name.endswith(".sql")
    )
    return names + sorted(HALF_YEAR_VARIANTS)


def reference_sql(name: str) -> str:
    """The complete statement for one job: the shared prefix plus its body."""
    base = HALF_YEAR_VARIANTS.get(name, name)
    body = _read("shopgauge.plans.sql", f"{base}.sql").strip()
    prefix = loaded_tables_prefix().rstrip()
    if name in HALF_YEAR_VARIANTS:
        prefix = prefix.replace(
            "WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL",
            f"WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND {FIRST_HALF_2022}",
        )
    return f"{prefix}\n{body}\n"
