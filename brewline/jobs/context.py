"""A load run: its inputs, its clock and batch id, and where it writes.

Jobs take the landing folder as an argument and build every intermediate
frame lazily through one :class:`Run`, so a job that needs, say, clean
billing lines twice builds the plan once. Clock and batch id are fixed per
run (and can be passed in), so every row a run stamps carries the same values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from brewline.functions import vocab
from brewline.plans import gold, silver
from brewline.sources.landed import read_landed
from brewline.storage import LayerStore


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    spark: SparkSession
    landing_dir: str
    batch_id: str = ""
    at: datetime | None = None
    store: LayerStore | None = None
    _memo: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.at is None:
            self.at = now_utc()
        if not self.batch_id:
            self.batch_id = f"load_{self.at:%Y%m%dT%H%M%S}"

    def tables(self) -> LayerStore:
        if self.store is None:
            self.store = LayerStore(self.spark)
        return self.store

    def use(self, key: str, df: DataFrame) -> Run:
        """Supplies an already built frame (for example a stored table) for one step."""
        self._memo[key] = df
        return self

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # raw feeds ---------------------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        return self._get(f"raw:{feed}", lambda: read_landed(self.spark, self.landing_dir, feed))

    # silver ------------------------------------------------------------------
    def clean_billing(self) -> DataFrame:
        return self._get("clean_billing", lambda: silver.clean_billing(self.raw("billing_lines")))

    def settled_billing(self) -> DataFrame:
        return self._get("settled_billing", lambda: silver.settle_billing_versions(self.clean_billing()))

    def invoices(self) -> DataFrame:
        return self._get("invoices", lambda: silver.billing_facts(self.settled_billing(), vocab.INVOICE_TYPE))

    def credit_memos(self) -> DataFrame:
        return self._get("credit_memos", lambda: silver.billing_facts(self.settled_billing(), vocab.CREDIT_MEMO_TYPE))

    def customers(self) -> DataFrame:
        return self._get("customers", lambda: silver.clean_customers(self.raw("customer_master")))

    def materials(self) -> DataFrame:
        return self._get("materials", lambda: silver.clean_materials(self.raw("material_master")))

    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: silver.build_dim_product(self.raw("material_master")))

    def dim_distributor(self) -> DataFrame:
        return self._get("dim_distributor", lambda: silver.build_dim_distributor(self.raw("distributor_sheets")))

    def order_rows(self) -> DataFrame:
        """Landed order syncs opened into fields (the bronze order rows, without stamps)."""
        return self._get("order_rows", lambda: silver.parse_order_bodies(self.raw("order_syncs")))

    def orders(self) -> DataFrame:
        return self._get("orders", lambda: silver.clean_orders(self.order_rows()))

    # gold --------------------------------------------------------------------
    def dim_outlet(self, layout: str = gold.CONFORMED) -> DataFrame:
        return self._get(f"dim_outlet:{layout}", lambda: gold.build_dim_outlet(self.customers(), layout))

    def repaired(self) -> DataFrame:
        return self._get("repaired", lambda: gold.repair_billing(self.invoices(), self.dim_outlet()))

    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: gold.build_dim_date(self.raw("holiday_calendar")))

    def fact_sales_daily(self, layout: str = gold.CONFORMED) -> DataFrame:
        return self._get(f"fact:{layout}", lambda: gold.build_fact_sales_daily(self.repaired(), layout))
