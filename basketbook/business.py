"""Source tables and the derived views shared by most jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.clock import day
from basketbook.functions.columns import known
from basketbook.operators import audience, baskets, costs, payments
from basketbook.policy import TaxPolicy
from basketbook.sources.tables import SourceTables


class BusinessDataset(SourceTables):
    """Lazy DataFrames over one source folder. No data is computed or persisted here."""

    def __init__(
        self, spark: SparkSession, folder: str, tax: TaxPolicy = TaxPolicy()
    ) -> None:
        super().__init__(spark, folder)
        self.tax = tax

    @cached_property
    def paid_orders(self) -> DataFrame:
        """Paid orders, derived from the user action log."""
        return payments.paid_orders(self.user_actions)

    @cached_property
    def paid_baskets(self) -> DataFrame:
        """Paid orders with their baskets."""
        return baskets.paid_baskets(self.orders, self.user_actions)

    @cached_property
    def order_values(self) -> DataFrame:
        """All orders with their basket value."""
        return baskets.order_values(self.orders, self.products)

    @cached_property
    def book(self) -> DataFrame:
        """Order facts: all orders with their value and payment status."""
        return baskets.build_order_facts(self.orders, self.products, self.user_actions)

    @cached_property
    def taxed_products(self) -> DataFrame:
        """The product catalogue with VAT per product."""
        if self.tax.reduced_names is None:
            return baskets.with_vat(self.products, self.reduced_vat_names, self.tax)
        names = F.lit(list(self.tax.reduced_names)).cast("array<string>")
        reduced_names_df = self.spark.range(1).select(F.explode(names).alias("name"))
        return baskets.with_vat(self.products, reduced_names_df, self.tax)

    @cached_property
    def taxed_book(self) -> DataFrame:
        """The order facts in `book`, with VAT per order."""
        return baskets.build_order_facts(
            self.orders, self.taxed_products, self.user_actions
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Paid orders that have a basket value."""
        return baskets.sales(self.book)

    @cached_property
    def customer_sales(self) -> DataFrame:
        """The `user_id`, `date` and `revenue` of sales with a non-null user and date."""
        return self.sales.filter(known("user_id", "date")).select(
            "user_id", "date", "revenue"
        )

    @cached_property
    def visits(self) -> DataFrame:
        """The `user_id` and `date` of every action with a non-null user and timestamp."""
        valid_actions = self.user_actions.filter(known("user_id", "time"))
        return valid_actions.select("user_id", day("time").alias("date"))

    @cached_property
    def audience(self) -> DataFrame:
        """Input rows for the per-user metrics."""
        return audience.build_audience_rows(self.book, self.orders, self.user_actions)

    @cached_property
    def user_days(self) -> DataFrame:
        """Activity and payments per user and day."""
        order_facts = baskets.build_full_order_facts(
            self.orders, self.products, self.user_actions
        )
        return audience.user_days(order_facts, self.user_actions)

    @cached_property
    def first_seen(self) -> DataFrame:
        """Each user's first-seen date."""
        return audience.get_user_first_seen(self.user_actions)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Deliveries that couriers are paid for."""
        return costs.get_paid_deliveries(self.courier_actions, self.paid_orders)

    @cached_property
    def courier_days(self) -> DataFrame:
        """Payable delivery counts per courier and date."""
        return costs.courier_days(self.courier_actions, self.paid_orders)
