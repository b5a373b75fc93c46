"""Unit economics for an order-and-delivery business, built on PySpark."""

from basketbook.policy import CostPolicy, DateRange, TailPolicy, Tariff, TaxPolicy

__all__ = ["CostPolicy", "DateRange", "TailPolicy", "Tariff", "TaxPolicy"]
