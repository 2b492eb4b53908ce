"""shopgauge: marketplace order analytics as composable Spark DataFrame jobs.

The package loads raw marketplace exports (customers, orders, items, payments,
reviews, products, sellers, geolocation and a category lookup), cleans and
validates them, and answers the business questions a shop team asks: who the
best customers are (RFM segmentation), where revenue comes from, how payments
and deliveries perform under a shared filter, and what a given customer,
order, product or seller looks like in detail.

Every job is a function from DataFrames to a DataFrame; nothing is collected
unless a job needs a small, size-bounded planning value.
"""

from shopgauge.model import OrderFilter, Tables
from shopgauge.sources.tables import load_tables, read_raw_tables

__all__ = ["OrderFilter", "Tables", "load_tables", "read_raw_tables"]
