"""One name for each city, however it is spelt, with its customers, sellers and revenue.

City names are free text, but a state and postal prefix say where a record is. Names that occur at the same
prefix belong to one city, and so do prefixes of a state that share a name. Cities are the connected
components of that graph, which links names only: its size is that of the postal directory,
not of the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.numeric import round2
from shopgauge.model import Tables
from shopgauge.operators.cleaning import drop_duplicate_rows
from shopgauge.operators.components import connected_components
from shopgauge.plans.customers import payment_stats
from shopgauge.plans.filters import scoped_orders

PLACE = ("state", "zip_code_prefix")

#: Compares text without regard to accents.
ACCENT_BLIND = "UNICODE_AI"


def place_names(t: Tables) -> DataFrame:
    """state, zip_code_prefix, name and rows: how often each city name occurs at each place."""
    tables = {"customer": t.customers, "seller": drop_duplicate_rows(t.sellers), "geolocation": drop_duplicate_rows(t.geolocation)}
    named = None
    for prefix, rows in tables.items():
        name = F.lower(F.regexp_replace(f"{prefix}_city", r"(?U)^\s+|\s+$", ""))
        found = (
            rows.select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_zip_code_prefix").alias("zip_code_prefix"), name.alias("name"))
            .where("name != ''")
            .groupBy(*PLACE, "name")
            .agg(F.count("*").alias("rows"))
        )
        named = found if named is None else named.unionByName(found)
    return named.groupBy(*PLACE, "name").agg(F.sum("rows").alias("rows"))


def city_places(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The places of each city, and each city's name and number of spellings, from ``place_names``.

    ``city_id`` is the state with one of the city's names.
    """
    spelt_alike = names.groupBy("state", F.collate("name", ACCENT_BLIND).alias("alike")).agg(F.collect_set("name").alias("names"))
    nodes = spelt_alike.select("state", F.explode("names").alias("name"), F.struct("state", F.array_min("names").alias("name")).alias("node"))
    at = names.join(nodes, ["state", "name"]).checkpoint()
    first = at.groupBy(*PLACE).agg(F.min("node").alias("first"))
    city = connected_components(at.join(first, [*PLACE]).select(F.col("first").alias("a"), F.col("node").alias("b")))
    places = first.join(city, F.col("first") == F.col("node"), "left").select(*PLACE, F.coalesce("component", "first").alias("city_id"))
    spellings = at.join(places, [*PLACE]).groupBy("city_id", "name").agg(F.sum("rows").alias("rows"))
    cities = spellings.groupBy("city_id").agg(
        F.min_by("name", F.struct(-F.col("rows"), "name")).alias("city"), F.count("*").alias("spellings")
    )
    return places, cities


def city_sales(t: Tables) -> DataFrame:
    """Per city: its most frequent name, its spellings, customers, sellers and delivered revenue.

    Places where no record names a city are left out; elsewhere, records without a city name
    count in the city of their place. Needs a checkpoint folder.
    """
    places, cities = city_places(place_names(t).checkpoint())
    spent = scoped_orders(t).select("order_id", "customer_id").join(payment_stats(t.payments), "order_id").groupBy("customer_id").agg(F.sum("pay_sum").alias("spent"))
    # Reduced to places before they meet their city, so that a large city loads no single task.
    customers = (
        t.customers.join(spent, "customer_id", "left")
        .groupBy(F.col("customer_state").alias("state"), F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count("*").alias("customers"), F.sum("spent").alias("spent"))
    )
    sellers = (
        drop_duplicate_rows(t.sellers)
        .groupBy(F.col("seller_state").alias("state"), F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count("*").alias("sellers"))
    )
    return (
        places.join(customers, [*PLACE], "left")
        .join(sellers, [*PLACE], "left")
        .groupBy("city_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "sellers", "spent")])
        .join(cities, "city_id")
        .select("city_id.state", "city", "spellings", "customers", "sellers", round2(F.col("spent")).alias("revenue"))
    )
