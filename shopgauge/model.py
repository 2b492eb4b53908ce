"""Data model: raw and stored table definitions, the loaded dataset, the dashboard filter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# Raw export table names, as the load job receives them.
RAW_TABLES = (
    "customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)

# Raw table -> stored table name used by the snapshot and the constraint checks.
STORED_NAMES = {
    "customers": "customers",
    "shop_orders": "orders",
    "order_items": "order_items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "category_translation": "product_category_name_translation",
}

# The six tables the load job cleans; the other three are stored as received.
CLEANED_RAW_TABLES = (
    "customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
)

# Declared columns of each raw export, in file order. Every column is text in
# the CSV exports; the Parquet exports already carry int and double columns.
RAW_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

# Declared Spark types of the stored (conformed) tables; unlisted columns are strings.
TIMESTAMP_COLUMNS = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
MONEY_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}
INT_COLUMNS = {
    "customers": ("customer_zip_code_prefix",),
    "order_items": ("order_item_id",),
    "order_payments": ("payment_sequential", "payment_installments"),
    "order_reviews": ("review_score",),
    "sellers": ("seller_zip_code_prefix",),
    "geolocation": ("geolocation_zip_code_prefix",),
}
DOUBLE_COLUMNS = {
    "products": (
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "geolocation": ("geolocation_lat", "geolocation_lng"),
}

# The export misspells two product measures; stored tables use the corrected names.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}
PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Defaults the load job writes into null text fields.
TEXT_DEFAULTS = {
    "products": {"product_category_name": "Unknown"},
    "order_reviews": {"review_comment_title": "No Title", "review_comment_message": "No Review"},
}

# Column clustering used when a table is deduplicated: later joins on the same
# key can then reuse the partitioning instead of shuffling again.
CLUSTER_KEYS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "products": "product_id",
}

# Primary keys of the stored tables (payments use the generated payment_id).
PRIMARY_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "order_item_id"),
    "reviews": ("review_id", "order_id"),
    "payments": ("payment_id",),
}

# Declared foreign keys: name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fk_payment_order", "payments", "order_id", "orders", "order_id"),
    ("fk_review_order", "reviews", "order_id", "orders", "order_id"),
    ("fk_order", "order_items", "order_id", "orders", "order_id"),
    ("fk_product", "order_items", "product_id", "products", "product_id"),
    ("fk_seller", "order_items", "seller_id", "sellers", "seller_id"),
)

# Declared column rules of the stored schema: (stored table, column, rule).
COLUMN_RULES = (
    ("customers", "customer_unique_id", "not_null"),
    ("customers", "customer_id", "max_length_50"),
    ("customers", "customer_unique_id", "max_length_50"),
    ("customers", "customer_city", "max_length_100"),
    ("customers", "customer_state", "max_length_5"),
    ("products", "product_id", "max_length_50"),
    ("products", "product_category_name", "max_length_100"),
    ("sellers", "seller_id", "max_length_50"),
    ("sellers", "seller_city", "max_length_100"),
    ("sellers", "seller_state", "max_length_10"),
    ("order_items", "order_id", "max_length_50"),
    ("order_items", "product_id", "max_length_50"),
    ("order_items", "seller_id", "max_length_50"),
    ("payments", "order_id", "max_length_50"),
    ("payments", "payment_type", "max_length_50"),
    ("reviews", "review_id", "max_length_50"),
    ("reviews", "order_id", "max_length_50"),
    ("geolocation", "geolocation_city", "max_length_100"),
    ("geolocation", "geolocation_state", "max_length_5"),
)

# RFM segment names in rule order; the first matching rule wins.
SEGMENT_ORDER = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Hibernating",
    "Needs Attention",
)

# The one order status every dashboard report keeps, compared exactly.
DELIVERED = "delivered"


TABLE_FIELDS = (
    "customers",
    "orders",
    "order_items",
    "payments",
    "reviews",
    "products",
    "sellers",
    "geolocation",
    "translation",
)


class Tables:
    """The loaded dataset: cleaned, typed DataFrames under their stored names.

    ``orders`` is the cleaned ``shop_orders`` export, ``payments`` the cleaned
    ``order_payments`` and ``reviews`` the cleaned ``order_reviews``. Tables
    may be given as DataFrames or as zero-argument builders; a builder runs on
    first access only, so a job plans just the tables it touches.
    """

    __slots__ = ("_sources", "_built")

    def __init__(self, **tables):
        unknown = set(tables) - set(TABLE_FIELDS)
        missing = set(TABLE_FIELDS) - set(tables)
        if unknown or missing:
            raise TypeError(f"Tables needs exactly {TABLE_FIELDS}; unknown {sorted(unknown)}, missing {sorted(missing)}")
        self._sources = dict(tables)
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source if isinstance(source, DataFrame) else source()
        return self._built[name]

    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    order_items = property(lambda self: self._get("order_items"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    products = property(lambda self: self._get("products"))
    sellers = property(lambda self: self._get("sellers"))
    geolocation = property(lambda self: self._get("geolocation"))
    translation = property(lambda self: self._get("translation"))

    def with_tables(self, **changes) -> "Tables":
        sources = {name: self._built.get(name, self._sources[name]) for name in TABLE_FIELDS}
        sources.update(changes)
        return Tables(**sources)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in TABLE_FIELDS}

    def __repr__(self) -> str:
        return f"Tables({', '.join(TABLE_FIELDS)})"


ALL = "All"


@dataclass(frozen=True)
class OrderFilter:
    """The dashboard's shared filter. ``None`` or ``"All"`` turns a part off.

    Dates are inclusive bounds on the purchase date; with no bounds every order
    with a purchase time passes, which equals the default bounds of
    ``order_date_bounds``.
    """

    start: date | str | None = None
    end: date | str | None = None
    state: str | None = None
    segment: str | None = None
    payment_type: str | None = None

    @staticmethod
    def _active(value):
        return None if value is None or value == ALL else value

    @property
    def active_state(self):
        return self._active(self.state)

    @property
    def active_segment(self):
        return self._active(self.segment)

    @property
    def active_payment_type(self):
        return self._active(self.payment_type)

    @property
    def active_start(self):
        return self._active(self.start)

    @property
    def active_end(self):
        return self._active(self.end)


DEFAULT_FILTER = OrderFilter()
