"""A small hand-checkable marketplace, built as raw export tables.

All ids, cities and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shopgauge.model import RAW_COLUMNS, RAW_TABLES

_INT = {"customer_zip_code_prefix", "order_item_id", "payment_sequential", "payment_installments",
        "review_score", "seller_zip_code_prefix", "geolocation_zip_code_prefix"}
_DOUBLE = {"product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
           "product_length_cm", "product_height_cm", "product_width_cm", "geolocation_lat", "geolocation_lng"}

EDGE = {
    "customers": """customer_id,customer_unique_id,customer_city,customer_state
c1,u1,sao paulo,SP
c2,u1,rio de janeiro,RJ
c3,u2,santa barbara d'oeste,SP
c4,u3,belo horizonte,MG
c5,u4,mogi-guacu,SP
c6,u5,rio de janeiro,RJ
c7,u6,,""",
    "shop_orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-10 10:00:00,2018-01-15 10:00:00,2018-01-20 00:00:00
o2,c2,delivered,2018-01-31 23:30:00,2018-02-10 11:30:00,2018-02-10 00:00:00
o3,c3,delivered,2018-02-05 00:00:00,2018-02-08 00:00:00,
o4,c4,delivered,2018-03-01 00:00:00,,2018-03-10 00:00:00
o5,c5,delivered,2018-04-01 00:00:00,2018-04-03 00:00:00,2018-04-10 00:00:00
o6,c6,delivered,2018-05-01 00:00:00,2018-05-21 00:00:00,2018-05-15 00:00:00
o7,c3,canceled,2018-05-02 00:00:00,,
o8,c4,delivered,2018-06-01 00:00:00,2018-06-05 00:00:00,2018-06-10 00:00:00""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,80.00
o1,2,voucher,1,20.00
o2,1,boleto,1,200.00
o3,1,credit_card,2,50.00
o4,1,boleto,1,70.00
o5,1,credit_card,1,90.00
o6,1,debit_card,1,10.00
o7,1,credit_card,1,40.00""",
    "order_reviews": """review_id,order_id,review_score
r1,o1,5
r2,o1,3
r3,o2,1
r4,o3,""",
    "order_items": """order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,40.00,10.00
o1,2,p1,s1,40.00,10.00
o2,1,p2,s1,180.00,20.00
o3,1,p3,s2,45.00,5.00""",
    "products": """product_id,product_category_name,product_weight_g
p1,beleza_saude,100
p2,sem_traducao,205
p3,,""",
    "sellers": """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,1000,sao paulo,SP
s2,2000,curitiba,PR
s3,3000,recife,PE""",
    "geolocation": """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
1000,-23.5,-46.6,sao paulo,SP""",
    "category_translation": """product_category_name,product_category_name_english
beleza_saude,health_beauty""",
}


def _type(column: str) -> T.DataType:
    if column in _INT:
        return T.IntegerType()
    if column in _DOUBLE:
        return T.DoubleType()
    return T.StringType()


def _value(column: str, text: str | None):
    if text is None or text == "":
        return None
    if column in _INT:
        return int(text)
    if column in _DOUBLE:
        return float(text)
    return text


def raw_tables(spark, tables: dict[str, str] = EDGE) -> dict:
    """Raw tables with every declared column; blank fields and omitted columns are null."""
    out = {}
    for name in RAW_TABLES:
        lines = tables[name].split("\n")
        header = lines[0].split(",")
        cols = RAW_COLUMNS[name]
        rows = []
        for line in lines[1:]:
            values = dict(zip(header, line.split(",")))
            rows.append(tuple(_value(c, values.get(c)) for c in cols))
        schema = T.StructType([T.StructField(c, _type(c), True) for c in cols])
        out[name] = spark.createDataFrame(rows, schema)
    return out


def counted(spark, df) -> tuple:
    """The same rows, and an accumulator of how many of them were read, repeated reads included."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(df.collect(), 2).map(seen), df.schema), read
