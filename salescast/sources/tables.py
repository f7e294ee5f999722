"""Declared schemas and readers for the forecast's input tables.

Every table is read with a declared schema (no inference). Float and double columns have
NaN turned into NULL on read, so that comparisons such as ``price < 300000`` and the
missing-value counts treat NaN as missing, never as a very large number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES = "sales_train"
SHOPS = "shop_names"
CATEGORIES = "item_categories"
ITEMS = "item_catalog"
REQUESTS = "forecast_requests"
TEMPLATE = "submission_template"
FEATURE_TABLE = "feature_table"

SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_cnt_day", T.DoubleType()),
    ]
)
SHOPS_SCHEMA = T.StructType(
    [T.StructField("shop_id", T.LongType()), T.StructField("shop_name", T.StringType())]
)
CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("item_category_id", T.IntegerType()),
        T.StructField("item_category_name", T.StringType()),
    ]
)
ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category_id", T.IntegerType()),
    ]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
    ]
)
TEMPLATE_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType()), T.StructField("item_cnt_month", T.DoubleType())]
)
LAG_COLUMNS = [
    "item_cnt_month_lag_1",
    "item_cnt_month_lag_2",
    "item_cnt_month_lag_3",
    "item_cnt_month_lag_6",
    "item_cnt_month_lag_12",
]
FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_cnt_month", T.DoubleType()),
        T.StructField("shop_city_code", T.IntegerType()),
        T.StructField("shop_type_code", T.IntegerType()),
        T.StructField("item_category_id", T.IntegerType()),
        T.StructField("type_code", T.IntegerType()),
        T.StructField("subtype_code", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("item_age_months", T.IntegerType()),
        T.StructField("item_price_avg", T.FloatType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in LAG_COLUMNS]
)

SCHEMAS: dict[str, T.StructType] = {
    SALES: SALES_SCHEMA,
    SHOPS: SHOPS_SCHEMA,
    CATEGORIES: CATEGORIES_SCHEMA,
    ITEMS: ITEMS_SCHEMA,
    REQUESTS: REQUESTS_SCHEMA,
    TEMPLATE: TEMPLATE_SCHEMA,
    FEATURE_TABLE: FEATURE_TABLE_SCHEMA,
}

# The seven inputs of the forecast, in the order reports list them.
INPUT_TABLES = [SALES, SHOPS, CATEGORIES, ITEMS, REQUESTS, TEMPLATE, FEATURE_TABLE]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(col, F.lit(None))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every float and double column, keeping names and types."""
    floats = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    }
    if not floats:
        return df
    return df.select(
        *[
            nan_to_null(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in floats else F.col(c)
            for c in df.columns
        ]
    )


def read_parquet_table(
    spark: SparkSession, data_dir: str, name: str, nan_as_null: bool = True
) -> DataFrame:
    """Read one input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return with_nan_as_null(df) if nan_as_null else df


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a UTF-8 CSV file with a header; quoted fields may hold commas and doubled quotes."""
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return with_nan_as_null(reader.csv(path))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, nan_as_null: bool = True) -> DataFrame:
        return read_parquet_table(self.spark, self.data_dir, name, nan_as_null)

    @property
    def sales(self) -> DataFrame:
        return self.read(SALES)

    @property
    def stored_sales(self) -> DataFrame:
        """Sales with NaN as stored. NaN sorts above every number, so upper bounds drop it, and reach the scan."""
        return self.read(SALES, nan_as_null=False)

    @property
    def shops(self) -> DataFrame:
        return self.read(SHOPS)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @property
    def requests(self) -> DataFrame:
        return self.read(REQUESTS)

    @property
    def template(self) -> DataFrame:
        return self.read(TEMPLATE)

    @property
    def feature_table(self) -> DataFrame:
        return self.read(FEATURE_TABLE)
