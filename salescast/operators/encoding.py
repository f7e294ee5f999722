"""Shop and item encodings: names become ordinal codes.

Codes are 0-based ranks of a value among the distinct non-NULL values, in code-point
order (Spark compares strings by UTF-8 bytes, which is code-point order). The rank table
holds one row per distinct value, so it is tiny next to the rows it encodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.text import (
    ALL_CATEGORY_REPAIRS,
    EFFECTIVE_CATEGORY_REPAIRS,
    SHOP_TYPE_KEYWORDS,
    classify_keyword,
    first_token,
    normalize_name,
    repair_names,
    split_hierarchy,
)
from salescast.operators.joins import sized_broadcast

# Upper bound on distinct values for which a code table is broadcast to the rows.
CODE_TABLE_BROADCAST_ROWS = 1_000_000


def value_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): each distinct non-NULL value of ``col`` with its 0-based sorted rank."""
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    # The ranking window runs over distinct values only (a category-sized table).
    w = Window.orderBy(F.col(col))
    return distinct.select(col, (F.dense_rank().over(w) - 1).cast("int").alias(out))


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the sorted rank of ``col`` among its distinct values (NULL stays NULL)."""
    codes = sized_broadcast(value_codes(df, col, out), CODE_TABLE_BROADCAST_ROWS)
    return df.join(codes, col, "left")


def encode_shops(shops: DataFrame) -> DataFrame:
    """shop_id, name_clean, shop_city, shop_type and their codes."""
    named = shops.select(
        "shop_id", normalize_name(F.col("shop_name")).alias("name_clean")
    ).select(
        "shop_id",
        "name_clean",
        first_token(F.col("name_clean")).alias("shop_city"),
        classify_keyword(F.col("name_clean"), SHOP_TYPE_KEYWORDS).alias("shop_type"),
    )
    coded = label_encode(named, "shop_city", "shop_city_code")
    coded = label_encode(coded, "shop_type", "shop_type_code")
    return coded.select(
        "shop_id", "name_clean", "shop_city", "shop_type", "shop_city_code", "shop_type_code"
    )


def category_hierarchy(
    categories: DataFrame, rules: Iterable[tuple[Sequence[int], str, str]] = EFFECTIVE_CATEGORY_REPAIRS
) -> DataFrame:
    """item_category_id, type, subtype after the given name repairs."""
    repaired = repair_names(F.col("item_category_id"), F.col("item_category_name"), rules)
    kind, sub = split_hierarchy(repaired)
    return categories.select("item_category_id", kind.alias("type"), sub.alias("subtype"))


def category_hierarchy_both(categories: DataFrame) -> DataFrame:
    """Type and subtype under the effective repair and under all intended repairs."""
    eff = category_hierarchy(categories, EFFECTIVE_CATEGORY_REPAIRS)
    full = category_hierarchy(categories, ALL_CATEGORY_REPAIRS).select(
        "item_category_id", F.col("type").alias("type_all"), F.col("subtype").alias("subtype_all")
    )
    return eff.join(full, "item_category_id")


def encode_items(
    items: DataFrame,
    categories: DataFrame,
    rules: Iterable[tuple[Sequence[int], str, str]] = EFFECTIVE_CATEGORY_REPAIRS,
) -> DataFrame:
    """item_id, item_category_id, type, subtype and codes ranked over the items' rows.

    Items with an unknown category keep NULL type, subtype and codes; categories no
    item uses get no code.
    """
    hierarchy = sized_broadcast(category_hierarchy(categories, rules), CODE_TABLE_BROADCAST_ROWS)
    joined = items.select("item_id", "item_category_id").join(hierarchy, "item_category_id", "left")
    coded = label_encode(joined, "type", "type_code")
    coded = label_encode(coded, "subtype", "subtype_code")
    return coded.select("item_id", "item_category_id", "type", "subtype", "type_code", "subtype_code")


# Reference SQL (DuckDB) for the shop encoding.
ENCODE_SHOPS_SQL = r"""
WITH n AS (
  SELECT shop_id,
         regexp_replace(regexp_replace(regexp_replace(lower(shop_name),
             '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}', '', 'g'), '^\s+|\s+$', '', 'g') AS name_clean
  FROM shop_names),
t AS (
  SELECT shop_id, name_clean,
         split_part(name_clean, ' ', 1) AS shop_city,
         CASE WHEN contains(name_clean, 'мтрц') THEN 'мтрц'
              WHEN contains(name_clean, 'трц') THEN 'трц'
              WHEN contains(name_clean, 'трк') THEN 'трк'
              WHEN contains(name_clean, 'тц') THEN 'тц'
              WHEN contains(name_clean, 'тк') THEN 'тк'
              ELSE 'NO_DATA' END AS shop_type
  FROM n)
SELECT shop_id, name_clean, shop_city, shop_type,
       CAST(dense_rank() OVER (ORDER BY shop_city COLLATE "binary") - 1 AS INT) AS shop_city_code,
       CAST(dense_rank() OVER (ORDER BY shop_type COLLATE "binary") - 1 AS INT) AS shop_type_code
FROM t
"""

_CATEGORY_SPLIT_SQL = r"""
  SELECT item_category_id,
         regexp_replace(split_part({name}, '-', 1), '^\s+|\s+$', '', 'g') AS type,
         CASE WHEN strpos({name}, '-') > 0
              THEN regexp_replace(split_part({name}, '-', 2), '^\s+|\s+$', '', 'g')
              ELSE regexp_replace({name}, '^\s+|\s+$', '', 'g') END AS subtype
  FROM (SELECT item_category_id, {repair} AS {name} FROM item_categories)
"""

_EFFECTIVE_REPAIR_SQL = (
    "CASE WHEN item_category_id = 32 THEN replace(item_category_name, 'Карты оплаты', 'Карты оплаты -') "
    "ELSE item_category_name END"
)
_ALL_REPAIRS_SQL = (
    "CASE WHEN item_category_id BETWEEN 26 AND 31 THEN replace(item_category_name, 'Игры', 'Игры -') "
    "WHEN item_category_id IN (81, 82) THEN replace(item_category_name, 'Чистые', 'Чистые -') "
    "WHEN item_category_id = 32 THEN replace(item_category_name, 'Карты оплаты', 'Карты оплаты -') "
    "ELSE item_category_name END"
)

CATEGORY_HIERARCHY_SQL = f"""
WITH e AS ({_CATEGORY_SPLIT_SQL.format(name="nm", repair=_EFFECTIVE_REPAIR_SQL)}),
a AS ({_CATEGORY_SPLIT_SQL.format(name="nm", repair=_ALL_REPAIRS_SQL)})
SELECT e.item_category_id, e.type, e.subtype, a.type AS type_all, a.subtype AS subtype_all
FROM e JOIN a USING (item_category_id)
"""


def _encode_items_sql(repair: str) -> str:
    return f"""
WITH h AS ({_CATEGORY_SPLIT_SQL.format(name="nm", repair=repair)}),
j AS (SELECT i.item_id, i.item_category_id, h.type, h.subtype
      FROM item_catalog i LEFT JOIN h ON i.item_category_id = h.item_category_id),
tc AS (SELECT type, CAST(dense_rank() OVER (ORDER BY type COLLATE "binary") - 1 AS INT) AS type_code
       FROM (SELECT DISTINCT type FROM j WHERE type IS NOT NULL)),
sc AS (SELECT subtype, CAST(dense_rank() OVER (ORDER BY subtype COLLATE "binary") - 1 AS INT) AS subtype_code
       FROM (SELECT DISTINCT subtype FROM j WHERE subtype IS NOT NULL))
SELECT j.item_id, j.item_category_id, j.type, j.subtype, tc.type_code, sc.subtype_code
FROM j LEFT JOIN tc ON j.type = tc.type LEFT JOIN sc ON j.subtype = sc.subtype
"""


ENCODE_ITEMS_SQL = _encode_items_sql(_EFFECTIVE_REPAIR_SQL)
ENCODE_ITEMS_ALL_REPAIRS_SQL = _encode_items_sql(_ALL_REPAIRS_SQL)
