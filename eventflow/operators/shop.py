"""Reports on the shop: how items sell, and what brought the buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.functions.params import SLOT_TYPES, json_scalar, param_array, param_matches
from eventflow.operators.flat import string_slot

MICROS_PER_DAY = 86_400_000_000
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def item_entries(events: DataFrame, *keep: str) -> DataFrame:
    """One row per object with an ``item_id`` in the JSON array ``items``, with the columns ``keep`` of its event."""
    cells = F.try_variant_get(F.try_parse_json("items"), "$", "array<variant>")
    entries = events.select(*keep, F.explode(cells).alias("item"))
    kinds = {"item_id": "string", "item_name": "string", "quantity": "bigint", "price_in_usd": "double"}
    fields = [F.try_variant_get("item", f"$.{name}", kind).alias(name) for name, kind in kinds.items()]
    return entries.select(*keep, *fields).where(F.col("item_id").isNotNull())


def item_sales(events: DataFrame) -> DataFrame:
    """Per item: views, times put in the cart, units sold, revenue, and the latest of its names.

    A sale without a quantity is of one unit, one without a price earns 0.
    """
    entries = item_entries(events, "event_name", "event_timestamp")
    sold = F.when(F.col("event_name") == "purchase", F.coalesce("quantity", F.lit(1)))
    # The latest name has the least negated time; an entry without a time is the earliest.
    age = F.coalesce(-F.col("event_timestamp"), F.lit(2**63 - 1))
    name = F.min(F.when(F.col("item_name").isNotNull(), F.struct(age.alias("age"), F.col("item_name"))))
    return entries.groupBy("item_id").agg(
        name.getField("item_name").alias("item_name"),
        F.count_if(F.col("event_name") == "view_item").alias("views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("cart_adds"),
        F.coalesce(F.sum(sold), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.sum(sold * F.coalesce("price_in_usd", F.lit(0.0))), F.lit(0.0)).alias("revenue_usd"))


def items_bought_together(events: DataFrame) -> DataFrame:
    """``(item_a, item_b, n_orders, lift)`` of every two items in the same order; ``lift`` is how much more often than chance.

    An order is a browser's purchases with the same transaction id. Orders and
    items are made distinct before they meet, so repeated rows and busy
    browsers cost nothing; only items of one order are paired.
    """
    number = json_scalar("ecommerce", "$.ecommerce.transaction_id")
    bought = events.where((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull()).withColumn("transaction_id", number)
    orders = item_entries(bought.where(F.col("transaction_id") != "(not set)"), "user_pseudo_id", "transaction_id").select(
        "user_pseudo_id", "transaction_id", "item_id").distinct()
    order = ["user_pseudo_id", "transaction_id"]
    pairs = orders.withColumnRenamed("item_id", "item_a").join(orders.withColumnRenamed("item_id", "item_b"), order).where("item_a < item_b")
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_orders"))
    alone = orders.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = orders.select(*order).distinct().agg(F.count(F.lit(1)).alias("total"))  # one row
    for item in ("item_a", "item_b"):
        counts = counts.join(alone.select(F.col("item_id").alias(item), F.col("n").alias(f"n_{item}")), item)
    chance = F.col("n_item_a").cast("double") * F.col("n_item_b")
    return counts.join(F.broadcast(total)).select("item_a", "item_b", "n_orders", (F.col("n_orders").cast("double") * F.col("total") / chance).alias("lift"))


def campaign_value(url: Column, name: str) -> Column:
    """The first value of a query parameter, decoded; null if absent or empty."""
    query = F.concat(F.lit("&"), F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1))
    raw = F.nullif(F.regexp_extract(query, f"&{name}=([^&]*)", 1), F.lit(""))
    return F.coalesce(F.try_url_decode(raw), raw)


def event_source(location: Column, referrer: Column) -> Column:
    """``(source, medium, campaign)`` of a page view: its campaign link, else the outside site it came from, else null."""
    def source(*values: Column) -> Column:
        return F.struct(*[v.cast("string").alias(n) for n, v in zip(("source", "medium", "campaign"), values)])

    here, there = (F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit("")) for url in (location, referrer))
    campaign = [campaign_value(location, f"utm_{n}") for n in ("source", "medium", "campaign")]
    return F.when(campaign[0].isNotNull(), source(*campaign)).when(here != there, source(there, F.lit("referral"), F.lit(None)))


def purchase_sources(events: DataFrame) -> DataFrame:
    """Purchases and their value by the last source of the browser at or before each: ``(source, medium, campaign, purchases, value_usd)``.

    Sources without purchases have zeros; purchases without a source have
    nulls. Each browser's events are settled day by day, with the last source
    of the days before carried in, so a browser with a large share of all
    events is spread over its days.
    """
    slots = {**SLOT_TYPES, "string_value": "variant"}
    params = param_array("event_params", slots=("string_value",), slot_types=slots)
    parsed = events.select("user_pseudo_id", "event_timestamp", "event_name", "event_value_in_usd", F.inline(F.array(F.struct(params.alias("params")))))
    url = lambda key: string_slot(F.get(param_matches(F.col("params"), key), 0)["value"]["string_value"])
    known = F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    urls = parsed.select("user_pseudo_id", "event_timestamp", F.coalesce(F.col("event_name") == "purchase", F.lit(False)).alias("bought"),
                         "event_value_in_usd", url("page_location").alias("location"), url("page_referrer").alias("referrer"))
    touch = F.when(known, event_source(F.col("location"), F.col("referrer")))
    rows = urls.select("user_pseudo_id", "event_timestamp", "bought", "event_value_in_usd", F.inline(F.array(F.struct(touch.alias("touch")))))

    moments = rows.where(F.col("bought") | F.col("touch").isNotNull()).groupBy("user_pseudo_id", "event_timestamp").agg(
        F.collect_set("touch").alias("touches"), F.count_if("bought").alias("purchases"),
        F.sum(F.when(F.col("bought"), F.col("event_value_in_usd"))).alias("value_usd"))
    moments = moments.withColumn("touch", F.array_min("touches")).withColumn("day", F.floor(F.col("event_timestamp") / MICROS_PER_DAY))
    last = F.max(F.when(F.col("touch").isNotNull(), F.struct("event_timestamp", "touch")))
    days = moments.groupBy("user_pseudo_id", "day").agg(last.getField("touch").alias("touch"))
    before = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_pseudo_id", "day", F.last("touch", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("user_pseudo_id", "day").orderBy("event_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    settled = moments.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).join(carried, ["user_pseudo_id", "day"], "left")

    # Every source counts with nothing, and what was bought with the source it goes to.
    entry = lambda source, purchases, value: F.struct(source.alias("touch"), purchases.cast("long").alias("purchases"), value.alias("value_usd"))
    bought = F.when(F.col("purchases") > 0, F.array(entry(F.coalesce("touch", "carried"), F.col("purchases"), F.col("value_usd"))))
    entries = F.concat(F.transform("touches", lambda t: entry(t, F.lit(0), F.lit(0.0))), F.coalesce(bought, F.array()))
    return settled.select(F.inline(entries)).groupBy("touch.source", "touch.medium", "touch.campaign").agg(
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("value_usd"), F.lit(0.0)).alias("value_usd"))


# DuckDB SQL for the item report; the tests compare.
ITEM_SALES_SQL = """
WITH c AS (SELECT event_name, event_timestamp AS t, CASE WHEN json_valid(items) THEN CASE WHEN json_type(items) = 'ARRAY'
                  THEN json_extract(items, '$[*]') END END AS entries FROM web_events),
e AS (SELECT event_name, t, unnest(entries) AS e FROM c),
i AS (SELECT event_name, t, e ->> '$.item_id' AS item_id, e ->> '$.item_name' AS item_name, coalesce(CAST(e ->> '$.quantity' AS BIGINT), 1) AS quantity,
             coalesce(CAST(e ->> '$.price_in_usd' AS DOUBLE), 0) AS price FROM e WHERE e ->> '$.item_id' IS NOT NULL),
n AS (SELECT DISTINCT item_id, first_value(item_name) OVER (PARTITION BY item_id ORDER BY t DESC NULLS LAST, item_name) AS item_name
      FROM i WHERE item_name IS NOT NULL)
SELECT item_id, any_value(n.item_name) AS item_name, CAST(count(*) FILTER (WHERE event_name = 'view_item') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_name = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE event_name = 'purchase'), 0) AS DOUBLE) AS revenue_usd
FROM i LEFT JOIN n USING (item_id) GROUP BY item_id
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT user_pseudo_id AS u, CASE WHEN json_valid(ecommerce) THEN CASE WHEN json_type(ecommerce, '$.ecommerce.transaction_id')
                  NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN ecommerce ->> '$.ecommerce.transaction_id' END END AS t,
                  CASE WHEN json_valid(items) THEN CASE WHEN json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]') END END AS entries
           FROM web_events WHERE event_name = 'purchase'),
e AS (SELECT u, t, unnest(entries) ->> '$.item_id' AS item FROM c WHERE u IS NOT NULL AND t IS NOT NULL AND t <> '(not set)'),
o AS (SELECT DISTINCT u, t, item FROM e WHERE item IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM o GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) * (SELECT count(*) FROM (SELECT DISTINCT u, t FROM o)) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM o a JOIN o b ON a.u = b.u AND a.t = b.t AND a.item < b.item JOIN n x ON x.item = a.item JOIN n y ON y.item = b.item GROUP BY a.item, b.item
"""
