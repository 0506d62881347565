"""What goes with higher prices, fuller calendars and better ratings: amenities, occasions, and words in reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import availability_flag, iso_date, letter_tokens, money
from marketlens.operators.clean import in_price_band, latest_snapshot
from marketlens.operators.sentiment import word_polarity
from marketlens.operators.stats import checked_broadcast, exact_quantiles
from marketlens.plans.sqlparts import band_sql, free_sql, iso_date_sql, money_sql
from marketlens.sources.tables import read_raw


def amenity_items(text: str | Column) -> Column:
    """The distinct items of ``["Wifi", "Hair dryer"]`` or ``{Wifi,"Hair dryer"}``, trimmed and lower-cased; null for other text."""
    text = F.btrim(F.col(text) if isinstance(text, str) else text)
    parsed = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    words = F.transform(F.filter(parsed, lambda v: F.schema_of_variant(v) == "STRING"), lambda v: F.variant_get(v, "$", "string"))
    pieces = F.split(F.substring(text, F.lit(2), F.length(text) - 2), ",", -1)
    listed = F.when(text.startswith("["), words).when(
        text.startswith("{") & text.endswith("}"), F.transform(pieces, lambda p: F.regexp_replace(p, '(?s)^"(.*)"$', "$1")))
    return F.array_distinct(F.filter(F.transform(listed, lambda p: F.lower(F.btrim(p))), lambda p: p != ""))


def median_without(priced: DataFrame) -> DataFrame:
    """Per (city, amenity): ``n_without`` and ``median_without``, the exact median price of the listings that lack it.

    ``priced`` holds city, price and items, a row per listing. No listing is paired with what it lacks. From the
    market's prices in order, the holders' places are left out, which gives the place of the wanted price among all.
    Only distinct prices are ordered.
    """
    upto = lambda *by: Window.partitionBy(*by).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    market = priced.groupBy("city", "price").agg(F.count(F.lit(1)).alias("all"))
    market = market.withColumn("end", F.sum("all").over(upto("city"))).withColumn("n_city", F.sum("all").over(Window.partitionBy("city")))
    held = priced.select("city", "price", F.explode("items").alias("amenity")).groupBy("city", "amenity", "price").agg(F.count(F.lit(1)).alias("with"))
    holders = Window.partitionBy("city", "amenity")
    held = held.join(market, ["city", "price"]).withColumn("with_end", F.sum("with").over(upto("city", "amenity"))).withColumn(
        "n_without", F.col("n_city") - F.sum("with").over(holders))
    # Of the listings without the amenity: how many are cheaper than this price, and the places of the middle two.
    cheaper = F.col("end") - F.col("all") - F.col("with_end") + F.col("with")
    middle = {"low": F.floor((F.col("n_without") - 1) / 2), "high": F.floor(F.col("n_without") / 2)}
    step = F.struct("price", (F.col("end") - F.col("with_end")).alias("upto"), (F.col("end") - F.col("all")).alias("start"), "with_end")
    steps = held.groupBy("city", "amenity", "n_without").agg(*[F.max(F.when(cheaper <= nth, step)).alias(name) for name, nth in middle.items()])
    place = lambda name: F.when(middle[name] < F.col(f"{name}.upto"), F.col(f"{name}.start")).otherwise(
        middle[name] + F.coalesce(F.col(f"{name}.with_end"), F.lit(0)))
    asked = steps.where("n_without > 0").select("city", "amenity", F.explode(F.array(*map(place, middle))).alias("place"), F.lit(None).cast("double").alias("price"))
    prices = market.select("city", F.lit(None).cast("string").alias("amenity"), (F.col("end") - F.col("all")).alias("place"), "price")
    # A place belongs to the last price that begins there or before.
    along = Window.partitionBy("city").orderBy("place", F.col("price").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(prices).withColumn("found", F.last("price", ignorenulls=True).over(along)).where("price IS NULL")
    return steps.select("city", "amenity", "n_without").join(found.groupBy("city", "amenity").agg(F.avg("found").alias("median_without")), ["city", "amenity"], "left")


def amenity_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per market and amenity: the median price of listings with it, of those without it, and the difference as a share."""
    listings = read_raw(spark, root, "listings").select(
        "city", "id", "last_scraped", money("price").alias("price"), amenity_items("amenities").alias("items"))
    rows = latest_snapshot(listings.where(in_price_band(F.col("price")) & F.col("items").isNotNull()), prefer=("price",))
    with_it = exact_quantiles(rows.select("city", "price", F.explode("items").alias("amenity")), ["city", "amenity"], "price", {"median_with": 0.5}, "n_with")
    return with_it.join(median_without(rows), ["city", "amenity"]).select(
        "city", "amenity", "n_with", "n_without", "median_with", "median_without", (F.col("median_with") / F.col("median_without") - 1).alias("premium"))


AMENITY_PRICE_PREMIUM_SQL = f"""
WITH r AS (SELECT city, id, {money_sql('price')} AS price, {iso_date_sql('last_scraped')} AS seen,
             CASE WHEN amenities LIKE '[%' AND json_valid(amenities) THEN CAST(CAST(amenities AS JSON) AS VARCHAR[])
                  WHEN amenities LIKE '{{%}}' THEN list_transform(string_split(amenities[2:-2], ','), lambda p: regexp_replace(p, '^"(.*)"$', '\\1', 's')) END AS items
           FROM listings WHERE {band_sql(money_sql('price'))}),
l AS (SELECT city, id, price, list_distinct(list_filter(list_transform(items, lambda p: lower(trim(p))), lambda p: p <> '')) AS items
      FROM r WHERE items IS NOT NULL QUALIFY row_number() OVER (PARTITION BY city, id ORDER BY seen DESC NULLS LAST, price DESC) = 1),
a AS (SELECT DISTINCT city, unnest(items) AS amenity FROM l),
g AS (SELECT a.city, amenity, count(*) FILTER (list_contains(items, amenity)) AS n_with, count(*) FILTER (NOT list_contains(items, amenity)) AS n_without,
             median(price) FILTER (list_contains(items, amenity)) AS median_with, median(price) FILTER (NOT list_contains(items, amenity)) AS median_without
      FROM a JOIN l USING (city) GROUP BY 1, 2)
SELECT *, median_with / median_without - 1 AS premium FROM g
"""


def event_demand_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Prices and bookings on the nights of each event and holiday, against ordinary nights of the same month and weekday.

    The calendar is summed per market and day first, so everything after that is small. An ordinary night has no event
    and no holiday in its market. A night with several occasions counts for each.
    """
    price = money("price")
    nights = read_raw(spark, root, "calendar").select(
        "city", iso_date("date").alias("date"), price.alias("price"), (1 - availability_flag("available")).alias("booked")).where(
        F.col("date").isNotNull() & in_price_band(F.col("price")))
    days = nights.groupBy("city", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), F.sum("booked").alias("booked")).withColumns(
        {"month": F.month("date"), "weekday": F.weekday("date")})
    events = read_raw(spark, root, "local_events").select("city", F.lit("event").alias("kind"), F.col("event_name").alias("name"), iso_date("date").alias("date"))
    holidays = read_raw(spark, root, "markets").select("city", "country").join(read_raw(spark, root, "holidays"), "country").select(
        "city", F.lit("holiday").alias("kind"), F.col("holiday_name").alias("name"), F.col("holiday_date").alias("date"))
    occasions = checked_broadcast(events.unionByName(holidays).where("date IS NOT NULL").distinct())
    alike = ["city", "month", "weekday"]
    usual = days.join(occasions, ["city", "date"], "left_anti").groupBy(*alike).agg(
        (F.sum("price") / F.sum("n")).alias("usual_price"), (F.sum("booked") / F.sum("n")).alias("usual_rate"))
    mean = lambda total: F.sum(total) / F.sum("n")
    out = days.join(occasions, ["city", "date"]).join(usual, alike).groupBy("city", "kind", "name").agg(
        F.sum("n").alias("n_nights"), mean("price").alias("avg_price"), mean(F.col("usual_price") * F.col("n")).alias("usual_price"),
        mean("booked").alias("booked_rate"), mean(F.col("usual_rate") * F.col("n")).alias("usual_rate"))
    return out.select("city", "kind", "name", "n_nights", "avg_price", "usual_price", (F.col("avg_price") / F.col("usual_price") - 1).alias("price_uplift"),
                      "booked_rate", "usual_rate", (F.col("booked_rate") - F.col("usual_rate")).alias("booked_uplift"))


EVENT_DEMAND_UPLIFT_SQL = f"""
WITH c AS (SELECT city, {iso_date_sql('date')} AS d, {money_sql('price')} AS price, 1 - {free_sql()} AS booked FROM calendar
           WHERE {iso_date_sql('date')} IS NOT NULL AND {band_sql(money_sql('price'))}),
o AS (SELECT DISTINCT city, 'event' AS kind, event_name AS name, {iso_date_sql('date')} AS d FROM local_events
      UNION SELECT city, 'holiday', holiday_name, holiday_date FROM markets JOIN holidays USING (country)),
u AS (SELECT city, month(d) AS m, dayofweek(d) AS w, avg(price) AS price, avg(booked) AS booked FROM c
      WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.city = c.city AND o.d = c.d) GROUP BY 1, 2, 3),
g AS (SELECT c.city, kind, name, count(*) AS n_nights, avg(c.price) AS avg_price, avg(u.price) AS usual_price,
             avg(c.booked) AS booked_rate, avg(u.booked) AS usual_rate
      FROM c JOIN o ON c.city = o.city AND c.d = o.d JOIN u ON u.city = c.city AND m = month(c.d) AND w = dayofweek(c.d) GROUP BY 1, 2, 3)
SELECT *, avg_price / usual_price - 1 AS price_uplift, booked_rate - usual_rate AS booked_uplift FROM g
"""


def satisfaction_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per market and lexicon word: how much better listings are rated whose reviews mention it.

    Reviews that do not mention a word are never paired with it: their sums are the market's less the word's own.
    Every review carries one blank word, which yields the market's sums. Texts are not shuffled.
    """
    ratings = read_raw(spark, root, "listings").groupBy("city", F.col("id").alias("listing_id")).agg(F.avg("review_scores_rating").alias("rating")).where("rating IS NOT NULL")
    lexicon = word_polarity(read_raw(spark, root, "sentiment_lexicon"))
    words = checked_broadcast(lexicon.unionByName(spark.createDataFrame([("", None)], "word string, polarity double")))
    said = read_raw(spark, root, "reviews").where("comments IS NOT NULL").select(
        "city", "listing_id", "id", F.explode(F.array_distinct(F.concat(letter_tokens("comments"), F.array(F.lit(""))))).alias("word"))
    # Copies of a review count once.
    once = said.join(words, "word").groupBy("city", "id", "word").agg(F.min("listing_id").alias("listing_id"), F.first("polarity").alias("polarity"))
    rated = once.join(ratings, ["city", "listing_id"])
    # By listing first, so that a frequent word's listings are counted without being gathered.
    sums = rated.groupBy("city", "word", "polarity", "listing_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).groupBy("city", "word", "polarity").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_listings"), F.sum("total").alias("total"))
    markets = sums.where("word = ''").select("city", F.col("n_reviews").alias("n_all"), F.col("total").alias("total_all"))
    rest = F.col("n_all") - F.col("n_reviews")
    gap = F.when(rest > 0, F.col("total") / F.col("n_reviews") - (F.col("total_all") - F.col("total")) / rest)
    return sums.where("word <> ''").join(markets, "city").select(
        "city", "word", "polarity", "n_reviews", "n_listings", (F.col("n_reviews") / F.col("n_all")).alias("share"), gap.alias("rating_gap"))


SATISFACTION_DRIVERS_SQL = """
WITH g AS (SELECT city, id AS listing_id, avg(review_scores_rating) AS rating FROM listings GROUP BY 1, 2 HAVING rating IS NOT NULL),
r AS (SELECT DISTINCT ON (city, id) city, id, listing_id, rating, regexp_extract_all(lower(comments), '\\p{L}+') AS words
      FROM reviews JOIN g USING (city, listing_id) WHERE comments IS NOT NULL),
t AS (SELECT city, count(*) AS n_all, sum(rating) AS total FROM r GROUP BY 1),
x AS (SELECT word, avg(polarity) AS polarity FROM sentiment_lexicon GROUP BY 1),
m AS (SELECT city, word, any_value(polarity) AS polarity, count(*) AS n_reviews, count(DISTINCT listing_id) AS n_listings, sum(rating) AS with_it
      FROM (SELECT city, id, listing_id, rating, unnest(list_distinct(words)) AS word FROM r) JOIN x USING (word) GROUP BY 1, 2)
SELECT city, word, polarity, n_reviews, n_listings, n_reviews / n_all AS share,
       CASE WHEN n_all > n_reviews THEN with_it / n_reviews - (total - with_it) / (n_all - n_reviews) END AS rating_gap
FROM m JOIN t USING (city)
"""
