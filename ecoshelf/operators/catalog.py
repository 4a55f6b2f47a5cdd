"""Catalog transforms: raw listings -> clean listings -> cheapest-offer catalog, and reports over them.

All steps are built-in column expressions and aggregates. Choosing one row per title (per shop) and per
(title, volume) uses :func:`pick_one`, a partial-then-final aggregate, so a best-selling product that fills a tenth
of all listings never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoshelf.functions import titles as tt
from ecoshelf.operators.dedupe import pick_one
from ecoshelf.sources.listings import CATALOG_COLUMNS, CLEAN_COLUMNS, RAW_COLUMNS

ORDER_OF_SURVIVOR = ("price", "id", "link", "img_link")
# The per-title choice reads only these: rows equal in all of them clean to the same row, so the other raw
# columns (categories, upload date) can never change the result and stay out of the scan and the shuffle.
SURVIVOR_COLUMNS = ("source", "title") + ORDER_OF_SURVIVOR
ORDER_OF_OFFER = ("price_unit", "id", "link", "quantity", "price", "img_link")


def union_sources(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """All raw listing rows in one layout: wide rows keep their ``source``; narrow rows are ``ssg``."""
    narrow_all = narrow.select(
        F.lit("ssg").alias("source"),
        "id",
        "title",
        F.lit(None).cast("string").alias("category1"),
        F.lit(None).cast("string").alias("category2"),
        F.lit(None).cast("string").alias("category3"),
        "price",
        F.lit(None).cast("string").alias("upload_date"),
        "link",
        "img_link",
    )
    return wide.select(*RAW_COLUMNS).unionByName(narrow_all)


def _by_shop(source: F.Column, make) -> F.Column:
    """Build a per-shop expression from each :class:`ShopProfile`."""
    expr = None
    for name, profile in tt.PROFILES.items():
        branch = make(profile)
        expr = F.when(source == name, branch) if expr is None else expr.when(source == name, branch)
    return expr


def shop_clean_title(source: F.Column, folded: F.Column, whole_tokens: bool = False) -> F.Column:
    return _by_shop(source, lambda p: tt.clean_title(folded, p, whole_tokens))


def shop_id(source: F.Column, raw_id: F.Column) -> F.Column:
    return _by_shop(source, lambda p: tt.suffix_id(raw_id, p.id_suffix))


def fold_titles(raw: DataFrame) -> DataFrame:
    return raw.withColumn("title", tt.fold_title(F.col("title")))


def title_survivors(raw: DataFrame) -> DataFrame:
    """Per shop and upper-cased title (nulls equal), the row with the smallest price text, null first.

    Ties go by id, link, image link (rows equal in those give the same clean row). Prices compare as binary
    text, so ``10,900원`` beats ``9,900원``.
    """
    return pick_one(fold_titles(raw.select(*SURVIVOR_COLUMNS)), ["source", "title"], ORDER_OF_SURVIVOR)


def clean_survivors(survivors: DataFrame, keep=(), whole_tokens: bool = False) -> DataFrame:
    """Shop cleaning of upper-cased survivors: id suffix, volume and pack count, cleaned title (plus ``keep``)."""
    t = F.col("title")
    return survivors.select(
        *keep,
        "source",
        shop_id(F.col("source"), F.col("id")).alias("id"),
        shop_clean_title(F.col("source"), t, whole_tokens).alias("title"),
        tt.extract_volume(t).alias("volume"),
        tt.extract_quantity(t).alias("quantity"),
        "price",
        "link",
        "img_link",
    )


def clean_listings(raw: DataFrame, numeric_price_order: bool = False, whole_tokens: bool = False) -> DataFrame:
    """Raw listings of any shops to clean listings, one row per shop and upper-cased title.

    The blocklist depends only on the title, so it runs before the per-title choice and shrinks the shuffle;
    the result equals choosing first and filtering after. By default prices compare as text (``10,900원`` before
    ``9,900원``); ``numeric_price_order`` compares their numeric value first (prices that are not numbers last),
    then the text. ``whole_tokens`` keeps Latin words whole while cleaning (see :func:`clean_title`).
    """
    folded = fold_titles(raw.select(*SURVIVOR_COLUMNS))
    kept = folded.where(F.col("title").isNotNull() & ~tt.is_blocklisted(F.col("title")))
    if numeric_price_order:
        value = tt.clean_price(F.col("price")).try_cast("decimal(38,4)")
        ranked = kept.withColumn("_missing", value.isNull()).withColumn("_value", value)
        survivors = pick_one(ranked, ["source", "title"], ["_missing", "_value", *ORDER_OF_SURVIVOR])
    else:
        survivors = pick_one(kept, ["source", "title"], ORDER_OF_SURVIVOR)
    return clean_survivors(survivors, whole_tokens=whole_tokens).select(*CLEAN_COLUMNS)


def complete_rows(clean: DataFrame) -> F.Column:
    c = F.col
    return (
        c("title").isNotNull() & (c("title") != "")
        & c("volume").isNotNull() & (c("volume") != "")
        & c("quantity").isNotNull() & (c("quantity") != "")
    )


def priced_offers(clean: DataFrame) -> DataFrame:
    """Complete clean rows with unified units, plain price text, unit price and canonical title; keeps ``source``."""
    kept = clean.where(complete_rows(clean))
    quantity = tt.normalize_quantity(F.col("quantity"))
    price = tt.clean_price(F.col("price"))
    return kept.select(
        "source",
        "id",
        tt.canonical_title(F.col("title")).alias("title"),
        tt.normalize_volume(F.col("volume")).alias("volume"),
        quantity.alias("quantity"),
        price.alias("price"),
        tt.unit_price(price, quantity).alias("price_unit"),
        "link",
        "img_link",
    )


def sort_catalog(catalog: DataFrame) -> DataFrame:
    """Title, then unit price with nulls first (volume breaks the remaining ties)."""
    return catalog.orderBy(F.col("title"), F.col("price_unit").asc_nulls_first(), F.col("volume"))


def cheapest_offer(offers: DataFrame, nulls_last: bool = False) -> DataFrame:
    """One row per (title, volume): lowest unit price; ties by id, link.

    By default a null unit price (a box count, a price that is not a number) is lower than any number and wins;
    ``nulls_last`` lets any priced offer win over unpriced ones.
    """
    rows = offers.drop("source")
    if nulls_last:
        rows = rows.withColumn("_unpriced", F.col("price_unit").isNull())
        picked = pick_one(rows, ["title", "volume"], ["_unpriced", *ORDER_OF_OFFER])
    else:
        picked = pick_one(rows, ["title", "volume"], ORDER_OF_OFFER)
    return picked.select(*CATALOG_COLUMNS)


def build_catalog(clean: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Clean listings of all shops to the sorted cheapest-offer catalog."""
    return sort_catalog(cheapest_offer(priced_offers(clean), nulls_last))


# ---------------------------------------------------------------------------------------------------------------
# Reports over listings and the catalog


def listing_measures(raw: DataFrame) -> DataFrame:
    """Volume, pack count and pack unit of every raw row with a title (repeats included)."""
    t = tt.fold_title(F.col("title"))
    unit = tt.pack_unit(t)
    quantity = tt.extract_quantity(t)
    return raw.where(F.col("title").isNotNull()).select(
        "source",
        "id",
        "link",
        tt.normalize_volume(tt.extract_volume(t)).alias("volume"),
        F.when(unit == "박스", quantity).otherwise(tt.normalize_quantity(quantity)).alias("quantity"),
        unit.alias("pack_unit"),
    )


def shop_price_comparison(offers: DataFrame) -> DataFrame:
    """Per (title, volume) sold by two or more shops: each shop's lowest unit price and its dense rank."""
    per_shop = offers.groupBy("title", "volume", "source").agg(
        F.min("price_unit").alias("min_price_unit"), F.count(F.lit(1)).alias("offers")
    )
    w_key = Window.partitionBy("title", "volume")
    shared = per_shop.withColumn("_shops", F.count(F.lit(1)).over(w_key)).where(F.col("_shops") >= 2)
    rank = F.dense_rank().over(w_key.orderBy(F.col("min_price_unit").asc_nulls_last()))
    return shared.select("title", "volume", "source", "min_price_unit", "offers", rank.alias("shop_rank"))


def cheapest_by_volume(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cheapest priced catalog rows per volume, by unit price then title."""
    w = Window.partitionBy("volume").orderBy(F.col("price_unit"), F.col("title"))
    ranked = catalog.where(F.col("price_unit").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("volume", "rank", "title", "id", "price", "price_unit")


def approx_unit_price_quantiles(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quartiles of unit price per volume (a mergeable sketch per group)."""
    priced = offers.where(F.col("price_unit").isNotNull())
    q = F.percentile_approx("price_unit", [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("volume").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("volume", "rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_distinct_titles(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct titles per shop."""
    return clean.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("title", rsd).alias("titles")
    )


def title_groups(raw: DataFrame) -> DataFrame:
    """Per shop and upper-cased title (null ones too), how many raw rows have it and which of them the catalog job keeps."""
    return fold_titles(raw.select(*SURVIVOR_COLUMNS)).groupBy("source", "title").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*ORDER_OF_SURVIVOR)).alias("_best")
    )


def catalog_drop_reasons(groups: DataFrame) -> DataFrame:
    """For every raw row, the first catalog rule that removed it (or ``kept``), counted per shop from :func:`title_groups`.

    Every choice the catalog jobs make is one winner per key, so the losers of a key are its row count minus one;
    no row identities or joins back to the raw rows are needed, only aggregates.
    """
    null_titles = groups.where(F.col("title").isNull()).select("source", F.lit("null_title").alias("reason"), F.col("_n").alias("rows"))
    groups = groups.where(F.col("title").isNotNull())
    duplicates = groups.groupBy("source").agg(F.sum(F.col("_n") - 1).alias("rows"))
    duplicates = duplicates.select("source", F.lit("duplicate_title").alias("reason"), "rows")

    survivors = groups.select("source", "title", "_best.*")
    blocked = tt.is_blocklisted(F.col("title"))
    cleaned = clean_survivors(survivors.where(~blocked))
    fates = survivors.select(
        "source",
        F.when(blocked, "blocklisted").alias("reason"),
    ).where(F.col("reason").isNotNull())
    incomplete = cleaned.where(~complete_rows(cleaned)).select("source", F.lit("incomplete").alias("reason"))

    offers = priced_offers(cleaned)
    winners = offers.groupBy("title", "volume").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(c) for c in ORDER_OF_OFFER + ("source",)]))["source"].alias("_winner"),
    )
    kept = winners.groupBy(F.col("_winner").alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    kept = kept.select("source", F.lit("kept").alias("reason"), "rows")
    offered = offers.groupBy("source").agg(F.count(F.lit(1)).alias("_offers"))
    lost = offered.join(kept.select("source", F.col("rows").alias("_kept")), "source", "left").select(
        "source",
        F.lit("lost_to_cheaper").alias("reason"),
        (F.col("_offers") - F.coalesce(F.col("_kept"), F.lit(0))).alias("rows"),
    )
    per_row = fates.unionByName(incomplete).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
    everything = null_titles.unionByName(duplicates).unionByName(per_row).unionByName(kept).unionByName(lost)
    return everything.where(F.col("rows") > 0)


def crawl_day(listing_id: F.Column) -> F.Column:
    """The day on which a raw listing was collected, from its id; null if the id does not begin with a date."""
    return F.try_to_date(F.substring(listing_id, 1, 8), "yyyyMMdd")


def catalog_freshness(raw: DataFrame, offers: DataFrame) -> DataFrame:
    """Per shop, how many of its catalog rows were still offered at the same price on the latest day of any crawl.

    ``offers`` are the priced offers made from ``raw``. A shop that was not crawled that day has no fresh rows.
    """
    dated = raw.select("source", "link", tt.clean_price(F.col("price")).alias("price"), crawl_day(F.col("id")).alias("day"))
    last = dated.groupBy("source").agg(F.max("day").alias("last_day"))
    latest = last.agg(F.max("last_day")).first()[0]
    seen = dated.where(F.col("day") == F.lit(latest)).select("source", "link", "price", F.lit(True).alias("_seen")).distinct()
    rows = pick_one(offers, ["title", "volume"], ORDER_OF_OFFER).alias("c")
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("source", "link", "price")]
    per_shop = rows.join(seen.alias("s"), same, "left").groupBy(F.col("c.source").alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_seen").alias("fresh")
    )
    return per_shop.join(last, "source").select("source", "rows", "fresh", (F.col("fresh") / F.col("rows")).alias("share"), "last_day")


def catalog_price_history(raw: DataFrame) -> DataFrame:
    """Daily lowest price per (shop, link) and its change from that link's previous crawl day."""
    price = tt.clean_price(F.col("price"))
    day = crawl_day(F.col("id"))
    priced = raw.select("source", "link", price.alias("_p"), day.alias("day")).where(
        F.col("_p").rlike("^[0-9]+$") & F.col("day").isNotNull()
    )
    daily = priced.groupBy("source", "link", "day").agg(
        F.min(F.col("_p").try_cast("decimal(38,0)")).try_cast("bigint").alias("min_price"),
        F.count(F.lit(1)).alias("offers"),
    )
    prev = F.lag("min_price").over(Window.partitionBy("source", "link").orderBy("day"))
    return daily.select("source", "link", "day", "min_price", "offers", (F.col("min_price") - prev).alias("change"))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two catalog builds by (title, volume): insert, delete, update or same, with the surviving values."""
    payload = ["id", "quantity", "price", "price_unit", "link", "img_link"]
    o = old.select("title", "volume", *[F.col(c).alias(f"o_{c}") for c in payload], F.lit(True).alias("_in_old"))
    n = new.select("title", "volume", *[F.col(c).alias(f"n_{c}") for c in payload], F.lit(True).alias("_in_new"))
    both = o.join(n, ["title", "volume"], "full_outer")
    changed = F.lit(False)
    for c in payload:
        changed = changed | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    action = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(changed, "update")
        .otherwise("same")
    )
    pick = [
        F.when(F.col("_in_new").isNull(), F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in payload
    ]
    return both.select("title", "volume", action.alias("action"), *pick)
