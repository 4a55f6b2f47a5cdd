"""Catalog jobs over the raw listing tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that own a stage write it below the shared
folder (``spark.checkpoint.dir``) and continue from the written table, so a lost executor never recomputes the
upstream stages and the driver holds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoshelf.operators import catalog as ops
from ecoshelf.operators import classify
from ecoshelf.operators.components import connected_components
from ecoshelf.operators.matching import match_across_shops
from ecoshelf.functions import titles as tt
from ecoshelf.session import run_dir
from ecoshelf.sources import listings as io
from ecoshelf.sources.tables import read_table


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows of the three shops in the wide layout (ssg rows carry null categories and dates)."""
    return ops.union_sources(read_table(spark, tables_dir, "listings_wide"), read_table(spark, tables_dir, "listings_narrow"))


def clean_stage(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Clean ``raw`` into the stage at ``out`` (replacing only the shops present) and read it back."""
    io.write_stage(ops.clean_listings(raw), out)
    return io.read_stage(spark, out)


def catalog_stage(spark: SparkSession, clean: DataFrame, out: str) -> DataFrame:
    """Build the catalog table at ``out/catalog`` and its JSON Lines export at ``out/catalog_json``."""
    io.write_catalog(ops.cheapest_offer(ops.priced_offers(clean)), f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    io.export_catalog_json(catalog, f"{out}/catalog_json")
    return ops.sort_catalog(catalog)


def clean_listings(spark: SparkSession, tables_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Tier one: each shop's raw listings to one clean row per upper-cased title, written partitioned by shop.

    With ``raw_dir`` the raw listings are read from the shops' CSV folders (``<raw_dir>/<shop>``, as the
    collector writes them) with a declared all-text schema; otherwise from the raw tables.
    """
    out = run_dir(spark, "clean_listings")
    if raw_dir:
        from ecoshelf.plans.pages import read_raw_listings

        raw = read_raw_listings(spark, raw_dir)
    else:
        raw = raw_listings(spark, tables_dir)
    return clean_stage(spark, raw, f"{out}/clean")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier two: clean listings of the three shops to the cheapest offer per (title, volume)."""
    out = run_dir(spark, "build_catalog")
    clean = clean_stage(spark, raw_listings(spark, tables_dir), f"{out}/clean")
    return catalog_stage(spark, clean, out)


def catalog_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as a lazy DataFrame (nothing written), for reports that only read it."""
    return ops.build_catalog(ops.clean_listings(raw_listings(spark, tables_dir)))


def offers_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced offers of all shops just before the per-product choice, with their ``source``."""
    return ops.priced_offers(ops.clean_listings(raw_listings(spark, tables_dir)))


def listing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.listing_measures(raw_listings(spark, tables_dir))


def shop_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.shop_price_comparison(offers_frame(spark, tables_dir))


def match_products_across_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every shop's product, the most similar product of each other shop, to compare prices where titles differ.

    The offers are written first: words are counted and looked up over the same table.
    """
    out = run_dir(spark, "match_products_across_shops")
    offers_frame(spark, tables_dir).select("source", "title", "volume", "price_unit").write.parquet(f"{out}/offers")
    return match_across_shops(spark.read.parquet(f"{out}/offers"))


def cheapest_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cheapest_by_volume(ops.cheapest_offer(offers_frame(spark, tables_dir)))


def catalog_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows each catalog rule removed; all reasons are counted from one written grouping of the rows."""
    groups = f"{run_dir(spark, 'catalog_drop_reasons')}/groups"
    ops.title_groups(raw_listings(spark, tables_dir)).write.parquet(groups)
    return ops.catalog_drop_reasons(spark.read.parquet(groups))


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_unit_price_quantiles(offers_frame(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_titles(ops.clean_listings(raw_listings(spark, tables_dir)))


def catalog_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, the share of its catalog rows that the latest crawl still found."""
    return ops.catalog_freshness(raw_listings(spark, tables_dir), offers_frame(spark, tables_dir))


def catalog_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_price_history(raw_listings(spark, tables_dir))


def publish_catalog_index(spark: SparkSession, tables_dir: str, cutoff: str = "20230101") -> DataFrame:
    """Merge a new catalog build into the served catalog and report what changed per (title, volume).

    The old build comes from listings fetched before ``cutoff``, the new one from all listings. The served catalog
    is a folder of versions plus a pointer file: the merged version is written in full to a new folder and the
    pointer is switched afterwards, so readers see the old or the new catalog, never a mix.
    """
    from ecoshelf.sources.served import ServedCatalog

    out = run_dir(spark, "publish_catalog_index")
    raw = raw_listings(spark, tables_dir)
    old = ops.cheapest_offer(ops.priced_offers(ops.clean_listings(raw.where(F.substring("id", 1, 8) < cutoff))))
    served = ServedCatalog(spark, f"{out}/served")
    served.publish(old)
    new_path = f"{out}/new_build"
    io.write_catalog(ops.cheapest_offer(ops.priced_offers(ops.clean_listings(raw))), new_path)
    new = spark.read.parquet(new_path)
    changes_path = f"{out}/changes"
    ops.diff_catalogs(served.read(), new).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    served.merge(changes)
    return changes


def title_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that are the same product under different titles or shops, grouped transitively.

    Every raw row with a title gets the canonical title and volume the catalog would give it; two links join when
    their rows share a non-empty canonical title and volume. Groups are connected components of that graph.
    """
    raw = ops.fold_titles(raw_listings(spark, tables_dir))
    titled = raw.where(F.col("title").isNotNull())
    keyed = titled.select(
        "link",
        tt.canonical_title(ops.shop_clean_title(F.col("source"), F.col("title"))).alias("ctitle"),
        tt.normalize_volume(tt.extract_volume(F.col("title"))).alias("cvolume"),
    ).where((F.col("ctitle") != "") & (F.col("cvolume") != "") & F.col("link").isNotNull())
    nodes = raw.where(F.col("link").isNotNull()).select("link").distinct()
    edges = keyed.select("link", F.concat_ws("\u0000", "ctitle", "cvolume").alias("product")).distinct()
    labels = connected_components(spark, nodes, edges, run_dir(spark, "title_variant_groups"))
    sizes = labels.groupBy("group_link").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_link").select("link", "group_link", "group_size")


def learn_listing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the product category from titles where naver gives one; predict it for listings without one.

    Labelled naver rows are split by the md5 of their link: a quarter is held out and scored, and the held-out
    accuracy with the majority label's share is written as a report next to the predictions.
    """
    out = run_dir(spark, "learn_listing_category")
    wide = read_table(spark, tables_dir, "listings_wide")
    labelled = wide.where((F.col("source") == "naver") & F.col("category3").isNotNull()).select(
        "link", "title", F.col("category3").alias("label")
    )
    train = labelled.where(~classify.held_out(F.col("link")))
    test = labelled.where(classify.held_out(F.col("link")))
    model = classify.fit_category_model(train)
    classify.evaluate(model, test).write.parquet(f"{out}/report")
    unlabelled = wide.where((F.col("source") == "naver") & F.col("category3").isNull()).select(
        "source", "link", "title"
    ).unionByName(read_table(spark, tables_dir, "listings_narrow").select(F.lit("ssg").alias("source"), "link", "title"))
    targets = unlabelled.where(F.col("title").isNotNull()).groupBy("source", "link").agg(F.min("title").alias("title"))
    predicted = classify.predict_category(model, targets).select("source", "link", "predicted")
    predicted.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
