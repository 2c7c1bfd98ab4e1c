"""Price parsing, review-to-catalogue joins and price tiers.

The catalogue may list a product key many times, and one product may have a large share of all reviews.
Joins therefore use ``join_with_skew_handling`` and forward ``key_profile`` to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reviewlens.defaults import PRICE_TIERS
from reviewlens.functions.fields import price_number
from reviewlens.operators.ranking import weighted_ntile
from reviewlens.operators.skew import join_with_skew_handling, replicate_rows

PRODUCT_KEY = "parent_asin"


def with_price(products: DataFrame) -> DataFrame:
    """Add ``price_numeric``, which is null where the free-text ``price`` contains no number."""
    return products.withColumn("price_numeric", price_number(col("price")))


def lowest_prices(products: DataFrame) -> DataFrame:
    """Return one row per non-null product key, with its lowest valid price, if any, as ``price_numeric``."""
    listings = with_price(products).filter(col(PRODUCT_KEY).isNotNull())
    return listings.groupBy(PRODUCT_KEY).agg(
        F.min("price_numeric").alias("price_numeric")
    )


def priced_listings(products: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Count the ``listings`` for each combination of product key, valid price and ``columns``."""
    priced = with_price(products).filter(
        col(PRODUCT_KEY).isNotNull() & col("price_numeric").isNotNull()
    )
    return priced.groupBy(PRODUCT_KEY, "price_numeric", *columns).agg(
        count("*").alias("listings")
    )


def attach_products(
    reviews: DataFrame, products: DataFrame, *, key_profile: DataFrame | None = None
) -> DataFrame:
    """Left join each review to every listing of its product.

    Product columns that share a name with a review column get the prefix ``product_``.
    """
    conflicting_columns = set(products.columns) & set(reviews.columns) - {PRODUCT_KEY}
    renamed = products.withColumnsRenamed(
        {name: f"product_{name}" for name in conflicting_columns}
    )
    return join_with_skew_handling(
        reviews, renamed, PRODUCT_KEY, "left", key_profile=key_profile
    )


def with_lowest_price(
    reviews: DataFrame, products: DataFrame, *, key_profile: DataFrame | None = None
) -> DataFrame:
    """Add the product's lowest valid price as ``price_numeric``, without dropping or duplicating reviews."""
    prices = lowest_prices(products)
    return join_with_skew_handling(
        reviews,
        prices,
        PRODUCT_KEY,
        "left",
        unique_lookup=True,
        key_profile=key_profile,
    )


def price_tiers(
    reviews: DataFrame,
    products: DataFrame,
    *,
    tiers: int = PRICE_TIERS,
    within: Sequence[str] = (),
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Join reviews to priced listings and split the pairs into equal-sized tiers, cheapest first.

    Pairs are ordered by price and then ``review_id``, partitioned by the product columns in ``within``.
    Adds ``price_numeric``, ``price_quartile`` and ``listings``, the number of identical pairs that a row
    represents. All review columns are materialized, so pass only those needed. Runs Spark jobs.
    """
    listings = priced_listings(products, within)
    pairs = join_with_skew_handling(
        reviews, listings, PRODUCT_KEY, "inner", key_profile=key_profile
    )
    sort_columns = ["price_numeric", "review_id"]
    return weighted_ntile(
        pairs, sort_columns, "listings", tiers, within=within, name="price_quartile"
    )


def priced_reviews(reviews: DataFrame, products: DataFrame, **options) -> DataFrame:
    """Run ``price_tiers`` with ``options`` and expand the result to one row per review-listing pair."""
    return replicate_rows(price_tiers(reviews, products, **options), "listings").drop(
        "copy_no"
    )
