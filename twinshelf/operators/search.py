"""Search matched products by name. Search terms are matched literally and never interpreted as SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.functions.text import contains_ignore_case
from twinshelf.operators.matching import match_sort_order
from twinshelf.operators.pairs import select_pair_side, select_details
from twinshelf.session import get_task_count
from twinshelf.settings import LEFT, PAIR_KEY

# Price range options in the search form, mapped to predicates on our price.
ALL_PRICES = "All"
PRICE_RANGES = {
    "$0-100": lambda price: price < 100,
    "$100-500": lambda price: price.between(100, 500),
    "$500-1000": lambda price: price.between(500, 1000),
    "$1000+": lambda price: price >= 1000,
}
DEFAULT_MIN_SIMILARITY = 0.5
DEFAULT_LIMIT = 25
PREVIEW_LENGTH = 80

JOIN_PREFIX_LENGTH = 3


def search_products(
    matches: DataFrame,
    term: str,
    min_similarity: float = DEFAULT_MIN_SIMILARITY,
    price_range: str = ALL_PRICES,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top matches whose `left_name` contains the search term, best first."""
    if price_range != ALL_PRICES and price_range not in PRICE_RANGES:
        raise ValueError(
            f"price range must be one of {[ALL_PRICES, *PRICE_RANGES]}, got {price_range!r}"
        )
    search_filter = matches_search(
        "left_name", "left_price", F.lit(term), F.lit(price_range)
    )
    hits = matches.filter(
        search_filter & (F.col("semantic_similarity") >= min_similarity)
    )
    return (
        hits.orderBy(*match_sort_order()).limit(limit).select(*_search_result_columns())
    )


def matches_search(
    name_column: str, price_column: str, term: Column, price_range: Column
) -> Column:
    """Return whether a product matches the search term and price range. An unknown range matches any price."""
    in_price_range = F.lit(True)
    for label, predicate in PRICE_RANGES.items():
        in_price_range = F.when(
            price_range == label, predicate(F.col(price_column))
        ).otherwise(in_price_range)
    return contains_ignore_case(name_column, term) & in_price_range


def run_searches(matches: DataFrame, search_candidates: DataFrame) -> DataFrame:
    """Return ranked hits for the output of `find_products`, applying each search's similarity threshold and limit."""
    hits = matches.join(search_candidates.hint("merge"), "left_id").filter(
        F.col("semantic_similarity") >= F.col("min_similarity")
    )
    # A broad search can return most matches, so take the top N per salted partition first to avoid skew.
    salt = F.pmod(F.xxhash64(*PAIR_KEY), get_task_count(matches.sparkSession))
    for partition_keys in (["search_id", salt], ["search_id"]):
        hits = hits.withColumn(
            "hit_no",
            F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy(*match_sort_order())
            ),
        )
        hits = hits.filter(F.col("hit_no") <= F.col("max_results"))
    return hits.select("search_id", "hit_no", *_search_result_columns())


def find_products(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the staged products in our catalog that match each search.

    A name that contains a term also contains its prefix, so term prefixes are equi-joined to each name's character
    n-grams before the full term is checked.
    """
    ngrams = (
        F.regexp_extract_all(F.lower("left_name"), F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(1, JOIN_PREFIX_LENGTH + 1)
    )
    return (
        select_pair_side(select_details(products, "name", "price"), LEFT)
        .withColumn("anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(
            searches.withColumn(
                "anchor", F.substring(F.lower("term"), 1, JOIN_PREFIX_LENGTH)
            ),
            "anchor",
        )
        .filter(
            matches_search(
                "left_name", "left_price", F.col("term"), F.col("price_range")
            )
        )
        .select("left_id", "search_id", "min_similarity", "max_results")
        .withColumn(
            "min_similarity",
            F.coalesce("min_similarity", F.lit(DEFAULT_MIN_SIMILARITY)),
        )
        .withColumn("max_results", F.coalesce("max_results", F.lit(DEFAULT_LIMIT)))
    )


def _search_result_columns() -> list[Column | str]:
    preview = F.concat(F.substring("left_description", 1, PREVIEW_LENGTH), F.lit("..."))
    similarity = F.round("semantic_similarity", 3)
    return [
        *PAIR_KEY,
        "left_name",
        preview.alias("short_description"),
        "left_price",
        "right_name",
        similarity.alias("similarity"),
    ]
