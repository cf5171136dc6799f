"""Column expressions for parsing prices and comparing our price (left) with the competitor's (right)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinshelf.functions.ratios import GAP_PERCENT_TYPE, MONEY_TYPE
from twinshelf.settings import LEFT_CHEAPER, NO_PRICE, PARITY, RIGHT_CHEAPER

PRICE_FORMATTING_CHARS = "$, "
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

PARITY_BAND_PCT = 5


def parse_price(text: Column | str) -> Column:
    """Parse a string like '$1,299.00' into a decimal rounded to cents; null if non-numeric or out of range."""
    cleaned = text
    for char in PRICE_FORMATTING_CHARS:
        cleaned = F.replace(cleaned, F.lit(char))
    # The decimal cast overflows on extreme exponents, so check the magnitude as a double first.
    magnitude = F.abs(F.when(cleaned.rlike(NUMBER_PATTERN), cleaned).cast("double"))
    return F.when(magnitude < 1e-3, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e9, cleaned.try_cast(MONEY_TYPE)
    )


def gap_pct(left_price: Column, right_price: Column) -> Column:
    """Return the signed, unrounded price gap as a percentage of our price, or null if our price is 0."""
    return F.try_divide((right_price - left_price) * 100, left_price)


def rounded_gap_pct(left_price: Column, right_price: Column) -> Column:
    """Return `gap_pct` rounded to 2 decimal places, with ties rounded away from zero."""
    return gap_pct(left_price, right_price).cast(GAP_PERCENT_TYPE)


def symmetric_gap_pct(left_price: Column, right_price: Column) -> Column:
    """Return the absolute price gap as a percentage of the mean of both prices, or null if the mean is 0."""
    return F.try_divide(
        (F.abs(left_price - right_price) * 200).cast("double"),
        (left_price + right_price).cast("double"),
    )


def price_position(
    left_price: Column, right_price: Column, band_pct: int = PARITY_BAND_PCT
) -> Column:
    """Classify a price pair by which side is cheaper.

    Parity requires the unrounded gap to be strictly within `band_pct`, so it never applies when our price is 0.
    """
    return (
        F.when(left_price.isNull() | right_price.isNull(), NO_PRICE)
        .when(
            F.abs(right_price - left_price) * 100 < F.abs(left_price) * band_pct, PARITY
        )
        .when(right_price < left_price, RIGHT_CHEAPER)
        .otherwise(LEFT_CHEAPER)
    )


def competitiveness_score(left_price: Column, right_price: Column) -> Column:
    """Return a base score (100 if the competitor is cheaper, else 50) minus the absolute `gap_pct`, floored at 0."""
    score = F.when(right_price < left_price, 100).otherwise(50) - F.abs(
        gap_pct(left_price, right_price)
    )
    return F.when(score < 0, 0.0).otherwise(score.cast("double"))
