"""Tests for column expressions, checked against hand-computed values and Python reference implementations."""

import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from twinshelf.functions import prices, ratios, text, vectors
from twinshelf.functions.sql import register_text_similarity_functions
from twinshelf.settings import CAPPED_PROFILE, WIDE_PROFILE, MatchProfile


def decimal(value: str | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def parse_prices(spark, raw_prices) -> dict:
    df = spark.createDataFrame([(value,) for value in raw_prices], "text string")
    return dict(df.select("text", prices.parse_price("text")).collect())


def test_parse_price_handles_valid_and_invalid_strings(spark):
    expected = {
        "$1,299.00": "1299.00",
        "12.345": "12.35",
        "-12.345": "-12.35",
        "1e3": "1000.00",
        "-$5": "-5.00",
        "1.299,00": "1.30",
        "+15.": "15.00",
        ".005": "0.01",
        "0.00" + "4" + "9" * 60: "0.00",
        "0" * 60 + "7": "7.00",
        "1" + "0" * 60 + "e-59": "10.00",
        "0e999": "0.00",
        "1e-99999999999": "0.00",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "99999999.995",
        "1e99999999999",
        "call",
        "(5)",
        "NaN",
        "Infinity",
        "1d",
        "5\n",
        "\t5",
        "٥",
        ".",
    ]
    expected |= dict.fromkeys([*invalid, "", None])
    assert parse_prices(spark, expected) == {
        value: decimal(amount) for value, amount in expected.items()
    }


def test_parse_price_matches_reference_on_random_strings(spark):
    def reference_parse_price(value: str) -> Decimal | None:
        cleaned = re.sub("[$, ]", "", value)
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
            or abs(float(cleaned)) > 1e9
        ):
            return None
        amount = Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**8 else None

    rng = random.Random(1)
    raw_prices = {
        "".join(rng.choices("00155999..e-+$, ", k=rng.randint(1, 12)))
        for _ in range(5000)
    }
    assert parse_prices(spark, raw_prices) == {
        value: reference_parse_price(value) for value in raw_prices
    }


def test_price_comparisons(spark):
    cases = [
        ("799", "749", "-6.26", "RIGHT is Cheaper", 93.7422),
        ("599", "649", "8.35", "LEFT is Cheaper", 41.6528),
        ("100", "100", "0.00", "Price Parity", 50),
        ("100", "99.99", "-0.01", "Price Parity", 99.99),
        ("100", "95", "-5.00", "RIGHT is Cheaper", 95),
        ("1000", "950.04", "-5.00", "Price Parity", 95.004),
        ("100", "160", "60.00", "LEFT is Cheaper", 0),
        ("200", "202.01", "1.01", "Price Parity", 48.995),
        ("200", "197.99", "-1.01", "Price Parity", 98.995),
        ("-100", "-120", "20.00", "RIGHT is Cheaper", 80),
        ("0", "0", None, "LEFT is Cheaper", None),
        (None, "10", None, "No Price Data", None),
    ]
    pairs = spark.createDataFrame(
        [tuple(map(decimal, case[:2])) for case in cases],
        "l decimal(10,2), r decimal(10,2)",
    )
    result = pairs.select(
        prices.rounded_gap_pct(pairs.l, pairs.r),
        prices.price_position(pairs.l, pairs.r),
        F.round(prices.competitiveness_score(pairs.l, pairs.r), 4),
    )
    assert result.collect() == [
        (decimal(pct), position, score) for _, _, pct, position, score in cases
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts = spark.range(100_001).select(
        F.when(F.col("id") < 50_000, 0.01)
        .otherwise(0)
        .cast(ratios.MONEY_TYPE)
        .alias("x")
    )
    mean = amounts.agg(ratios.exact_mean("x")).first()[0]
    with localcontext(rounding=ROUND_HALF_UP):
        assert round(mean, 2) == 0


def test_percentages_and_similarities_round_half_up(spark):
    similarities = spark.createDataFrame(
        [(0.7,), (0.701,)], "semantic_similarity double"
    )
    percentages = (
        ratios.percentage(F.lit(1), F.lit(denominator)) for denominator in (800, 0)
    )
    assert similarities.agg(ratios.mean_similarity(3), *percentages).first() == (
        0.701,
        Decimal("0.13"),
        None,
    )


def test_word_tokenization_matches_python_split(spark):
    # Exclude letters and unassigned code points because Spark and Python use different Unicode versions.
    characters = [
        chr(code)
        for code in range(1, 0x3100)
        if unicodedata.category(chr(code)) != "Cn"
    ]
    input_text = "x".join(
        character for character in characters if not character.isalpha()
    )
    actual = spark.range(1).select(text.words(F.lit(input_text))).first()[0]
    assert actual == list(dict.fromkeys(input_text.upper().split()))


def test_consecutive_spaces_produce_empty_token(spark):
    tokens = text.distinct_space_tokens(
        text.normalize_text(F.lit(" weiß  eos\tx Weiß "))
    )
    assert spark.range(1).select(tokens).first()[0] == ["", "EOS\tX", "WEISS"]


@pytest.mark.parametrize("database", [None, "default"])
def test_text_similarity_in_dataframe_api_and_sql(spark, database):
    cases = [
        ("RED BOLT", "RED GEAR", 1 / 3, 4),
        ("red red", "RED", 1.0, 7),
        ("é🔥", "e🔥", 0.0, 1),
        (None, "ABC", 0.0, 3),
        (" ", " ", 0.0, 0),
        (None, None, 0.0, 0),
    ]
    cases += [(b, a, *scores) for a, b, *scores in cases]
    pairs = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    scores = text.jaccard(text.words("a"), text.words("b")), text.edit_distance(
        "a", "b"
    )
    assert pairs.select("*", *scores).collect() == cases

    for _ in range(2):
        register_text_similarity_functions(spark, database)
    prefix = f"{database}." if database else ""
    query = f"SELECT *, {prefix}word_jaccard(a, b), {prefix}edit_distance(a, b) FROM {{pairs}}"
    assert spark.sql(query, pairs=pairs).collect() == cases


def test_is_valid_vector_filters_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    valid = [[1.0, 0.0], [-1.0, -0.0], [0.0, 1e-44], [3e38, -3e38]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [0.0, -0.0],
        [1.0, None],
        [None, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    df = spark.createDataFrame(
        list(enumerate(valid + invalid)), "number int, vector array<float>"
    )
    assert [
        row.number for row in df.filter(vectors.is_valid_vector("vector", 2)).collect()
    ] == [0, 1, 2, 3]


def test_tier_bounds_are_inclusive(spark):
    scores = spark.createDataFrame([0.55, 0.60, 0.70, 0.75, 0.85], "double")
    tiers = scores.select(
        *(
            vectors.confidence_tier(scores.value, profile)
            for profile in (WIDE_PROFILE, CAPPED_PROFILE)
        )
    ).collect()
    assert tiers == [
        ("LOW", "VERY_LOW"),
        ("LOW", "LOW"),
        ("MEDIUM", "LOW"),
        ("MEDIUM", "MEDIUM"),
        ("HIGH", "HIGH"),
    ]


@pytest.mark.parametrize(
    "settings", [(0.8, 0.7, 0.9), (0.5, 0.7, 1.1), (0.5, 0.7, 0.9, 0)]
)
def test_match_profile_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MatchProfile(*settings)
