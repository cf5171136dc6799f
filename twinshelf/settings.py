"""Domain constants and product matching profiles."""

import math
from dataclasses import dataclass, replace
from typing import Self

# LEFT is our own catalog and the baseline for all percentages; RIGHT is the competitor's.
LEFT = "LEFT"
RIGHT = "RIGHT"
RETAILERS = (LEFT, RIGHT)

PRODUCT_KEY = ["source_retailer", "product_id"]
PAIR_KEY = ["left_id", "right_id"]

EMBEDDING_DIM = 768
SIMILARITY_DECIMALS = 9

# Confidence tiers, highest first.
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
TIERS = (HIGH, MEDIUM, LOW)
# Below the minimum similarity threshold. Only rescored matches can have this tier.
VERY_LOW = "VERY_LOW"

# Price positions of a pair.
PARITY = "Price Parity"
RIGHT_CHEAPER = "RIGHT is Cheaper"
LEFT_CHEAPER = "LEFT is Cheaper"
NO_PRICE = "No Price Data"
PRICE_POSITIONS = (PARITY, RIGHT_CHEAPER, LEFT_CHEAPER, NO_PRICE)

# Allowed labels for the category model.
CATEGORY_NAMES = (
    "Electronics",
    "Home & Garden",
    "Sports & Outdoors",
    "Fashion & Accessories",
    "Office Supplies",
    "Toys & Games",
    "Health & Beauty",
    "Automotive",
    "Books & Media",
    "Other",
)
FALLBACK_CATEGORY = "OTHER"


@dataclass(frozen=True)
class MatchProfile:
    """Inclusive lower bounds of the LOW, MEDIUM and HIGH tiers, and the match limit for each of our products.

    Matching is exact unless `recall` is set. In that case an approximate index compares far fewer pairs, with `recall`
    as a rough lower bound on the fraction of matches found. The number of index `cells` affects speed but not recall,
    and defaults to the square root of the product count.
    """

    floor: float
    medium: float
    high: float
    cap: int | None = None
    recall: float | None = None
    cells: int | None = None

    def __post_init__(self) -> None:
        if not -1 <= self.floor <= self.medium <= self.high <= 1:
            raise ValueError(f"expected -1 <= floor <= medium <= high <= 1, got {self}")
        if self.cap is not None and self.cap < 1:
            raise ValueError(f"cap must be at least 1, got {self.cap}")
        if self.cells is not None and self.cells < 1:
            raise ValueError(f"cells must be at least 1, got {self.cells}")
        if self.recall is not None and not 0 < self.recall < 1:
            raise ValueError(f"recall must lie between 0 and 1, got {self.recall}")

    def narrowed(
        self, min_tier: str = LOW, top_k: int | None = None, min_similarity: float = -1
    ) -> Self:
        """Return a copy restricted by `min_tier`, `min_similarity` and the `top_k` matches for each of our products."""
        tier_threshold = {HIGH: self.high, MEDIUM: self.medium, LOW: self.floor}[
            min_tier
        ]
        floor = max(tier_threshold, min(min_similarity, 1 - 10**-SIMILARITY_DECIMALS))
        cap = min(
            (limit for limit in (self.cap, top_k) if limit is not None), default=None
        )
        return replace(
            self,
            floor=floor,
            medium=max(floor, self.medium),
            high=max(floor, self.high),
            cap=cap,
        )

    def covers(self, other: Self) -> bool:
        """Return whether a match table built with this profile contains all the matches that `other` requires."""
        return (
            self.floor <= other.floor
            and (self.cap or math.inf) >= (other.cap or math.inf)
            and (self.recall or 1) >= (other.recall or 1)
        )


WIDE_PROFILE = MatchProfile(floor=0.55, medium=0.70, high=0.85)
CAPPED_PROFILE = MatchProfile(floor=0.60, medium=0.75, high=0.85, cap=20)
