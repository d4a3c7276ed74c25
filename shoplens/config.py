"""Tunable rules of the ranking and explanation layer.

Every weight, threshold, pattern and template the jobs use lives here as a
frozen value, so a caller can swap one without touching the operators.
The defaults are the behaviour the product ships with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Feature tags, in output order: (tag, regular expression over the lower-cased
# "title product_text"). Substrings count, negation is ignored ("no microphone"
# still tags microphone) and "anc" also fires inside words such as "balance".
FEATURE_PATTERNS: tuple[tuple[str, str], ...] = (
    ("wireless", r"wireless|bluetooth"),
    ("microphone", r"microphone|\bmic\b"),
    ("over-ear", r"over[- ]ear"),
    ("noise cancelling", r"noise cancell|anc"),
    ("battery life", r"battery|playtime|hours|\b60h\b|\b100h\b"),
    ("school-friendly", r"school|student|classroom|study"),
    ("tv/home use", r"\btv\b|transmitter|optical|rca|home"),
    ("curved display", r"curved"),
    ("high refresh rate", r"144hz|165hz|180hz|200hz|240hz|refresh"),
    ("fast response", r"1ms|2ms|response"),
    ("high resolution", r"qhd|uhd|4k|1440p|1080p|fhd|wqhd"),
    ("ergonomic", r"ergonomic|vertical|wrist|carpal"),
    ("portable", r"portable|foldable|lightweight"),
    ("comfort", r"comfort|comfortable|soft|padded"),
    ("built-in speakers", r"built[- ]in speakers|speakers"),
    ("low latency", r"low latency|no delay"),
)

# Product families, first match wins, tested on the lower-cased query plus the
# request's top titles; anything else is "electronics".
FAMILY_PATTERNS: tuple[tuple[str, str], ...] = (
    ("audio", r"headphone|earbud|headset|earphone"),
    ("monitor", r"monitor|display|screen"),
    ("mouse", r"\bmouse\b"),
    ("laptop", r"laptop|notebook|ultrabook"),
    ("keyboard", r"keyboard"),
)
DEFAULT_FAMILY = "electronics"

# Buyer-trust labels: (label, minimum mean rating, minimum review count), first
# rule that holds wins; the fallback label applies otherwise.
TRUST_RULES: tuple[tuple[str, float, int], ...] = (
    ("highly trusted", 4.3, 40),
    ("well established", 4.0, 40),
    ("well reviewed", 4.0, 20),
    ("reasonably rated", 3.5, 10),
)
TRUST_FALLBACK = "more weakly supported by buyer feedback"

# Price buckets: below 50 is budget, below 150 mid-range, else premium;
# a missing or NaN price is unknown.
PRICE_BUDGET_BELOW = 50.0
PRICE_MID_BELOW = 150.0

# Value bonus per price bucket for the best-value pick; any other bucket is 0.
VALUE_BONUS: tuple[tuple[str, float], ...] = (
    ("budget", 0.15),
    ("mid-range", 0.08),
    ("unknown", 0.03),
    ("premium", 0.0),
)

# Specialised pick slots, filled in this order: (slot, required tag).
PICK_SLOTS: tuple[tuple[str, str], ...] = (
    ("best_for_school", "school-friendly"),
    ("best_for_home_use", "tv/home use"),
    ("best_for_comfort", "comfort"),
    ("best_for_long_sessions", "battery life"),
    ("best_for_ergonomics", "ergonomic"),
    ("best_for_performance", "high refresh rate"),
)


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the personalised blend: alpha on relevance, beta on the factor score."""

    alpha: float = 0.7
    beta: float = 0.3


@dataclass(frozen=True)
class OverallWeights:
    """Weights of the best-overall score over the top results."""

    final_score: float = 0.50
    rating: float = 0.20
    reviews: float = 0.15
    verified: float = 0.10
    helpful: float = 0.05


@dataclass(frozen=True)
class ValueWeights:
    """Weights of the best-value score over the top results."""

    final_score: float = 0.65
    bonus: float = 0.20
    rating: float = 0.10
    reviews: float = 0.05


@dataclass(frozen=True)
class AlsParams:
    """Explicit-feedback, non-negative factorisation settings."""

    rank: int = 10
    max_iter: int = 10
    reg: float = 0.1
    seed: int = 42
    train_weight: float = 0.8
    split_seed: int = 42


@dataclass(frozen=True)
class SearchParams:
    """Retrieval settings: candidates kept per request and the encoder of record."""

    candidates: int = 100
    top_k: int = 10
    model: str = "enc-2"
    dims: int = 32


@dataclass(frozen=True)
class ExplainParams:
    """How many ranked rows the explanation looks at and how much it shows."""

    top_k: int = 10
    preview_rows: int = 20
    common_tags: int = 5
    intro_tags: int = 4
    why_tags: int = 3
    quick_picks: int = 5
    norm_eps: float = 1e-9


@dataclass(frozen=True)
class Settings:
    """All rules in one bundle, passed to jobs that need several of them."""

    blend: BlendWeights = field(default_factory=BlendWeights)
    overall: OverallWeights = field(default_factory=OverallWeights)
    value: ValueWeights = field(default_factory=ValueWeights)
    als: AlsParams = field(default_factory=AlsParams)
    search: SearchParams = field(default_factory=SearchParams)
    explain: ExplainParams = field(default_factory=ExplainParams)


DEFAULTS = Settings()
