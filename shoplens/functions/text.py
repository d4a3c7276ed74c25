"""Column expressions for product text: display titles, tags, labels, buckets.

All of them are built-in Spark expressions (regex, arrays, ``when`` chains),
so they run inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

# Unicode-aware white space (Java's \s alone misses no-break and other spaces).
WS = r"(?U)\s"
# Characters that end the short title: , - | ( ) [ ]
TITLE_DELIMITERS = r"[,\-|()\[\]]"
# An ASCII word boundary, independent of the regex engine's Unicode handling.
_ASCII_WORD = "A-Za-z0-9_"


def ascii_word_boundaries(pattern: str) -> str:
    r"""Rewrite ``\b`` as an explicit ASCII word boundary for Java regexes.

    Next to a word character the boundary is a single look-around: before a
    word character it means "no word character precedes", after one "none
    follows". Elsewhere the general two-sided form is used.
    """
    w = _ASCII_WORD
    general = f"(?:(?<![{w}])(?=[{w}])|(?<=[{w}])(?![{w}]))"
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith("\\b", i):
            nxt = pattern[i + 2:i + 3]
            prev = pattern[i - 1:i] if i > 0 else ""
            if re.fullmatch(r"\w", nxt or " ") and nxt.isascii():
                out.append(f"(?<![{w}])")
            elif re.fullmatch(r"\w", prev or " ") and prev.isascii():
                out.append(f"(?![{w}])")
            else:
                out.append(general)
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


_REGEX_META = set("\\.^$*+?()[]{}|")


def matches(text: Column, pattern: str) -> Column:
    """True when ``pattern`` (a top-level alternation) occurs anywhere in ``text``.

    Plain-literal alternatives are tested with substring search, which is much
    faster than a regex scan over long texts; the remaining alternatives form
    one regex with ASCII word boundaries.
    """
    literals, regexes = [], []
    for alt in pattern.split("|"):
        (regexes if set(alt) & _REGEX_META else literals).append(alt)
    conds = [text.contains(lit) for lit in literals]
    if regexes:
        conds.append(text.rlike(ascii_word_boundaries("|".join(regexes))))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(text) -> Column:
    """Every run of Unicode white space becomes one space; ends are trimmed."""
    return F.trim(F.regexp_replace(col_of(text), WS + "+", " "))


def product_text(title="title", features="features", description="description") -> Column:
    """Text to embed: title, each bullet in order, description; nulls skipped."""
    joined = F.concat_ws(" ", col_of(title), col_of(features), col_of(description))
    return collapse_whitespace(joined)


def short_title(title="title", max_words: int = 6) -> Column:
    """Text before the first delimiter, stripped, cut to ``max_words`` words plus '...'."""
    t = col_of(title)
    head = F.regexp_extract(t, r"(?s)^([^,\-|()\[\]]*)", 1)
    stripped = F.regexp_replace(head, rf"^{WS}+|{WS}+$", "")
    words = F.split(stripped, WS + "+")
    cut = F.concat(F.array_join(F.slice(words, 1, max_words), " "), F.lit("..."))
    return F.when(t.isNull(), F.lit("")).when(F.size(words) > max_words, cut).otherwise(stripped)


def feature_tags(title="title", text="product_text", patterns=config.FEATURE_PATTERNS) -> Column:
    """Ordered tags whose pattern occurs in the lower-cased ``title + ' ' + text``."""
    search = F.lower(F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "),
                              F.coalesce(col_of(text), F.lit(""))))
    hits = [F.when(matches(search, p), F.lit(tag)) for tag, p in patterns]
    return F.array_compact(F.array(*hits))


def tag_order(patterns=config.FEATURE_PATTERNS) -> Column:
    """Map from tag to its 1-based position in the tag order."""
    pairs = []
    for i, (tag, _) in enumerate(patterns, start=1):
        pairs += [F.lit(tag), F.lit(i)]
    return F.create_map(*pairs)


def trust_label(avg_rating="avg_rating", review_count="review_count",
                rules=config.TRUST_RULES, fallback=config.TRUST_FALLBACK) -> Column:
    """Five-level buyer-trust label on the unrounded mean rating and the count."""
    r = col_of(avg_rating)
    n = col_of(review_count)
    expr = None
    for label, min_rating, min_count in rules:
        cond = (r >= F.lit(min_rating)) & (n >= F.lit(min_count)) & ~F.isnan(r)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def price_bucket(price="price") -> Column:
    """'unknown' (null or NaN), 'budget' (< 50), 'mid-range' (< 150) or 'premium'."""
    p = col_of(price)
    return (F.when(p.isNull() | F.isnan(p), F.lit("unknown"))
            .when(p < F.lit(config.PRICE_BUDGET_BELOW), F.lit("budget"))
            .when(p < F.lit(config.PRICE_MID_BELOW), F.lit("mid-range"))
            .otherwise(F.lit("premium")))


def value_bonus(bucket="price_bucket") -> Column:
    b = col_of(bucket)
    expr = None
    for name, bonus in config.VALUE_BONUS:
        expr = (F.when(b == name, F.lit(bonus)) if expr is None
                else expr.when(b == name, F.lit(bonus)))
    return expr.otherwise(F.lit(0.0))


def product_family(text, patterns=config.FAMILY_PATTERNS, default=config.DEFAULT_FAMILY) -> Column:
    """First family whose pattern occurs in the lower-cased text."""
    t = F.lower(col_of(text))
    expr = None
    for family, p in patterns:
        cond = matches(t, p)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(default))


def nan_to_null(c) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
