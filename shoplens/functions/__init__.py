"""Column -> Column expressions: text rules, vector maths, templates, JSON parsing."""

from .rewrite import json_slice, parse_rewrite, rewrite_prompt
from .text import (collapse_whitespace, feature_tags, price_bucket, product_family,
                   product_text, short_title, trust_label, value_bonus)
from .vectors import cosine, dot, l2_norm, l2_normalize, mean_pool, vector_problem

__all__ = [
    "collapse_whitespace", "cosine", "dot", "feature_tags", "json_slice", "l2_norm",
    "l2_normalize", "mean_pool", "parse_rewrite", "price_bucket",
    "product_family", "product_text", "rewrite_prompt", "short_title", "trust_label",
    "value_bonus", "vector_problem",
]
