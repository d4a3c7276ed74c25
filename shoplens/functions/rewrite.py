"""Column expressions for the rewording step: the prompt and the parser.

The parser accepts a model answer only when the text from its first ``{`` to
its last ``}`` is exactly one strict JSON object (double quotes, nothing after
it) whose ``overview`` and ``why_best_overall`` keys both hold strings.
Spark's JSON reader is lenient about trailing text, so the slice must parse both
inside ``[ ]``, as an array of one element, and as the value of an object: text
that closes the one bracket early breaks the other. The value types are then
checked on a variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

REWRITE_KEYS = ("overview", "why_best_overall")

_STRICT = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def json_slice(raw) -> Column:
    """Text from the first '{' to the last '}' inclusive, or null."""
    r = col_of(raw)
    first = F.instr(r, "{")
    last = F.length(r) - F.instr(F.reverse(r), "}") + 1
    ok = r.isNotNull() & (first > 0) & (F.instr(r, "}") > 0) & (last > first)
    return F.when(ok, F.substring(r, first, last - first + 1))


def parse_rewrite(raw) -> Column:
    """Struct ``(parsed boolean, overview string, why_best_overall string)``."""
    sl = json_slice(raw)
    arr = F.from_json(F.concat(F.lit("["), sl, F.lit("]")), "array<string>", _STRICT)
    one = F.when(F.size(arr) == 1, F.get(arr, 0))
    obj = F.when(F.ltrim(one).startswith("{"), one)
    v = F.try_parse_json(obj)
    fields = []
    ok = v.isNotNull() & F.try_parse_json(F.concat(F.lit('{"x":'), sl, F.lit("}"))).isNotNull()
    for key in REWRITE_KEYS:
        value = F.try_variant_get(v, f"$.{key}", "string")
        is_string = F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant")) == F.lit("STRING")
        ok = ok & F.coalesce(is_string, F.lit(False))
        fields.append((key, value))
    parsed = F.coalesce(ok, F.lit(False))
    return F.struct(parsed.alias("parsed"),
                    *[F.when(parsed, val).alias(key) for key, val in fields])


REWRITE_INSTRUCTIONS = (
    "You edit product-search summaries for an online shop. Reword the two drafts "
    "below so they read naturally and helpfully, like quick buying advice. Keep every "
    "fact exactly as given: add no products, features, ratings, review counts or "
    "prices, drop none, and do not mention scores, models or how the ranking works. "
    "Keep the why-best text short and confident.\n\n"
    "Search: %s\n\nOverview draft:\n%s\n\nWhy-best draft:\n%s\n\n"
    "Answer with one JSON object and nothing else, with exactly two string keys, "
    "\"overview\" and \"why_best_overall\"."
)


def rewrite_prompt(query="query", overview="overview", why_best="why_best_overall",
                   template: str = REWRITE_INSTRUCTIONS) -> Column:
    """Prompt asking a language model for a fact-preserving two-key JSON rewrite."""
    return F.format_string(template, F.coalesce(col_of(query), F.lit("")),
                           F.coalesce(col_of(overview), F.lit("")),
                           F.coalesce(col_of(why_best), F.lit("")))
