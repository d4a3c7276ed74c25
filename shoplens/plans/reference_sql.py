"""Reference SQL (DuckDB dialect) stating what the exact batch jobs return.

Each constant is a complete query over views named after the source tables
(``products``, ``reviews``, ``item_embeddings``, ``requests``,
``completions``). They are written independently of the Spark code, as plain
window-and-join SQL, and serve as a second implementation to test against.
Shared steps are common-table-expression fragments.
"""

from __future__ import annotations

from .. import config

# Unicode white space, as an RE2 character class (RE2's \s is ASCII only).
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TAGS_LIST = "[" + ", ".join(_q(t) for t, _ in config.FEATURE_PATTERNS) + "]"


# The tags of reviews: "anc" counts only as a word.
ANC_WORD = [(t, r"noise cancell|\banc\b" if t == "noise cancelling" else p) for t, p in config.FEATURE_PATTERNS]


def _tags_expr(text: str, patterns=config.FEATURE_PATTERNS) -> str:
    cases = ", ".join(f"CASE WHEN regexp_matches({text}, {_q(p)}) THEN {_q(t)} END" for t, p in patterns)
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


def _family_expr(text: str) -> str:
    whens = " ".join(f"WHEN regexp_matches({text}, {_q(p)}) THEN {_q(f)}" for f, p in config.FAMILY_PATTERNS)
    return f"CASE {whens} ELSE {_q(config.DEFAULT_FAMILY)} END"


def _trust_expr(r: str, n: str) -> str:
    whens = " ".join(f"WHEN {r} >= {lo} AND {n} >= {cnt} THEN {_q(label)}" for label, lo, cnt in config.TRUST_RULES)
    return f"CASE {whens} ELSE {_q(config.TRUST_FALLBACK)} END"


def _bucket_expr(p: str) -> str:
    return (f"CASE WHEN {p} IS NULL OR isnan({p}) THEN 'unknown' WHEN {p} < 50 THEN 'budget' "
            f"WHEN {p} < 150 THEN 'mid-range' ELSE 'premium' END")


def _short_title_expr(t: str) -> str:
    head = rf"regexp_extract({t}, '^([^,\-|()\[\]]*)', 1)"
    stripped = f"regexp_replace({head}, '^{WS}+|{WS}+$', '', 'g')"
    words = f"regexp_split_to_array({stripped}, '{WS}+')"
    return (f"CASE WHEN {t} IS NULL THEN '' WHEN len({words}) > 6 "
            f"THEN array_to_string({words}[1:6], ' ') || '...' ELSE {stripped} END")


def _vector_reason(v: str, model: str | None) -> str:
    m = f"WHEN {model} IS NULL OR {model} <> 'enc-2' THEN 'legacy_model' " if model else ""
    return (f"CASE WHEN {v} IS NULL THEN 'null' {m}WHEN len({v}) <> 32 THEN 'bad_length' "
            f"WHEN list_bool_or(list_transform({v}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_value' "
            f"WHEN list_bool_and(list_transform({v}, lambda x: x = 0)) THEN 'zero' END")


def _norm(v: str) -> str:
    return f"sqrt(list_sum(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE)))"


CTE = {
    "cur_products": """cur_products AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS _rn FROM products) WHERE _rn = 1)""",
    "product_texts": f"""product_texts AS (
  SELECT item_id, trim(regexp_replace(concat_ws(' ', title, array_to_string(features, ' '), description),
                                      '{WS}+', ' ', 'g')) AS product_text
  FROM cur_products)""",
    "review_versions": """review_versions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS _rn FROM reviews) WHERE _rn = 1)""",
    "current_reviews": """current_reviews AS (
  SELECT review_id, version, user_id, item_id, rating, title, body,
         coalesce(helpful_votes, 0)::BIGINT AS helpful_votes, coalesce(verified, false) AS verified,
         reviewed_at, loaded_at
  FROM review_versions
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5)""",
    "stats": """stats AS (
  SELECT item_id, avg(rating) AS avg_rating, count(*)::BIGINT AS review_count,
         sum(helpful_votes)::BIGINT AS total_helpful_votes, avg(verified::INT::DOUBLE) AS verified_purchase_ratio
  FROM current_reviews GROUP BY item_id)""",
    "usable": f"""usable AS (
  SELECT * FROM item_embeddings WHERE ({_vector_reason('embedding', 'model')}) IS NULL)""",
    "idx": f"""idx AS (
  SELECT v.item_id, coalesce(c.title, '') AS title,
         list_transform(v.embedding, lambda x: (x::DOUBLE / {_norm('v.embedding')})::FLOAT) AS embedding
  FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY embedded_at DESC)
                                      AS _rn FROM usable) WHERE _rn = 1) v
  JOIN cur_products c ON c.item_id = v.item_id)""",
    "req": """req AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS _rn FROM requests) WHERE _rn = 1)""",
    "searchable": f"""searchable AS (
  SELECT * FROM req WHERE ({_vector_reason('query_vec', None)}) IS NULL)""",
    "scores": f"""scores AS (
  SELECT s.request_id, i.item_id, i.title,
         list_dot_product(list_transform(s.query_vec, lambda x: x::DOUBLE), list_transform(i.embedding, lambda x: x::DOUBLE))
           / ({_norm('s.query_vec')} * {_norm('i.embedding')}) AS score
  FROM searchable s CROSS JOIN idx i)""",
    "candidates": """candidates AS (
  SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id)::INT AS rank,
           item_id, title, score AS semantic_score FROM scores) WHERE rank <= 100)""",
    "ranked": """ranked AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY final_score DESC, item_id)::INT AS rank,
         item_id, title, semantic_score, semantic_norm, final_score
  FROM (SELECT *, 0.7::DOUBLE * semantic_norm + 0.3::DOUBLE * 0.0::DOUBLE AS final_score FROM (
    SELECT request_id, item_id, title, semantic_score,
           CASE WHEN max(semantic_score) OVER w = min(semantic_score) OVER w THEN 0.0::DOUBLE
                ELSE (semantic_score - min(semantic_score) OVER w) / (max(semantic_score) OVER w - min(semantic_score) OVER w)
           END AS semantic_norm
    FROM candidates WINDOW w AS (PARTITION BY request_id))))""",
    "enriched": """enriched AS (
  SELECT r.request_id, r.rank, r.item_id, r.title, r.semantic_score, r.final_score, s.avg_rating, s.review_count,
         s.total_helpful_votes, s.verified_purchase_ratio, coalesce(t.product_text, '') AS product_text,
         CASE WHEN isnan(c.price) THEN NULL ELSE c.price END AS price
  FROM ranked r LEFT JOIN stats s ON s.item_id = r.item_id LEFT JOIN product_texts t ON t.item_id = r.item_id
       LEFT JOIN cur_products c ON c.item_id = r.item_id)""",
    "ann": f"""ann AS (
  SELECT request_id, rank, item_id, title, final_score,
         coalesce(avg_rating, 0.0) AS avg_rating, coalesce(review_count, 0)::BIGINT AS review_count,
         coalesce(total_helpful_votes, 0)::BIGINT AS total_helpful_votes,
         coalesce(verified_purchase_ratio, 0.0) AS verified_purchase_ratio, price,
         {_bucket_expr('price')} AS price_bucket,
         {_short_title_expr('title')} AS short_title, {_short_title_expr('title')} AS display_title,
         {_tags_expr("lower(coalesce(title, '') || ' ' || coalesce(product_text, ''))")} AS key_features,
         {_trust_expr('coalesce(avg_rating, 0.0)', 'coalesce(review_count, 0)')} AS trust_label
  FROM enriched WHERE rank <= 10)""",
    "norms": """norms AS (
  SELECT *, 0.50::DOUBLE * final_score + 0.20::DOUBLE * rating_norm + 0.15::DOUBLE * review_norm
            + 0.10::DOUBLE * verified_norm + 0.05::DOUBLE * helpful_norm AS explanation_rank
  FROM (SELECT *,
    (avg_rating - min(avg_rating) OVER w) / ((max(avg_rating) OVER w - min(avg_rating) OVER w) + 1e-9) AS rating_norm,
    (review_count - min(review_count) OVER w)::DOUBLE / ((max(review_count) OVER w - min(review_count) OVER w) + 1e-9)
      AS review_norm,
    (total_helpful_votes - min(total_helpful_votes) OVER w)::DOUBLE
      / ((max(total_helpful_votes) OVER w - min(total_helpful_votes) OVER w) + 1e-9) AS helpful_norm,
    verified_purchase_ratio::DOUBLE AS verified_norm
  FROM ann WINDOW w AS (PARTITION BY request_id)))""",
    "overall": """overall AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY explanation_rank DESC, item_id) AS _rn FROM norms) WHERE _rn = 1)""",
    "value": """value AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY value_rank DESC, item_id) AS _rn FROM (
    SELECT *, 0.65::DOUBLE * final_score + 0.20::DOUBLE * value_bonus + 0.10::DOUBLE * rating_norm
              + 0.05::DOUBLE * review_norm AS value_rank
    FROM (SELECT a.*,
      CASE a.price_bucket WHEN 'budget' THEN 0.15::DOUBLE WHEN 'mid-range' THEN 0.08::DOUBLE
           WHEN 'unknown' THEN 0.03::DOUBLE ELSE 0.0::DOUBLE END AS value_bonus,
      (a.avg_rating - min(a.avg_rating) OVER w) / ((max(a.avg_rating) OVER w - min(a.avg_rating) OVER w) + 1e-9)
        AS rating_norm,
      (a.review_count - min(a.review_count) OVER w)::DOUBLE
        / ((max(a.review_count) OVER w - min(a.review_count) OVER w) + 1e-9) AS review_norm
    FROM ann a WHERE NOT EXISTS (SELECT 1 FROM overall o WHERE o.request_id = a.request_id AND o.item_id = a.item_id)
    WINDOW w AS (PARTITION BY a.request_id)))) WHERE _rn = 1)""",
    "pairs": """pairs AS (
  SELECT user_id, item_id, avg(rating) AS rating, count(*)::BIGINT AS n_reviews
  FROM current_reviews WHERE user_id IS NOT NULL GROUP BY user_id, item_id)""",
}

_ORDER = list(CTE)


def _with(*names: str) -> str:
    """WITH clause holding the named fragments and everything before them they may use."""
    last = max(_ORDER.index(n) for n in names)
    return "WITH " + ",\n".join(CTE[n] for n in _ORDER[: last + 1]) + "\n"


def _picks_sql() -> str:
    parts, prev = [], []
    for i, (slot, tag) in enumerate(config.PICK_SLOTS, start=1):
        taken = " ".join(f"AND a.item_id IS DISTINCT FROM (SELECT item_id FROM p{j} WHERE p{j}.request_id = a.request_id)"
                         for j in prev)
        parts.append(f"""p{i} AS (
  SELECT request_id, {i} AS slot_order, {_q(slot)} AS slot, item_id, rank FROM (
    SELECT a.request_id, a.item_id, a.rank,
           row_number() OVER (PARTITION BY a.request_id ORDER BY a.final_score DESC, a.item_id) AS _rn
    FROM ann a
    WHERE list_contains(a.key_features, {_q(tag)})
      AND a.item_id IS DISTINCT FROM (SELECT item_id FROM overall o WHERE o.request_id = a.request_id)
      AND a.item_id IS DISTINCT FROM (SELECT item_id FROM value v WHERE v.request_id = a.request_id)
      {taken}) WHERE _rn = 1)""")
        prev.append(i)
    union = " UNION ALL ".join(f"SELECT * FROM p{i}" for i in prev)
    return _with("value") + ", " + ",\n".join(parts) + f"\nSELECT request_id, slot_order::INT AS slot_order, slot, item_id, rank FROM ({union})"


QUERIES: dict[str, str] = {
    "ingest_products": _with("product_texts") + f"""SELECT c.item_id, coalesce(c.title, '') AS title, c.description,
  c.features, c.store, c.main_category, CASE WHEN isnan(c.price) THEN NULL ELSE c.price END AS price, c.updated_at,
  t.product_text FROM cur_products c JOIN product_texts t USING (item_id)""",
    "product_text": _with("product_texts") + "SELECT item_id, product_text FROM product_texts",
    "short_titles": _with("cur_products") + f"""SELECT item_id, {_short_title_expr('title')} AS short_title,
  {_short_title_expr('title')} AS display_title FROM cur_products""",
    "feature_tags": _with("product_texts") + f"""SELECT c.item_id,
  {_tags_expr("lower(coalesce(c.title, '') || ' ' || t.product_text)")} AS key_features
  FROM cur_products c JOIN product_texts t USING (item_id)""",
    "price_buckets": _with("cur_products") + f"SELECT item_id, price, {_bucket_expr('price')} AS price_bucket FROM cur_products",
    "ingest_reviews": _with("current_reviews") + "SELECT * FROM current_reviews",
    "quarantine_reviews": """SELECT review_id, version, item_id, rating,
  CASE WHEN item_id IS NULL THEN 'missing_item' WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
       WHEN rating < 1 OR rating > 5 THEN 'bad_rating' END AS reason, loaded_at
  FROM (SELECT DISTINCT ON (review_id, version) * FROM reviews)
  WHERE item_id IS NULL OR rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5""",
    "review_stats": _with("stats") + "SELECT * FROM stats",
    "orphan_reviews": _with("current_reviews") + """SELECT item_id, count(*)::BIGINT AS orphan_reviews,
  max(reviewed_at) AS last_reviewed_at FROM current_reviews
  WHERE item_id NOT IN (SELECT item_id FROM products) GROUP BY item_id""",
    "trust_labels": _with("stats") + f"""SELECT p.item_id, coalesce(s.avg_rating, 0.0) AS avg_rating,
  coalesce(s.review_count, 0)::BIGINT AS review_count,
  {_trust_expr('coalesce(s.avg_rating, 0.0)', 'coalesce(s.review_count, 0)')} AS trust_label
  FROM (SELECT DISTINCT item_id FROM products) p LEFT JOIN stats s USING (item_id)""",
    "invalid_item_vectors": f"""SELECT item_id, model, embedded_at, len(embedding)::INT AS n_dims, reason FROM (
  SELECT *, {_vector_reason('embedding', 'model')} AS reason FROM item_embeddings) WHERE reason IS NOT NULL""",
    "normalize_item_vectors": f"""SELECT item_id, model, embedded_at,
  CASE WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN NULL
       WHEN {_norm('embedding')} = 0 THEN list_transform(embedding, lambda x: 0.0::DOUBLE)
       ELSE list_transform(embedding, lambda x: x::DOUBLE / {_norm('embedding')}) END AS unit
  FROM item_embeddings WHERE embedding IS NOT NULL""",
    "items_missing_vectors": f"""SELECT p.item_id, e.item_id IS NOT NULL AS has_any_vector,
  coalesce(e.n, 0)::BIGINT AS n_vector_rows
  FROM (SELECT DISTINCT item_id FROM products) p
  LEFT JOIN (SELECT item_id, count(*) AS n,
                    bool_or(({_vector_reason('embedding', 'model')}) IS NULL) AS usable
             FROM item_embeddings GROUP BY item_id) e ON e.item_id = p.item_id
  WHERE NOT coalesce(e.usable, false)""",
    "build_index": _with("idx") + "SELECT item_id, title, embedding FROM idx",
    "unsearchable_requests": _with("req") + f"""SELECT request_id, user_id, query, reason FROM (
  SELECT *, {_vector_reason('query_vec', None)} AS reason FROM req) WHERE reason IS NOT NULL""",
    "load_requests": _with("req") + f"""SELECT request_id, user_id, query, query_vec, requested_at, received_at,
  ({_vector_reason('query_vec', None)}) IS NULL AS searchable FROM req""",
    "cosine_scores": _with("scores") + "SELECT request_id, item_id, score FROM scores",
    "semantic_search": _with("scores") + """SELECT * FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id)::INT AS rank,
         item_id, title, score AS semantic_score FROM scores) WHERE rank <= 10""",
    "retrieve_candidates": _with("candidates") + "SELECT * FROM candidates",
    "candidate_score_ranges": _with("candidates") + """SELECT request_id, count(*)::BIGINT AS n_candidates,
  min(semantic_score) AS min_score, max(semantic_score) AS max_score FROM candidates GROUP BY request_id""",
    "semantic_only_ranking": _with("ranked") + "SELECT * FROM ranked",
    "enrich_candidates": _with("enriched") + "SELECT * FROM enriched",
    "annotated_top10": _with("ann") + """SELECT request_id, rank, item_id, title, final_score, avg_rating, review_count,
  total_helpful_votes, verified_purchase_ratio, price, price_bucket, short_title, display_title, key_features,
  trust_label FROM ann""",
    "buyer_norms": _with("norms") + """SELECT request_id, rank, item_id, rating_norm, review_norm, helpful_norm,
  verified_norm, explanation_rank FROM norms""",
    "best_overall": _with("overall") + """SELECT request_id, item_id, rank, explanation_rank, rating_norm,
  review_norm, helpful_norm, verified_norm FROM overall""",
    "best_value": _with("value") + """SELECT request_id, item_id, rank, value_bonus, rating_norm, review_norm,
  value_rank FROM value""",
    "specialized_picks": _picks_sql(),
    "common_features": _with("ann") + f"""SELECT request_id, position::INT AS position, tag, n_products FROM (
  SELECT request_id, tag, n_products, row_number() OVER (PARTITION BY request_id
         ORDER BY n_products DESC, first_rank, list_position({_TAGS_LIST}, tag)) AS position
  FROM (SELECT request_id, tag, count(*)::BIGINT AS n_products, min(rank) AS first_rank
        FROM (SELECT request_id, rank, unnest(list_distinct(key_features)) AS tag FROM ann)
        GROUP BY request_id, tag)) WHERE position <= 5""",
    "product_family": _with("ann") + f"""SELECT a.request_id,
  {_family_expr("lower(coalesce(r.query, '') || ' ' || a.titles)")} AS family
  FROM (SELECT request_id, string_agg(coalesce(title, ''), ' ' ORDER BY rank) AS titles FROM ann GROUP BY request_id) a
  LEFT JOIN req r ON r.request_id = a.request_id""",
    "filter_interactions": _with("pairs") + "SELECT user_id, item_id, rating, n_reviews FROM pairs",
    "also_reviewed_items": _with("pairs") + """SELECT item_id, rank, related_item_id, n_common, similarity
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id)::INTEGER AS rank
        FROM (SELECT x.item_id, x.related_item_id, x.n_common, round(x.n_common / sqrt(a.n * b.n), 9) AS similarity
              FROM (SELECT p.item_id, q.item_id AS related_item_id, count(*)::BIGINT AS n_common
                    FROM pairs p JOIN pairs q ON p.user_id = q.user_id AND p.item_id <> q.item_id GROUP BY ALL) x
              JOIN (SELECT item_id, count(*)::DOUBLE AS n FROM pairs GROUP BY item_id) a ON a.item_id = x.item_id
              JOIN (SELECT item_id, count(*)::DOUBLE AS n FROM pairs GROUP BY item_id) b ON b.item_id = x.related_item_id
              WHERE x.n_common >= 2)) WHERE rank <= 10""",
    "review_rings": _with("current_reviews").replace("WITH ", "WITH RECURSIVE ", 1) + """, visits AS (
  SELECT user_id, item_id, reviewed_at FROM current_reviews WHERE user_id IS NOT NULL),
n_items AS (SELECT user_id, count(DISTINCT item_id) AS n FROM visits GROUP BY user_id),
links AS (
  SELECT a, b FROM (SELECT x.user_id AS a, y.user_id AS b, count(DISTINCT x.item_id) AS m FROM visits x JOIN visits y
    ON x.item_id = y.item_id AND x.user_id <> y.user_id AND abs(epoch_us(x.reviewed_at) - epoch_us(y.reviewed_at)) <= 2592000000000
    GROUP BY ALL HAVING m >= 2) JOIN n_items p ON p.user_id = a JOIN n_items q ON q.user_id = b
  WHERE 2 * m >= p.n AND 2 * m >= q.n),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
ring AS (SELECT a AS user_id, least(a, min(b)) AS ring_id FROM reach GROUP BY a)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id)::BIGINT AS n_members,
       (SELECT count(*) FROM links WHERE a = user_id)::BIGINT AS n_links FROM ring""",
    "feature_opinions": _with("stats") + f"""SELECT m.item_id, m.tag, m.n_reviews, m.avg_rating,
  round(m.avg_rating - s.avg_rating, 9) AS rating_gap, coalesce(list_contains(f.key_features, m.tag), false) AS claimed
  FROM (SELECT item_id, tag, count(*)::BIGINT AS n_reviews, avg(rating) AS avg_rating
        FROM (SELECT item_id, rating, unnest({_tags_expr("lower(coalesce(title, '') || ' ' || coalesce(body, ''))", ANC_WORD)}) AS tag
              FROM current_reviews) GROUP BY item_id, tag) m
  JOIN stats s USING (item_id) LEFT JOIN (
    SELECT c.item_id, {_tags_expr("lower(coalesce(c.title, '') || ' ' || t.product_text)")} AS key_features
    FROM cur_products c JOIN product_texts t USING (item_id)) f USING (item_id)""",
    "stats_at_search_time": _with("candidates") + """SELECT c.request_id, c.item_id, c.rank, s.avg_rating, s.review_count,
  s.total_helpful_votes, s.verified_purchase_ratio
  FROM candidates c LEFT JOIN (
    SELECT request_id, item_id, avg(rating) AS avg_rating, count(*)::BIGINT AS review_count,
           sum(coalesce(helpful_votes, 0))::BIGINT AS total_helpful_votes, avg(coalesce(verified, false)::INT::DOUBLE) AS verified_purchase_ratio
    FROM (SELECT q.request_id, r.*, row_number() OVER (PARTITION BY q.request_id, r.review_id ORDER BY r.version DESC) AS _rn
          FROM searchable q JOIN reviews r ON r.loaded_at <= q.requested_at)
    WHERE _rn = 1 AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY request_id, item_id) s
  ON s.request_id = c.request_id AND s.item_id = c.item_id""",
    "resolve_request_users": _with("pairs") + """SELECT request_id, user_id FROM searchable
  WHERE user_id IN (SELECT user_id FROM pairs)""",
    "known_candidates": _with("pairs") + """SELECT request_id, item_id, rank, semantic_score FROM candidates
  WHERE item_id IN (SELECT item_id FROM pairs)""",
    "scoring_pairs": _with("pairs") + """SELECT c.request_id, c.item_id, s.user_id, c.semantic_score
  FROM candidates c JOIN searchable s ON s.request_id = c.request_id
  WHERE c.item_id IN (SELECT item_id FROM pairs) AND s.user_id IN (SELECT user_id FROM pairs)""",
    "cold_start_share": _with("pairs") + """SELECT request_id, n_candidates, n_known_items, user_known,
  CASE WHEN user_known THEN 1.0 - n_known_items / n_candidates ELSE 1.0 END AS cold_share
  FROM (SELECT c.request_id, count(*)::BIGINT AS n_candidates,
               count(*) FILTER (WHERE c.item_id IN (SELECT item_id FROM pairs))::BIGINT AS n_known_items,
               bool_or(s.user_id IN (SELECT user_id FROM pairs)) IS TRUE AS user_known
        FROM candidates c JOIN searchable s ON s.request_id = c.request_id GROUP BY c.request_id)""",
}
# The streaming and incremental jobs must end with the same tables as their batch versions.
QUERIES["index_upsert"] = QUERIES["build_index"]


def all_sql() -> dict[str, str]:
    return dict(QUERIES)
