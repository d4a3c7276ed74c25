"""Diverse results, keyword search and corrected queries against plain loops over all rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.operators import diversity, keywords, spelling


def test_diverse_results_equal_a_plain_loop(spark):
    rng = np.random.default_rng(6)
    vectors = {f"i{n:02}": rng.normal(size=4) for n in range(30)}
    vectors["i07"] = vectors["i03"] * 2  # the same direction
    found = [(r, n + 1, item, f"t{item}", 0.9 - 0.02 * n) for r in range(12) for n, item in enumerate(rng.permutation(sorted(vectors))[:3 + 2 * r].tolist())]
    got = diversity.diverse_results(
        spark.createDataFrame(found, "request_id bigint, rank int, item_id string, title string, semantic_score double"),
        spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "item_id string, embedding array<double>")).toPandas()

    def cosine(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])

    for r in range(12):
        left = {item: score for x, _, item, _, score in found if x == r}
        picked = [next(item for x, n, item, _, _ in found if x == r and n == 1)]
        while len(picked) < min(10, len(left)):
            rest = [(-round(0.7 * score - 0.3 * max(cosine(i, p) for p in picked), 9), i) for i, score in left.items() if i not in picked]
            picked.append(min(rest)[1])
        own = got[got.request_id == r].sort_values("rank")
        assert own.item_id.tolist() == picked and math.isnan(own.closest.iloc[0])
        for n in range(1, len(picked)):
            assert own.closest.iloc[n] == pytest.approx(max(cosine(picked[n], p) for p in picked[:n]))


def test_keyword_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(keywords, "CHUNK", 60)
    monkeypatch.setattr(keywords, "BLOCK", 8)
    rng = random.Random(8)
    vocabulary = ["mouse", "Maus", "größe", "usb", "c3", "red", "blue", "x", "the"]
    products = [(f"p{n:03}", None if n % 9 == 0 else f"t{n}", "the " + rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, k=rng.randrange(12))))
                for n in range(200)] + [("p900", "", ""), ("p901", "", None)]
    queries = [None, "", "!?", "unknown", "The", "usb-c3", "USB usb  c3", *(" ".join(rng.choices(vocabulary, k=3)) for _ in range(30))]
    got = keywords.keyword_search(spark.createDataFrame(list(enumerate(queries)), "request_id bigint, query string"),
                                  spark.createDataFrame(products, "item_id string, title string, product_text string")).collect()

    def split(text):
        return re.findall(r"\w+", (text or "").lower())

    bags = {item: Counter(split(text)) for item, _, text in products if text is not None}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    titles, want = {item: title or "" for item, title, _ in products}, set()
    for n, query in enumerate(queries):
        scores = Counter()
        for word in set(split(query)):
            held = [i for i, bag in bags.items() if bag[word]]
            for i in held:
                f = bags[i][word]
                scores[i] += math.log(1 + (len(products) - len(held) + 0.5) / (len(held) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * sum(bags[i].values()) / mean)
        ranked = sorted((-round(s, 9), i) for i, s in scores.items())[:10]
        want |= {(n, rank + 1, i, titles[i], round(-s, 6)) for rank, (s, i) in enumerate(ranked)}
    assert {(*tuple(r)[:4], round(r.keyword_score, 6)) for r in got} == want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_corrected_queries_equal_brute_force(spark):
    rng = random.Random(12)

    def word(n):
        return "".join(rng.choice("abcé") for _ in range(n))

    known = [word(rng.randrange(1, 13)) for _ in range(150)] + ["b" * 400, "usb3"]
    products = [" ".join(rng.choices(known, k=6)) for _ in range(120)] + [" ".join(known), None, ""]
    typed = []
    for _ in range(200):  # made-up misspellings
        w = list(rng.choice(known[:150]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(w) + 1)
            w[at:at + rng.randrange(2)] = [rng.choice("abcé")] * rng.randrange(2)
        typed.append("".join(w))
    queries = [None, "", "?!", "usb4", "B" * 401, *(rng.choice([" ", ", "]).join(rng.choices(typed, k=3)) for _ in range(150))]
    held = Counter(w for text in products if text for w in set(text.split()))
    want = {}
    for own in ((q or "").lower().replace(",", " ").replace("?!", "").split() for q in queries):
        fixed, changed = [], 0
        for w in own:
            near = [] if w in held or re.search(r"\d", w) else [
                (d, -n, k) for k, n in held.items() if abs(len(k) - len(w)) <= 2 and k != "usb3" and (d := _edits(w, k)) <= min(2, len(w) // 3)]
            fixed.append(min(near)[2] if near else w)
            changed += bool(near)
        if own:
            want[" ".join(own)] = (" ".join(fixed), changed)
    got = spelling.correct_queries(spark.createDataFrame([(q,) for q in queries], "query string"),
                                   spark.createDataFrame([(t,) for t in products], "product_text string")).collect()
    assert len(got) == len(want) and {r.query_text: (r.suggestion, r.n_changed) for r in got} == want
    assert sum(changed for _, changed in want.values()) > 50
