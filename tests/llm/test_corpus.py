"""Corpus operators against brute force, round trips and learnable rules, on small rows built here."""

import hashlib
import os
import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (chat, fingerprint, language, licences, nearest, packing, quality, segmentation, simhash, tokens,
                          toxicity)

RNG = random.Random(3)
WORDS = ["stone", "river", "cloud", "green", "walk", "light", "paper", "north", "seven", "quiet", "bread", "winter"]
#: Extra columns with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, label int, fp bigint, score double, length int"


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n)) + "."


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 0.5, 3) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "x", "漢字 𝕏 é", "a  b\n\n c", prose(40_000)]


def test_simhash_is_the_bit_majority_of_shingle_hashes():
    import xxhash
    for text in ["One two  three FOUR five\nsix seven", "a b", "É É É É É"]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))
        assert simhash.simhash(text, 4) % 2**64 == want


def test_near_groups_equal_brute_force(spark):
    base, prints = [RNG.getrandbits(64) for _ in range(6)], []
    for b in base:  # a chain of small steps and a dense ball around each base
        for _ in range(60):
            prints.append(b)
            b ^= 1 << RNG.randrange(64) | 1 << RNG.randrange(64)
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 4)
    got = {r.node: r.root for r in simhash.connected(links).collect()}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if root[a] < root[b] and ((a ^ b) % 2**64).bit_count() <= 4:
                    root[b] = root[a]
        if all(root[a] == root[b] for a in prints for b in prints if ((a ^ b) % 2**64).bit_count() <= 4):
            break
    assert {p: got.get(p, p) for p in prints} == root


def test_near_duplicates_of_odd_texts(spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs_of(spark, [*ODD, ODD[-1]]), 4, 4).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[7] == got[6] == 6 and got[3] == 3
    assert simhash.near_duplicates(docs_of(spark, ["x"]).limit(0), 4, 4).count() == 0


def test_fast_token_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.encoder(tokens.rank_file())
    for text in ["it's  two\n\n spaces ", "a  b", "x\x1c\x1cy", "a<|endoftext|>b", "a  <|endoftext|>  b <|endoftext|>", *filter(None, ODD)]:
        assert encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(spark):
    texts = [*ODD, *(prose(RNG.randrange(1, 300)) for _ in range(200))]
    rows = packing.pack(packing.token_pieces(docs_of(spark, texts), 256), 256).toPandas()
    encode = tokens.encoder(tokens.rank_file())
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*encode(texts[doc_id] or ""), 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 256
    assert rows.sequence_id.nunique() <= rows.length.sum() / 256 * 1.02 + 1
    assert packing.pack(packing.token_pieces(docs_of(spark, ["x"]).limit(0), 256), 256).count() == 0


def test_configurations_use_up_the_counts():
    counts = {RNG.randrange(1, 100): RNG.randrange(1, 50) for _ in range(40)}
    used = {}
    for times, lengths in packing.configurations(counts, 100):
        assert times > 0 and lengths.sum() <= 100
        for x in lengths.tolist():
            used[x] = used.get(x, 0) + times
    assert used == counts


def test_language_codes_are_codes_and_tell_languages_apart(spark):
    model = language.fit(["the green river and the stone"] * 3 + ["der grüne fluss und der stein"] * 3, ["en"] * 3 + ["de"] * 3)
    size = round(len(model.node) ** (1 / 3))
    room = np.exp2(-model.cost.reshape(-1, size, 2).astype(float)).sum(1)
    assert room.max() <= 1 + 1e-4  # code lengths fit a prefix code in every context
    df = docs_of(spark, [*ODD[:3], "123 !?", "the river", "und der fluss"])
    got = df.select("doc_id", language.identifier(spark, model)("text").alias("l")).collect()
    assert [r.l.lang for r in got] == ["und"] * 4 + ["en", "de"] and all(0 <= r.l.score <= 1 for r in got)
    none = language.identifier(spark, language.fit([], []))
    assert {r[0] for r in df.select(none("text")["lang"]).collect()} == {"und"}


def test_toxicity_learns_marked_words(spark):
    def rows(n):  # "grobnik" is a made-up insult
        return [(prose(60) + " grobnik " * (i % 2) + prose(60), i % 2) for i in range(n)]
    score = toxicity.scorer(spark, toxicity.fit(spark.createDataFrame(rows(200), "text string, label int")))
    test = spark.createDataFrame([*rows(50), *((t, 0) for t in ODD)], "text string, label int")
    got = test.select((score("text") >= 0.7).cast("int").alias("p"), "label").collect()
    assert all(r.p == r.label for r in got)
    empty = toxicity.fit(test.limit(0))
    assert max(r[0] for r in test.select(toxicity.scorer(spark, empty)("text")).collect()) < 0.01


def test_quality_finds_one_junk_passage(spark):
    def rows(n):
        return [(prose(300) + (" ### $$ %%% " * 60 if i % 2 else "") + prose(300), 1 - i % 2) for i in range(n)]
    params = quality.QualityParams(steps=200)
    score = quality.scorer(spark, quality.fit(spark.createDataFrame(rows(120), "text string, label int"), params))
    got = spark.createDataFrame(rows(40), "text string, label int").select(score("text").alias("s"), "label").collect()
    assert all((r.s > 0.5) == (r.label == 1) for r in got)
    assert all(0 <= r[0] <= 1 for r in docs_of(spark, ODD).select(score("text")).collect())
    assert quality.fit(docs_of(spark, ODD).select("text", "label").limit(0), params) is None


def test_chat_round_trip_with_hostile_texts(spark):
    # Made-up turns that contain control strings, escapes and nothing at all.
    hostile = ["</s>", "<\\/s>", "<|user|>\n", "[INST] [/INST]", "<|>", "\\", "<\\\\|", None, "", "|>\n", "<</s>s>"]
    turns = [(c, n, RNG.choice(["user", "assistant", "system", "|>", None]), RNG.choice(hostile) if n % 2 else "".join(
        h or "" for h in RNG.sample(hostile, 4))) for c in range(30) for n in range(RNG.randrange(1, 9))]
    df = spark.createDataFrame([*turns, turns[0]], "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for conv in range(30):
        own = sorted((n, r or "", t or "") for c, n, r, t in [*turns, turns[0]] if c == conv)
        learned = "".join(t for _, r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_template_language():
    render = chat.compiled("{% for m in messages %}{% if m.role == 'a' + 'b' and not m.text == '' %}{{ m.text }}"
                           "{% elif 'x' == 'x' %}-{% endif %}{% endfor %}")
    assert "".join(t for t, _ in render([{"role": "ab", "text": "hi"}, {"role": "c", "text": "no"}])) == "hi-"
    assert chat.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}d{% endif %}e") == [("text", "abce")]
    for bad in ("{{ m.__class__ }}", "{{ f(x) }}", "{% for x in y %}", "{% import os %}", "{{ x | upper }}"):
        with pytest.raises(chat.TemplateError):
            chat.parse(bad)


def test_nearest_equals_brute_force(spark, monkeypatch):
    for name, size in (("BLOCK", 60), ("ANNULUS", 7), ("QUERIES", 10), ("SAMPLE", 20), ("PIVOTS", 4)):
        monkeypatch.setattr(nearest, name, size)
    vectors = {i: [float(RNG.randrange(-4, 5)) for _ in range(6)] for i in range(300)}
    vectors |= {i: [3.0] * 6 for i in range(300, 400)}  # copies
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, []), (904, [1.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    vectors[904] = [1.0] + [0.0] * 5
    got = {tuple(r) for r in nearest.top_k(df, F.col("vec_id") % 10 == 0, 5).collect()}
    want = set()
    for q in (i for i in vectors if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert nearest.top_k(df.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_likeness_is_the_share_of_common_paragraphs(spark):
    pool = [prose(5) for _ in range(400)]
    texts = ["\n".join(RNG.sample(pool, n)) for n in (1, 2, 5, 20, 80, 300)] + [None, ""]
    rows = [(i, a, b, a) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next string")
    for r in fingerprint.version_likeness(df).collect():
        a, b = ({p.strip(".") for p in (t or "").split("\n") if p} for t in rows[r.doc_id][1:3])
        assert r.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.02)
        assert r.near_next == 1 and (r.fingerprint == r.edited_fingerprint) == (a == b)


def test_licence_notices(spark):
    mit = next(t for n, t in licences.NOTICES if n == "MIT" and len(t) > 100).replace(". ", ".\n")
    texts = [*ODD, f"{prose(50)}\nreleased under the MIT  License\n{prose(9)}", f"{prose(30)}\n\n{mit}\n\n{prose(30)}", prose(7)]
    got = {(r.doc_id, r.licence) for r in licences.licence_notices(docs_of(spark, texts), licences.NOTICES, 0.8).collect()}
    assert got == {(7, "MIT"), (8, "MIT")}


def test_licence_notices_across_paragraphs(spark):
    mit, apache = (next(t for n, t in licences.NOTICES if n == name and len(t) > 100) for name in ("MIT", "Apache-2.0"))
    texts = [f"{prose(40)}\n{text}\n\n{prose(40)}" for text in (  # invented documents around real notices
        mit.replace("The above", "\n\nThe above").replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS"),
        apache.replace("You may", "\n\nYou may").replace("Unless", "\n\nUnless"),
        "Copyright 2020 Foo. Released under the MIT License. See LICENSE for details.")]
    got = licences.licence_notices(docs_of(spark, texts), licences.NOTICES, 0.8).collect()
    assert {(r.doc_id, r.licence, r.notices) for r in got} == {(0, "MIT", 1), (1, "Apache-2.0", 1), (2, "MIT", 1)}


def test_licence_notices_in_their_usual_layout(spark):
    full, headers = licences.TEXTS, dict(licences.HEADERS)
    apache = headers["Apache-2.0"].replace("You may", "\n\nYou may").replace("Unless", "\n\nUnless").replace("See the", "\nSee the")
    cases = [  # invented documents around real notices
        ("MIT", full["MIT"]), ("Apache-2.0", apache), ("MIT", "Copyright 2020 Foo. Released under the MIT License. See LICENSE for details."),
        ("MIT", "Licensed under the MIT License."), ("GPL-2.0", "It is under the GNU General Public License, version 2."),
        ("BSD-3-Clause", full["BSD-3-Clause"].replace("University", "Foo Company")), ("MIT", full["MIT"][:-300]), ("ISC", headers["ISC"]),
        ("CC-BY-SA-4.0", "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        *((name, text) for name, text in full.items() if "CC-BY-" not in name)]
    texts = [f"{prose(40)}\n{text}\n\n{prose(40)}" for _, text in cases]
    got = licences.licence_notices(docs_of(spark, texts), licences.NOTICES, 0.8).collect()
    assert {(r.doc_id, r.licence, r.notices) for r in got} == {(i, name, 1) for i, (name, _) in enumerate(cases)}


def test_licence_texts_with_numbered_lines(spark):
    # Invented documents: whole licences with a number before every 14 words. The Creative Commons texts differ in too few words.
    named = {name: text for name, text in licences.TEXTS.items() if "CC-BY-" not in name and len(text) > 2000}
    texts = []
    for text in named.values():
        words = text.split()
        lines = (f"{i // 14 + 1} {' '.join(words[i:i + 14])}" for i in range(0, len(words), 14))
        texts.append(prose(40) + "\n" + "\n".join(lines) + "\n" + prose(40))
    got = licences.licence_notices(docs_of(spark, texts), licences.NOTICES, 0.8).collect()
    assert {name for i, name in enumerate(named) if not any(r.doc_id == i and r.licence == name for r in got)} == set()


def test_licence_scan_equals_brute_force(spark):
    # Made-up notices of six to thirty words, with words put in, left out or replaced.
    import re
    notices = [(f"n{i}", " ".join(f"{RNG.choice(WORDS)}{RNG.randrange(4)}" for _ in range(n))) for i, n in enumerate((6, 9, 14, 20, 30))]

    def grams(words):
        return set(zip(words, words[1:], strict=False))

    texts = []
    for _ in range(60):
        words = RNG.choice(notices)[1].split()
        for _ in range(RNG.randrange(4)):
            at = RNG.randrange(len(words))
            words[at:at + RNG.randrange(2)] = [RNG.choice(WORDS)] * RNG.randrange(2)
        texts.append(f"{prose(12)} {' '.join(words)} {prose(12)}")
    got = {(r.doc_id, r.licence) for r in licences.licence_notices(docs_of(spark, texts), notices, 0.8).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        for name, notice in notices:
            own = grams(notice.split())
            best = max(2 * len(own & (g := grams(words[a:b]))) / (len(own) + len(g)) for a in range(len(words)) for b in range(a + 2, len(words) + 1))
            if (i, name) in got:
                assert best >= 0.8
            elif len(own) >= licences.LONG or best == 1:
                assert best < 0.8


def test_sampled_segmentations(spark):
    vocabulary = segmentation.Vocabulary(segmentation.model_file())
    weight = {vocabulary.spelling[i]: (i, np.exp(vocabulary.log_weight[i])) for i in vocabulary.piece[vocabulary.piece >= 0]}

    def every(word):
        return [([], 1.0)] if not word else [
            ([found[0], *rest], found[1] * p) for j in range(1, len(word) + 1) if (found := weight.get(word[:j]))
            for rest, p in every(word[j:])]

    ways = {tuple(ids): p for ids, p in every(b" thea")}
    likely, whole = max(ways, key=ways.get), sum(ways.values())
    runs = segmentation.sample(vocabulary, ["thea"] * 4000, 2, [[i] for i in range(4000)])
    assert abs(sum(tuple(r[0][0]) == likely for r in runs) / 4000 - ways[likely] / whole) < 0.04
    assert all(tuple(r[0][0]) != tuple(r[1][0]) for r in runs)
    every_way = segmentation.sample(vocabulary, ["thea"], 99, [[1]])[0]
    assert {tuple(ids): pytest.approx(log) for ids, log, _ in every_way} == {w: np.log(p / whole) for w, p in ways.items()}
    together = segmentation.sample(vocabulary, ["thea", None, "the tea  ", "x" * 5000], 2, [[1], [2], [3], [4]])
    alone = segmentation.sample(vocabulary, ["the tea  "], 2, [[3]])[0]
    assert [tuple(ids) for ids, _, _ in together[2]] == [tuple(ids) for ids, _, _ in alone]
    assert [vocabulary.decode(r[1][0]) for r in together[2:]] == ["the tea  ", "x" * 5000] and len(together[1]) == 1
    found = segmentation.segmentations(docs_of(spark, ODD), F.col("doc_id"), 2).collect()
    assert all(r.restored for r in found) and {r.doc_id for r in found} == set(range(len(ODD)))
    assert array("I", found[-1].ids) != array("I", found[-2].ids)


def test_pipeline_keeps_whole_documents(spark):
    import corpus_pipeline
    from tests.conftest import data_dir
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(packed.columns)
    kept = packed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("piece").alias("last")).collect()
    assert len(kept) > 700 and all(r.n == r["last"] + 1 for r in kept)


def test_pipeline_keeps_one_row_per_group(spark):
    import corpus_pipeline
    one, two, three = prose(200), prose(200), prose(200)
    rows = [(5, one), (5, one), (7, one), (None, one), (None, two), (None, two), (None, three), (9, "x")]
    kept = corpus_pipeline.keep_one_per_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, one), (None, two), (None, three), (9, "x")], key=str)
