"""Operators on texts, over small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations
from math import log10, sqrt

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from llm import bpe, language, mixing, scoring, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, target string"
ODD = [None, "", " \t\n", "a", "!!!", "One two three.", "One two three.", "word " * 30_000, "x" * 50_000, "Éa ñ 中文 😀 <|endoftext|> \x1c"]


def table(spark, texts, **columns):
    """Documents with extra columns whose names the operators use for results."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizer_library(tokenizer_file):
    rng = random.Random(3)
    parts = ["a", "b", "th", "ing", "e", "'s", "'LL", " ", "\n", "\x1c", "\x85", "é", "é", "ΟΣ", "İ", "ñ", "中", "😀", "1", "!", "<|endoftext|>", "<|", "aaaa", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(4000)]
    texts += ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 25))) for _ in range(4000)] + ODD[1:]
    library = Tokenizer.from_file(tokenizer_file)
    encoder = bpe.WordEncoder(bpe.tokenizer_definition(tokenizer_file))
    for text, ids, wanted in zip(texts, encoder.encode_batch(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, text
        assert encoder.decode(ids) == library.decode(wanted.ids, skip_special_tokens=False)


def test_tokens_of_odd_documents(spark, tokenizer_file):
    found = {r.doc_id: r for r in bpe.encode_documents(table(spark, ODD), tokenizer_file).collect()}
    assert len(found) == len(ODD) and found[0].n_tokens == 0 and found[0].ids == []
    assert found[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[5].ids == found[6].ids and len(found[7].ids) == 30_000
    assert bpe.encode_documents(table(spark, []), tokenizer_file).count() == 0


def test_each_character_takes_one_remembered_step(tokenizer_file):
    encoder = bpe.WordEncoder(bpe.tokenizer_definition(tokenizer_file))
    made = lambda: sum(ending is not None for ending in encoder.endings.values())
    word = "interestingly"
    encoder.encode_words({word})
    assert 0 < made() <= len(word)
    before = made()
    encoder.encode_words({word, word[:5], word[:8]})
    assert made() == before


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(2000)] for _ in range(25)]
    texts = list(ODD)
    for words in base:
        for _ in range(6):  # copies with up to one word changed
            copy = list(words)
            for _ in range(rng.randint(0, 1)):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    found = simhash.near_duplicates(table(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
        if all(group[group[a]] == group[a] for a in group):
            break
    assert {r.doc_id: r.component_id for r in found} == group
    assert prints[0] == prints[1] == prints[2] == 0 and len(set(group.values())) < len(texts) - 50
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_gray_index_finds_all_pairs():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 22, 3000).astype(np.uint64) * np.uint64(0x10001))
    index = simhash.GrayIndex(values)
    query, place = index.search(index.values, 3)
    wanted = sum(int((np.bitwise_count(values ^ v) <= 3).sum()) for v in values)
    assert len(query) == wanted and (np.bitwise_count(index.values[query] ^ index.values[place]) <= 3).all()


def test_large_groups_of_fingerprints_are_divided_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 3)
    rng = np.random.default_rng(2)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(300)]
    values = sorted({(0x0123456789ABCDEF ^ f) - 0 for f in flips})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    parent = np.arange(len(values))
    place = {v: i for i, v in enumerate(signed)}
    found = simhash._roots(parent, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    wanted = np.arange(len(values))
    for i, v in enumerate(values):
        near = np.array([j for j, w in enumerate(values) if (v ^ w).bit_count() <= 3])
        wanted = simhash._roots(wanted, np.full(len(near), i), near)
    assert (found == wanted).all()


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Targets by repeated sharing out of what full sources leave."""
    total, full = sum(sizes.values()), set()
    while True:
        left, open_ = total - sum(3 * sizes[s] for s in full), [s for s in sizes if s not in full]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3.0 * sizes[s] for s in full}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    names = ["a", "b", "Z", None, "é", "tiny"]
    texts, source = list(ODD), {}
    texts += ["w " * rng.randint(0, 60) for _ in range(400)]
    for i in range(len(texts)):
        source[i] = "tiny" if i in (3, 4) else rng.choice(names[:5])
    docs = table(spark, texts, source=source)
    rows = mixing.mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    in_order = sorted((s for s in sizes if s is not None)) + [None]
    wanted = reference_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(in_order)})
    for s in sizes:
        assert target[s] == pytest.approx(wanted[s]) and abs(taken[s] - target[s]) <= 1
    assert sorted(mixing.mix(docs.repartition(7)).collect()) == sorted(rows)
    mixed = mixing.mixed_documents(docs)
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.encode().split())
        assert texts[r.doc_id].startswith(r.text)
    assert words == +taken and mixed.columns == docs.columns
    assert mixing.mix(table(spark, [])).count() == 0


def test_documents_with_null_or_repeated_ids_stay(spark):
    rng = random.Random(9)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (40, 50, 60, 70, 80, 90)]
    ids = [None, None, 7, 7, 8, None]
    rows = [(i, t, None, "s", None, 0.5, "x") for i, t in zip(ids, texts)] + [(None, texts[4], None, "s", None, 0.5, "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in zip(ids, texts))
    # one source takes each of its documents once
    assert Counter(r.text for r in mixing.mixed_documents(docs).collect()) == Counter(r[1] for r in rows)


def test_shards_move_only_into_what_is_added(spark):
    docs = table(spark, ODD + ["t"] * 4000)
    rows = sharding.place_documents(docs).collect()
    count = Counter(r.shard for r in rows)
    assert set(count) == set(range(24)) and max(count.values()) < 2 * min(count.values())
    assert all(r.grown_shard in (r.shard, 24) for r in rows) and 100 < sum(r.grown_shard == 24 for r in rows) < 230
    for shard, n in count.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    heavier = [[[1, 1], [1, 3]], [[1, 1]]]
    moved = sharding.with_shard(sharding.with_shard(docs, "doc_id", [[[1, 1], [1, 1]], [[1, 1]]], "old"), "doc_id", heavier, "new").where("old <> new")
    moves = {(r.old, r.new) for r in moved.select("old", "new").distinct().collect()}
    assert {new for _, new in moves} <= {0, 1, 2, 3}  # the region that gained weight
    assert {new for old, new in moves if old < 2} <= {2, 3} and {new for old, new in moves if old in (2, 3)} <= {3}
    assert sharding.place_documents(table(spark, [])).count() == 0


def made_up_text(rng, syllables, words=60):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"en": ["the", "th", "ing", "er", "and"], "fr": ["eau", "é", "ou", "ment", "que"], "de": ["sch", "ung", "ein", "ü", "keit"]}
    lang, texts = {}, list(ODD)
    for i in range(len(ODD), 700):
        lang[i] = rng.choice(list(kinds))
        texts.append(made_up_text(rng, kinds[lang[i]]))
    found = {r.doc_id: r for r in language.identify_documents(table(spark, texts, lang=lang)).collect()}
    held = [i for i in lang if found[i].held_out]
    assert len(held) > 100 and sum(found[i].lang_pred == lang[i] for i in held) >= 0.97 * len(held)
    assert [found[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4 and len(found) == len(texts)
    assert {r.lang_pred for r in language.identify_documents(table(spark, ODD)).collect()} == {"und"}  # nothing to learn from


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["idiot", "moron", "scum", "loser"]  # made-up labelled texts need a few mild insults
    texts, labels = list(ODD), []
    for i in range(len(ODD), 900):
        words, toxic = made_up_text(rng, ["th", "an", "re", "ing", "ou", "be"]).split(), rng.random() < 0.4
        if toxic:
            words[rng.randrange(60)], words[rng.randrange(60)] = rng.choice(insults), rng.choice(insults) + "s"
        texts.append(" ".join(words))
        labels.append((i, 1, int(toxic)))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = table(spark, texts)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, marks).collect()}
    held = [(i, t) for i, _, t in labels if found[i].held_out]
    assert sum(found[i].predicted == t for i, t in held) >= 0.97 * len(held) and len(found) == len(texts)
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].predicted == 0
    model = toxicity.fit(docs, marks)
    plain = model.margin("such a xxxx")
    assert min(model.margin(t) for t in ("such an idiot", "such an id-iot", "such an i d i o t", "such an idxiot")) > plain
    assert {r.score for r in toxicity.score_documents(docs, marks.limit(0)).collect()} == {0.0}


def test_insults_are_learnt_beside_words_like_them_wrong_labels_and_rare_ones():
    rng = random.Random(12)
    plain = [made_up_text(rng, ["th", "an", "re", "ing", "ou", "be"], 1) for _ in range(2000)] + ["closer", "contrast", "crash", "those"] * 20
    rare = ["".join(rng.choice("bcdfgklmpz") + rng.choice("aeiouy") for _ in range(4)) for _ in range(60)]  # made-up insults
    def text(insult=None):
        words = [rng.choice(plain) for _ in range(40)]
        return " ".join(words + [insult] * (insult is not None))
    texts = [(text(rng.choice(["loser", "trash"])), True) for _ in range(300)] + [(text(word), True) for word in rare for _ in range(8)]
    texts += [(text(), False) for _ in range(800)] + [(text(word), False) for word in ("loser", "trash") * 3] + [(text(), True) for _ in range(8)]
    model = toxicity.train([t for t, _ in texts], [label for _, label in texts])
    flagged = lambda words: sum(model.score(text(word)) >= toxicity.THRESHOLD for word in words) / len(words)
    assert flagged(["loser", "trash"] * 20) >= 0.95 and flagged(rare) >= 0.9
    assert flagged([None] * 200) <= 0.03 and flagged(["closer", "contrast", "crash"] * 10) <= 0.05


@pytest.mark.parametrize("learnt_from", [" ", ""])
def test_insults_are_found_in_long_runs_of_letters(learnt_from):
    rng = random.Random(3)
    def text(separator, insult=None):  # made-up texts with at most one mild insult
        words = ["".join(rng.choice(["th", "an", "re", "ing", "ou", "be"]) for _ in range(rng.randint(1, 3))) for _ in range(40)]
        if insult:
            words[rng.randrange(40)] = insult
        return separator.join(words)
    insults = ["idiot", "moron", "scum", "loser"]
    texts = [(text(learnt_from, rng.choice(insults)), True) for _ in range(300)] + [(text(learnt_from), False) for _ in range(500)]
    model = toxicity.train([t for t, _ in texts], [label for _, label in texts])
    for separator in (" ", "-", "/", ""):
        assert sum(model.score(text(separator, rng.choice(insults))) >= toxicity.THRESHOLD for _ in range(100)) >= 90
        assert sum(model.score(text(separator)) >= toxicity.THRESHOLD for _ in range(100)) <= 2


def test_folded_weights_equal_the_kernel():
    def features(word):
        found = Counter()
        for places in combinations(range(len(word)), toxicity.LENGTH):
            if places[-1] - places[0] < toxicity.SPAN:
                found["".join(word[i] for i in places)] += toxicity.DECAY ** (places[-1] - places[0] + 1)
        return found
    def kernel(a, b):
        a, b = features(a), features(b)
        product = lambda x, y: sum(value * y[key] for key, value in x.items())
        return product(a, b) / sqrt(product(a, a) * product(b, b))
    landmarks, shares = ["stupidly", "world", "trash", "crashing"], np.array([1.0, -0.5, 2.0, -1.5], np.float32)
    known, basis = toxicity.landmark_features(landmarks)
    weights = np.zeros(1 << 5 * toxicity.LENGTH, np.float32)
    weights[known] = shares @ basis
    for word in ("stupid", "trash", "thrash", "worldly", "crash", "track", "sturdy"):
        assert toxicity.ToxicityModel(weights).margin(word) == pytest.approx(max(0, sum(s * kernel(word, mark) for s, mark in zip(shares, landmarks))), abs=1e-3)


def test_likelihood_equals_a_direct_count(spark):
    rng = random.Random(7)
    texts = ODD + [made_up_text(rng, ["a", "b", "c"], rng.randint(1, 30)) for _ in range(200)]
    rows = table(spark, texts).selectExpr("doc_id", "doc_id % 3 <> 0 as learn", "text")
    tokens = [(t or "").encode().lower().split() + [b" "] for t in texts]
    words, pairs, triples = Counter(), Counter(), Counter()
    for i, own in enumerate(tokens):
        if i % 3:
            words.update(own)
            pairs.update(zip([b" "] + own, own))
            triples.update(zip([b" "] + own, own, own[1:]))
    total, kinds = sum(words.values()), len(words)
    once = lambda counts: min(0.99, max(0.01, sum(n == 1 for n in counts.values()) / sum(counts.values())))
    new_pair, new_triple = once(pairs), once(triples)
    found = {r.doc_id: r for r in scoring.score_texts(rows).collect()}
    for i, own in enumerate(tokens):
        base = score = 0.0
        for older, before, word in zip([None, b" "] + own, [b" "] + own, own):
            common = (words[word] + 0.5) / (total + 0.5 * (kinds + 1))
            base += log10(common)
            share = new_pair if words[before] else 1.0
            after_word = (1 - share) * pairs[before, word] / max(words[before], 1) + share * common
            share = new_triple if older and pairs[older, before] else 1.0
            score += log10((1 - share) * triples[older, before, word] / max(pairs[older, before], 1) + share * after_word)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
    assert scoring.score_texts(rows.limit(0)).count() == 0


def test_a_block_of_texts_takes_little_memory_for_each_token():
    numbers = np.random.default_rng(1).integers(0, 20_000, 200_000)
    texts = [" ".join(map(str, part)).encode() for part in numbers.reshape(1000, 200)]
    learn, lengths = np.ones(len(texts), bool).tobytes(), np.array(list(map(len, texts)), np.int64).tobytes()
    packed = zstandard.ZstdCompressor().compress(b"".join(texts))
    tracemalloc.start()
    try:
        tokens = scoring._Tokens(learn, lengths, packed, 45)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens.counts.sum() == 201_000
    assert peak < 110 * 201_000
