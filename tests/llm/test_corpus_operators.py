"""Operators that work across documents, against brute force.  All texts are made up for these tests."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lexidrift.llm import jaccard_join, lm_scoring, sharding, source_mixing, token_codes
from lexidrift.llm.components import connected_components
from lexidrift.llm.jobs import tokenizer_file
from lexidrift.llm.storage import RunFolder


def varied_texts(seed, groups, copies, words):
    """Groups of texts that differ in a few words each."""
    rng = np.random.default_rng(seed)
    texts = []
    for g in range(groups):
        base = [f"g{g}x{k}" for k in rng.integers(0, 500, words)]
        for _ in range(copies):
            text = list(base)
            for place in rng.integers(0, words, rng.integers(0, 1 + words // 20)):
                text[place] = f"new{rng.integers(0, 50)}"
            texts.append(" ".join(text))
    return texts


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 180)] + [(200, 201), (201, 200), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), RunFolder(spark, "test"), "graph")
    want = {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 180)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in got.collect()} == want


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_join(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "TILE_NODES", 8)
    monkeypatch.setattr(jaccard_join, "TILE_BITMAPS", 16)
    texts = varied_texts(1, 3, 40, 120) + varied_texts(2, 20, 3, 15) + ["a b", "A  b", "a", "", None, " ", "a b c", "x " * 20000]
    # Texts of their own around one passage that all of them quote.
    passage = " ".join(f"p{k}" for k in range(100))
    texts += [f"{passage} " + " ".join(f"own{g}y{k}" for k in range(12 + g)) for g in range(30)]
    rows = [(k * 3, t, 1) for k, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], 1)]
    got = jaccard_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string, component_id int"), size, percent).collect()
    assert len(got) == len(rows)
    sets = {}
    for k, t, _ in rows[:-1]:
        words = (t or "").lower().split()
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        (k, len(s), find(k)) for k, s in sets.items()}


def test_a_short_text_does_not_tie_long_ones_together():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64)) for n in (3, *[900] * 20, *[1000] * 20)]
    sets.append(sets[5][:-10])
    for side in (None, np.array([*[0] * 41, 1])):
        i, j = jaccard_join.possible_pairs(np.array([len(s) for s in sets]), [jaccard_join.bitmap(s) for s in sets], 90, side)
        assert {frozenset(pair) for pair in zip(i.tolist(), j.tolist(), strict=True)} == {frozenset((5, 41))}


def test_jaccard_join_of_nothing(spark):
    assert jaccard_join.jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cross_entropy(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(list("abcdefgh"), 30)) for _ in range(30)] + ["", None, "unseen words only"]
    rows = [(k, t, k % 3 == 0) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in lm_scoring.score_cross_entropy(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).collect()}
    known = {w for w, n in Counter(w for _, t, mine in rows if mine for w in set((t or "").split())).items() if n > 1}

    def bigrams(text):
        words = ["<>", *[w if w in known else "?" for w in (text or "").split()], "<>"]
        return list(zip(words, words[1:], strict=False))

    def loss(k, group):
        others = [b for j, t, _ in group if j != k for b in bigrams(t)]
        pairs, first, second = Counter(others), Counter(a for a, _ in others), Counter(b for _, b in others)
        width, weight = len(known) + 2, lm_scoring.SMOOTHING
        own = bigrams(texts[k])
        return -sum(math.log((pairs[a, b] + weight * (second[b] + 1) / (len(others) + width)) / (first[a] + weight)) for a, b in own) / len(own)

    for k in range(len(texts)):
        target, background = loss(k, [r for r in rows if r[2]]), loss(k, rows)
        assert got[k]["n_tokens"] == len(bigrams(texts[k]))
        assert got[k]["target_loss"] == pytest.approx(target) and got[k]["score"] == pytest.approx(target - background)


def test_cross_entropy_counts_every_bigram(spark):
    # Each pair of words stands in one text, so no bigram is more frequent than another.
    names = [f"w{k}" for k in range(1450)]
    texts = [" ".join(f"{a} {b}" for b in names[k + 1:]) for k, a in enumerate(names)] + ["w0 w1 w0 w2"]
    rows = [(k, t, True) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in lm_scoring.score_cross_entropy(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).collect()}
    pairs, first, second, weight = Counter(), Counter(), Counter(), lm_scoring.SMOOTHING
    for text in texts[:-1]:
        words = ["<>", *text.split(), "<>"]
        pairs.update(zip(words, words[1:], strict=False))
        first.update(words[:-1])
        second.update(words[1:])
    own = ["<>", *texts[-1].split(), "<>"]
    want = -sum(math.log((pairs[a, b] + weight * (second[b] + 1) / (second.total() + len(names) + 2)) / (first[a] + weight))
                for a, b in zip(own, own[1:], strict=False)) / 5
    assert len(pairs) > 2_000_000 and got[len(names)]["target_loss"] == pytest.approx(want)


def test_cross_entropy_knows_every_word_of_two_target_documents(spark):
    names = [f"v{k}" for k in range(9000)]
    rows = [(k, " ".join(names[k % 100::100]), True) for k in range(200)]
    got = lm_scoring.score_cross_entropy(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).collect()
    # Without the text itself each of its words and bigrams is left once, and 199 texts start and end.
    weight, others, width = lm_scoring.SMOOTHING, 199 * 91, len(names) + 2
    inner = (1 + weight * 2 / (others + width)) / (1 + weight)
    start, end = (1 + weight * 2 / (others + width)) / (199 + weight), (1 + weight * 200 / (others + width)) / (1 + weight)
    want = -(89 * math.log(inner) + math.log(start) + math.log(end)) / 91
    assert len(got) == 200 and all(r["target_loss"] == pytest.approx(want) for r in got)


def test_mixing_reaches_targets(spark):
    words = {"x": "xa xb xc xd", "y": "ya yb yc yd", "z": "za zb zc zd"}
    rng = np.random.default_rng(6)
    rows = [(k, " ".join(rng.choice(words[d].split(), 30)), d) for k, d in enumerate("x" * 60 + "y" * 30 + "z" * 10)]
    rows += [(500, None, "x"), (501, "", None), (502, "xa ya " * 10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"x": 900.0, "y": 900.0, "z": 900.0}
    mixed = source_mixing.mix_sources(docs, docs, targets).collect()
    assert len(mixed) == len(rows) and all(r["rate"] >= 0 for r in mixed)
    assert sum(r["domain"] == rows[r["doc_id"]][2] for r in mixed if r["doc_id"] < 100) == 100
    for domain, target in targets.items():
        assert sum(r["rate"] * r["n_tokens"] * r["posterior"][domain] for r in mixed) == pytest.approx(target, rel=1e-3)
    rates = spark.createDataFrame([(0, 2.0), (1, 0.0), (2, 1.0)], "doc_id long, rate double")
    used = Counter(r["doc_id"] for r in source_mixing.apply_rates(docs.filter("doc_id < 4"), rates).collect())
    assert used == {0: 2, 2: 1, 3: 1}


def test_mixing_without_labels_keeps_every_document_once(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "a")], "doc_id long, text string")
    mixed = source_mixing.mix_sources(docs, spark.createDataFrame([("words", None)], "text string, domain string"))
    assert sorted(tuple(r) for r in mixed.collect()) == [(1, 3, None, {}, 1.0), (2, 0, None, {}, 1.0), (3, 1, None, {}, 1.0)]
    assert source_mixing.apply_rates(docs, mixed).count() == 3


def test_mixing_of_many_domains(spark):
    rows = [(k, f"only{k} " * 30, f"domain{k}") for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = source_mixing.mix_sources(docs, docs).collect()
    assert {r["doc_id"]: r["domain"] for r in mixed} == {k: domain for k, _, domain in rows}
    assert all(r["rate"] == pytest.approx(1, abs=0.02) for r in mixed)


def test_mixing_rates_are_the_best_within_their_bound(spark):
    rng = np.random.default_rng(12)
    posterior = rng.dirichlet([0.3, 0.3, 0.3], 80)
    tokens = rng.integers(0, 50, 80)
    have = tokens @ posterior
    table = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, posterior)], "n_tokens long, posterior array<double>")
    for lowest, wanted in ((1.0, have * [1, 1.5, 4]), (0.0, have * [0.01, 1, 1])):
        rate = source_mixing.fit_rates(table, ("a", "b", "c"), dict(zip("abc", wanted)), lowest)
        got = np.array([r[0] for r in table.select(rate).collect()])
        assert got.min() >= lowest
        # No document's rate can move, within its bound, so that the weighted distance shrinks.
        weights = np.linalg.inv((posterior * tokens[:, None]).T @ posterior)
        gradient = posterior @ weights @ ((tokens * got) @ posterior - wanted) + source_mixing.CLOSENESS * (got - 1)
        assert gradient.min() > -1e-5 and np.abs(gradient[got > lowest + 1e-9]).max() < 1e-5


def test_shards(spark):
    rng = np.random.default_rng(7)
    texts = ["copy of one text" * 3] * 150 + ["é" * int(n) for n in rng.integers(1, 400, 300)] + [None, None, "", "long " * 500]
    got = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).collect()
    sizes, slots, homes = Counter(), {}, {}
    for r in got:
        text = texts[r["document"]["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 8
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values()) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert sharding.schedule({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_token_codes_round_trip():
    rng = np.random.default_rng(8)
    for high in (1, 255, 256, 70000, 2 ** 31):
        ids = rng.integers(0, high, 3000).astype(np.uint32)
        file = token_codes.TokenFile(token_codes.pack(np.array([7, 9]), np.array([1000, 2000]), ids))
        assert np.array_equal(file.all_ids(), ids) and [file[k] for k in range(0, 3000, 7)] == ids[::7].tolist()
    assert len(token_codes.TokenFile(token_codes.pack(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint32)))) == 0


def test_token_files(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_codes, "FILE_IDS", 50)
    texts = ["It's a  test", "a\n b", " lead", "trail ", "", None, "x\n\n  y z", "12 don't,stop <|endoftext|> é ß 日本", "tab\tx y", "word " * 3000]
    docs = spark.createDataFrame([(k * 2, t) for k, t in enumerate(texts)][::-1], "doc_id long, text string")
    manifest = token_codes.write_token_files(docs, tokenizer_file(), RunFolder(spark, "test"))
    got = {r["doc_id"]: r for r in token_codes.read_token_index(manifest).collect()}
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[2 * k]["start"], got[2 * k]["n_tokens"], got[2 * k]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_near_duplicates_leave_one_row_of_each_group(spark):
    a, b = (" ".join(f"{name}{k}" for k in range(40)) for name in "ab")
    rows = [(2, a), (2, a), (5, b), (5, a), (7, a), (8, None), (8, None), (None, a)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(2, a), (5, b), (8, None), (8, None), (None, a)])


def test_pipeline(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = corpus_pipeline.run(spark, data_dir)
    kept = {r["doc_id"] for r in encoded.collect()}
    assert 0.7 * documents.count() < len(kept) <= documents.count()
    docs = documents.limit(20)
    assert all(stage(spark, docs, data_dir).columns == documents.columns for _, stage in corpus_pipeline.STAGES[:-1])
