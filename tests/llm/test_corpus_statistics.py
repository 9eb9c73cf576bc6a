"""Operators whose answer for one text depends on all others, against brute force.

All texts are made up for these tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lexidrift.llm import collocations, language_id, token_alignment
from lexidrift.llm.storage import RunFolder

ODD_TEXTS = [None, "", " ", "\n", "a  b ", "  lead", "x\n\ny . z", "don't.'s it'll,", "<|endoftext|> <s> a", "a▁b", "日本語、テスト。 ok", "\x1c, x\x1c ,",
             "é́,x", "½, a", "tab\t x", "end ", "a;\r\n b);\r", "😀😀 ,", "ǅ, xx", "Nul\x00,", "　x, y", "aaaa" * 500, "x².,y", "the end, the end", "the end, the end"]


def collocation_rows(texts, least, longest, best):
    """The definition, word by word."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {(q[i:i + n], b) for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)}
        scored = []
        for p, a in frequent.items():
            if (p, a) in inside:
                continue
            score, _, left, right = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def phrase_texts():
    rng = random.Random(5)
    words = ["the", "The", "cat", "sat", "on", "mat", "a,", "b.", "new\nyork", "new york", "für", "x\ty", "a a a a", "!", "中文"]
    texts = [(lang, rng.choice([" ", "  "]).join(rng.choices(words, k=rng.choice([1, 5, 60])))) for lang in ("en", "de", None) for _ in range(60)]
    return [*texts, ("en", None), ("en", ""), (None, "..."), ("fr", "only once"), ("en", "long tail " * 3000), ("en", texts[0][1]), ("en", texts[0][1])]


@pytest.mark.parametrize(("longest", "best", "block"), [(5, 2000, 8 << 20), (5, 2000, 500), (2, 7, 2000)])
def test_collocations(spark, monkeypatch, longest, best, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in phrase_texts()], "lang string, text string, n long").repartition(3)
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, 4, longest, best).collect())
    assert len(got) > 15 and got == collocation_rows(phrase_texts(), 4, longest, best)


def test_equal_fingerprints_of_different_phrases_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(collocations.xxhash, "xxh3_64_intdigest", lambda word: len(word))
    words = ["alpha", "gamma", "delta", "omega"]
    row = {"langs": ["", *["en"] * 4], "words": [b".", *map(str.encode, words)], "known": None,
           "places": b"".join(k.to_bytes(4, "little") for k in (1, 2, 1, 2, 3, 4, 0))}
    row["known"] = collocations.Runs({**row, "known": []}).fingerprints(2)[1].tolist()
    assert sorted(collocations.Runs(row).phrases(2)) == [("en", b"alpha gamma", 2), ("en", b"delta omega", 1), ("en", b"gamma alpha", 1), ("en", b"gamma delta", 1)]


def test_collocations_hold_few_blocks_at_once(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ROWS_AT_ONCE", 50)
    folder = RunFolder(spark, "few-blocks")
    docs = spark.range(4).coalesce(1).selectExpr("'en' as lang", "concat_ws(' ', transform(sequence(1, 500000), k -> hash(k, id))) as text")
    collocations.frequent_phrases(docs, folder, 4, 3).collect()
    files = [pq.ParquetFile(file) for file in Path(f"{folder.path}/blocks".removeprefix("file:")).glob("*.parquet")]
    # A reader takes a row group at a time, and a row is a whole block.
    assert sum(file.metadata.num_rows for file in files) == 4
    assert all(file.metadata.row_group(k).num_rows == 1 for file in files for k in range(file.num_row_groups))
    block = pa.RecordBatch.from_pylist([{"block": 0, "langs": ["", *["en"] * 400], "words": [b".", *(b"w%d" % k for k in range(400))],
                                         "places": b"".join(k.to_bytes(4, "little") for k in range(1, 401))}])
    assert max(batch.num_rows for batch in collocations._count([1, 2])(iter([block]))) <= 50


def test_collocations_without_rows(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


def brute_groups(tokenizers, text):
    """Groups of a whole text, cut at every offset where a token of each side ends."""
    first, second = Tokenizer.from_str(tokenizers[0]), sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    first.encode_special_tokens = True
    # Byte-level entries: visible Latin-1 characters stand for themselves, the other bytes for U+0100 and up.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    if not text:
        return []
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [bytes(value[c] for c in token) for token in encoded.tokens]
    b_ids = second.encode(text)
    pieces = [second.id_to_piece(k) for k in b_ids]
    b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not b"".join(a) == b"".join(b) == (" " + text).encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a))), list(accumulate(map(len, b)))
    groups, start = [], 0
    for end in [e for e in a_ends if e in set(b_ends)]:
        groups.append(([t for t, e in zip(encoded.ids, a_ends, strict=True) if start < e <= end], [t for t, e in zip(b_ids, b_ends, strict=True) if start < e <= end]))
        start = end
    return groups


@pytest.mark.parametrize("remembered", [token_alignment.REMEMBERED, 3])
def test_alignment_of_one_text(tokenizers, remembered):
    aligner = token_alignment.Aligner(*tokenizers, remembered=remembered)
    for text in ODD_TEXTS:
        groups = brute_groups(tokenizers, text)
        n_a, n_b, n_groups, n_links, shown, pairs, times = aligner.align(None if text is None else text.encode())
        assert (n_a, n_b, n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups)), repr(text)
        assert shown == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        links = Counter(x << 32 | y for a, b in groups for x in a for y in b)
        assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == links and n_links == links.total()


@pytest.mark.parametrize("block", [token_alignment.BLOCK_ROWS, 2])
def test_link_counts(spark, tokenizers, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_ROWS", block)
    docs = spark.createDataFrame([(k, text, "kept") for k, text in enumerate(ODD_TEXTS)], "doc_id long, text string, pairs string")
    found = token_alignment.align_texts(docs, *tokenizers).select("document.doc_id", "found.pairs", "found.times")
    got = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in token_alignment.rate_links(found, RunFolder(spark, "test-links")).collect()}
    links = [Counter((x, y) for a, b in brute_groups(tokenizers, text) for x in a for y in b) for text in ODD_TEXTS]
    held = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    assert got == {k: (sum(n for p, n in own.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in own.items())) for k, own in enumerate(links)}


LANGUAGES = {"en": "the house and of with there this from have water", "de": "das haus und der mit nicht auch wasser über straße",
             "ru": "дом и вода это есть когда где они был время", "el": "το σπίτι και νερό είναι όταν που αυτό ήταν χρόνος"}


def sentences(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(LANGUAGES[lang].split(), k=20)) for _ in range(n)]


def test_languages(spark):
    known = [(k, text, lang) for lang in LANGUAGES for k, text in enumerate(sentences(lang, 12, lang))] + [(0, None, "en"), (1, "no language", None)]
    model = language_id.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert model.languages == sorted(LANGUAGES)
    fresh = [(lang, text) for lang in LANGUAGES for text in sentences(lang, 5, lang + "fresh")]
    mixed = sentences("en", 1, 1)[0] + ". " + sentences("de", 1, 2)[0] + " " + sentences("de", 1, 3)[0] + " " + sentences("ru", 1, 4)[0]
    cases = [*fresh, ("und", None), ("und", ""), ("und", "12 345 !?"), ("und", "“”"), ("de", mixed), ("en", "the " * 50000)]
    docs = spark.createDataFrame([(k, text, "xx") for k, (_, text) in enumerate(cases)], "doc_id long, text string, lang_pred string")
    got = {r["document"]["doc_id"]: r["found"] for r in language_id.label_languages(docs, model).collect()}
    assert [got[k]["lang_pred"] for k in range(len(cases))] == [lang for lang, _ in cases]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    spans = [(s["lang"], s["first_word"], s["n_words"]) for s in got[len(cases) - 2]["spans"]]
    assert [lang for lang, _, _ in spans] == ["en", "de", "ru"] and sum(n for _, _, n in spans) == 80
    assert all(abs(start - right) <= 2 for (_, start, _), right in zip(spans, (0, 20, 60), strict=True))
    # No known language uses this script, so any answer is a guess, but it is one of the languages.
    assert model.judge("שלום עולם".encode())[0] in LANGUAGES


def test_labels_match_the_best_of_all_paths():
    import itertools

    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(60):
        scores, penalty = rng.normal(0, 2, (6, 3)), float(rng.choice([0.5, 2, 6]))
        value = {p: sum(scores[k, x] for k, x in enumerate(p)) - penalty * sum(x != y for x, y in itertools.pairwise(p)) for p in itertools.product(range(3), repeat=6)}
        assert value[tuple(language_id.label_words(scores, penalty).tolist())] == pytest.approx(max(value.values()))


def test_without_known_languages(spark):
    model = language_id.fit_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert model.judge(b"some words") == ("und", 0.0, [])
