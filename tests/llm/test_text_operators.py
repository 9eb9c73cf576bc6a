"""Operators that judge each text by itself, against plain re-statements of what they find.

All texts are made up for these tests.
"""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexidrift.llm import decontamination, license_scan, line_quality, site_quality, toxicity

ALPHANUMERIC = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NUMBERS = " ".join(f"w{k}" for k in range(40))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts, extra="found string"):
    """Rows with an id, a text and a column whose name clashes with one that operators add."""
    rows = [(k, text, "kept as it is") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def test_every_license_rule_holds_its_keyword():
    rules = license_scan.compiled_rules()
    assert sum(map(len, rules.values())) > 200
    samples = ["licensed under the apache license version 2 0", "gnu general public license version 3", "cc by nc sa 4 0", "agplv3",
               "the mit license", "beerware license", "mpl v2 0", "european union public licence v1 2", "creative commons zero 1 0"]
    for text in map(str.encode, samples):
        for key, gated in rules.items():
            assert key in text or not any(rule.pattern.search(text) for rule in gated)


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0. MIT license; mit LICENSE", "cc-by cc BY", None, "", "!!", "summit license",
             "GNU General Public License v3 " + "long " * 30000 + "cc by"]
    got = {r["document"]["doc_id"]: r["found"] for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = ALPHANUMERIC.findall(lowered(text))
        places = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        found = got[k]
        assert found["n_words"] == len(words) and found["n_base"] == len(places)
        assert (found["first_word"], found["last_word"]) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert found["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert 0 <= found["score"] <= 1 and bool(found["labels"]) == (found["score"] > 0)
    assert got[0]["labels"] == "apache,apache-2.0,mit" and got[5]["labels"] == ""


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 200])
def test_contamination(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = [(1, NUMBERS), (2, "Short ITEM"), (10, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17"), (3, None), (4, "..."), (None, "no id here")]
    texts = [NUMBERS, "x " * 300 + "W3, " + " ".join(f"w{k}" for k in range(4, 17)), "a short item, twice: short item", None, "", "w1 w2 w3",
             " ".join(f"w{k}" for k in range(4, 18)), "say no id here", "plain " * 200 + "short item", NUMBERS + " gap " + NUMBERS]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["document"]["doc_id"]: r for r in decontamination.find_contamination(table(spark, texts), bench).collect()}
    for k, text in enumerate(texts):
        words, hit, found = ALPHANUMERIC.findall(lowered(text)), set(), set()
        for item_id, item in items:
            item = ALPHANUMERIC.findall(lowered(item))
            size = min(13, len(item))
            for a in range(len(item) - size + 1) if size else ():
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == item[a:a + size]:
                        hit |= set(range(b, b + size))
                        found |= {str(item_id)} if item_id is not None else set()
        r = got[k]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found)), k
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert r["document"]["found"] == "kept as it is"


def test_line_statistics(spark):
    texts = ["One line here.\nOne line here.\n\n \nOther #*$ line", "a b c d e f a b c d e x", "a a a a a a a", None, "", " \n\t", "é ü ß " * 12,
             "word " * 50000]
    model = line_quality.LineModel((1.0, *[0.0] * (line_quality.N_FEATURES - 1)), ((0.0, 0.0), (0.0, 0.0)))
    got = {r["document"]["doc_id"]: r["found"] for r in line_quality.judge_lines(table(spark, texts), model).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        again = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        found = got[k]
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert (found["n_symbols"], found["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert found["n_repeat_words"] == len(again)
        assert found["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and found["kept"] != found["base_failed"]


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(3)
    for _ in range(50):
        model = line_quality.LineModel(tuple(rng.normal(size=line_quality.N_FEATURES)), tuple(map(tuple, rng.normal(size=(2, 2)))))
        features = [tuple(rng.normal(size=line_quality.N_FEATURES)) for _ in range(6)]
        emit = np.array(features) @ np.array(model.weights)

        def score(labels, emit=emit, moves=model.moves):
            return sum(e for e, x in zip(emit, labels, strict=True) if x) + sum(moves[a][b] for a, b in zip(labels, labels[1:], strict=False))

        best = max(score([n >> k & 1 for k in range(6)]) for n in range(64))
        assert score(model.decode(features)) == pytest.approx(best)


def test_line_model_learns(spark):
    good = [(k, f"Line {k} tells a story.\nIt goes on in words {k}.", 1) for k in range(60)]
    bad = [(100 + k, f"buy### now*** {k}\ncheap$$$ deal%%% {k}", 0) for k in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = line_quality.fit_line_model(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    fresh = table(spark, ["A new story begins here today.\nIt has two lines of plain words.", "sale### today***\nmore$$$ stuff%%% here### for*** all$$$ of%%% you&&&"])
    shares = {r["document"]["doc_id"]: r["found"]["content_share"] for r in line_quality.judge_lines(fresh, model).collect()}
    assert shares == {0: 1.0, 1: 0.0}


def test_line_model_learns_from_the_end_of_long_texts(spark):
    story = "\n".join(f"Line {k} tells a story." for k in range(80))
    footer = "\n".join(f"buy### now*** {k}" for k in range(80))
    rows = spark.createDataFrame([(k, f"{story}\n{footer}" if k % 2 else story, 1 - k % 2) for k in range(20)], "doc_id long, text string, quality int")
    model = line_quality.fit_line_model(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    labels = [model.decode(line_quality.lines_of(text.encode())[0]) for text in (story, footer)]
    assert labels == [[1] * 80, [0] * 80]


def test_toxicity_learns_and_folds(spark):
    # "grubnik" and "zorvel..." are invented insults.
    words = "river stone cloud table light paper green walk house music".split()
    rng = np.random.default_rng(5)

    def text(*extra):
        return " ".join(rng.permutation([*rng.choice(words, 12), *extra]))

    rows = [(text("grubnik"), 1) for _ in range(60)] + [(text(f"zorvel{e}"), 1) for e in "ab cd ef gh ij".split() for _ in range(12)]
    rows += [(text(), 0) for _ in range(400)] + [(text() + " grubnik museum", 0) for _ in range(6)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert " grubnik museum " in model.exceptions and not any(f" {w} " in model.weights for w in words)
    texts = ["river grubnik stone", "river gruвnik stone", "GRUBN1K!", "a zorvelxyz walks", "river stone cloud", None, "", "the grubnik museum"]
    scores = [r["score"] for r in toxicity.score_toxicity(table(spark, texts), model).orderBy("document.doc_id").collect()]
    assert min(scores[i] for i in (0, 1, 2, 3)) > 0.7 > 0.3 > max(scores[4:])
    assert scores[5] == scores[6] == min(scores)
    assert toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int")).weights == {}


def test_held_out_ids(spark):
    held = [r[0] for r in spark.range(200).select(toxicity.is_held_out(F.col("id"))).collect()]
    assert held == [zlib.crc32(str(k).encode()) % 3 == 1 for k in range(200)]


def test_site_quality_shrinks_small_sites(spark):
    good, bad = "<p>" + "A calm story of many plain words. " * 8 + "</p>", "<nav>menu</nav><p>x### y*** z$$$</p>"
    pages = [(k, f"https://www.big.example/a/{k}", good) for k in range(40)] + [(100 + k, f"http://junk.example/b/{k}", bad) for k in range(40)]
    pages += [(200, "http://new.example/c/1", bad), (201, None, None), (202, "not an address", ""), (200, "http://new.example/c/1", bad)]
    labels = [(k, good[3:-4] + str(k), 1) for k in range(30)] + [(50 + k, f"x### y*** z$$$ {k}", 0) for k in range(30)]
    docs = spark.createDataFrame(labels, "doc_id long, text string, quality int")
    classifier = site_quality.fit_classifier(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    got = site_quality.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), classifier).collect()
    assert len(got) == len(pages)
    by_id = {r["page_id"]: r for r in got}
    assert by_id[0]["host"] == "big.example" and by_id[0]["section"] == "a" and by_id[0]["quality"] > 0.5 > by_id[100]["quality"]
    assert by_id[100]["host_quality"] < by_id[200]["host_quality"]
    assert all(0 <= r[c] <= 1 for r in got for c in ("text_quality", "host_quality", "section_quality", "quality"))
