"""Corpus preparation against brute-force versions, on small rows that include odd ones.

The texts are made up for these tests, and so are the credentials in them.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freshet.llm import decontamination, language, packing, quality, repeats, rules, secrets, similar, storage, token_files, urls
from freshet.llm.components import components
from freshet.llm.tokens import vocabulary
from freshet.llm.wavelet import WaveletMatrix

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeioutrsnl", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = text(40), text(3000)
    near = long.split()
    near[100:110] = text(10).split()
    texts = [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [None, "", " \n\t ", "a", "x y z", "a\x0b b\x0cc", "Ünï cödé 日本語 " * 9, "same line\n" * 30, "A" * 5000]
    texts += [f"{text(30)}\n{passage} {text(25)}" for _ in range(5)] + [long, " ".join(near), long.upper(), long + "\n", passage]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    out = [(i * 7 % 101, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "no", i) for i, t in enumerate(texts)]
    return [*out, out[3], out[70]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_a_scan_in_order(docs, rows, none):
    seen, expected = set(), Counter()
    for i, text in sorted({(r[0], r[1]) for r in rows}, key=lambda x: x[0]):
        found = SPACED.findall(text or "")
        gone = set()
        for k in range(len(found) - 19):
            key = tuple(found[k : k + 20])
            if key in seen:
                gone.update(range(k, k + 20))
            seen.add(key)
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        expected[i, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()] = sum(r[:2] == (i, text) for r in rows)
    assert Counter(tuple(r)[:4] for r in repeats.without_repeats(docs).collect()) == expected
    assert repeats.without_repeats(none).count() == 0


def test_repeats_are_found_when_texts_are_grouped_anew(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    apart = spark.range(1, 3, 1, 2).select(F.col("id").alias("doc_id"), F.lit(passage).alias("text"), F.col("id").alias("text_key"))
    shared = repeats.shared_minimisers(apart.coalesce(1), 20, 6)
    found = repeats.repeated_runs(repeats.super_kmers(apart, shared, 20, 6), 20).collect()
    assert {r["doc_id"] for r in found} == {2} and sum(r["n_windows"] for r in found) == 21


def test_surroundings_of_a_common_line_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_WINDOWS", 200, raising=False)
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**9)}"
    line = " ".join(word() for _ in range(19))
    texts = [" ".join([*(word() for _ in range(15)), line, *(word() for _ in range(15))]) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:100]])), "doc_id long, text string").repartition(4)
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    sent = repeats.super_kmers(keyed, repeats.shared_minimisers(keyed, 20, 6), 20, 6)
    assert sent.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 200
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(docs).collect()}
    assert removed == {i: 49 * (i >= 1000) for i in range(1100)}


def test_groups_equal_all_pairs(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        found = SPACED.findall(lower(text))
        sets[i] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similarity_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = similar.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in sets if group[i] == i)
    assert similar.similarity_groups(none).count() == 0


def test_pipeline_drops_copies_with_two_words_changed(spark):
    # 86 of 106 runs of five words are shared (81%), and 89 of 105 runs of four (84.8%).
    text = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(text)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(21)} | {(30, 30), (31, 30)}


def test_all_trusted_documents_count(spark):
    docs = spark.range(20_500).selectExpr("id as doc_id", "'good' as text")
    assert rules.trusted_documents(docs, docs.selectExpr("doc_id", "1 as quality")).count() == 20_500


def test_contamination_equals_a_search(spark, docs, rows, none):
    passage = made_up_texts()[-1]
    items = spark.createDataFrame([(1, passage[:150].upper()), (10, "x, y"), (2, None), (3, "!"), (4, "not there at all")], "item_id long, text string")
    windows = {}
    for i, text in items.collect():
        found = WORD.findall(lower(text))
        n = min(10, len(found))
        for k in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[k : k + n]), set()).add(i)
    expected = Counter()
    for i, text, *_ in rows:
        found, hit, ids = WORD.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        expected[i, len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(), bool(hit)] += 1
    assert Counter(tuple(r) for r in decontamination.contamination(docs, items).drop("text_key").collect()) == expected
    assert decontamination.uncontaminated(docs, items).count() == sum(n for x, n in expected.items() if not x[-1])
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.uncontaminated(docs, items.limit(0)).count() == len(rows)


def test_rules_measure_and_judge(docs, none):
    ratios = rules.log_ratios(docs, docs)
    found = {r["doc_id"]: r for r in rules.judged(docs, ratios).collect()}
    lines = next(r for r in docs.collect() if r["text"] == "same line\n" * 30)
    assert (found[lines["doc_id"]]["n_dup_lines"], found[lines["doc_id"]]["n_repeat_words"], found[lines["doc_id"]]["kept"]) == (29, 60, False)
    # Held against itself, the corpus loses only what fails beforehand.
    assert all(r["kept"] != r["base_failed"] for r in found.values())
    assert rules.passing(docs, ratios).columns == docs.columns
    assert rules.judged(none, rules.log_ratios(none, none)).count() == 0


@pytest.mark.parametrize("weights", [None, {"s1": 0.5}])
def test_packing_is_whole(docs, none, weights):
    path = vocabulary("byte_bpe_50k.json")
    packed = packing.pack(packing.encode_documents(docs.dropDuplicates(["doc_id"]), path), 64, 4, weights).toPandas()
    assert packed.groupby("sequence_id").length.sum().iloc[:-1].eq(64).all()
    for _, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert (pieces.start + pieces.length).iloc[-1] == pieces.doc_tokens.iloc[0] == pieces.length.sum()
    assert packing.pack(packing.encode_documents(none, path)).count() == 0


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for i, text in sorted(((r[0], r[1] or "") for r in rows)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    token_files.write_token_files(docs, f"{tmp_path}/full", path)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/full").collect())) == expected
    token_files.write_token_files(none, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_wavelet_matrix_answers_queries():
    values = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    matrix = WaveletMatrix.of(values, 6)
    assert (matrix.all() == values).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == values[[0, 511, 512, 2999]].tolist()
    assert matrix.count(7, 100, 2000) == (values[100:2000] == 7).sum()
    assert matrix.positions(7) == np.flatnonzero(values == 7).tolist()
    assert matrix.count(63) == 0


def test_secrets_and_their_parts(spark, none):
    texts = {
        1: "x password = hunter22 y", 2: "token: abc", 3: "é AKIA" + "Q7" * 8, 4: "0123456789abcdef01234567", 5: None,
        6: "username: carol\nkey Zx81kQ0pLm3vRt6yUo2n at https://db.example.org/x", 7: "see https://db.example.org/x", 8: "username: carol",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in secrets.secret_report(docs).collect()}
    assert spans == {
        1: "assign:2:21", 2: "", 3: "access:2:22", 4: "hex:0:24", 5: "",
        6: "identifier:0:15,key:20:40,endpoint:44:68", 7: "", 8: "",
    }
    clean = {r["doc_id"]: r["text"] for r in secrets.redacted(docs).collect()}
    assert clean[1] == "x [secret] y" and clean[5] is None and clean[7] == texts[7]
    assert secrets.redacted(none).columns == none.columns and secrets.secret_report(none).count() == 0


def test_urls_follow_the_longest_rule(spark):
    pages = {
        "http://blog.Example.com/en/1?x": "block", "http://www.example.com/en/1": "allow", "https://a.net/es/#": "block", "http://example.com": None,
        "http://casino-poker.example.org/win": "block", "http://www.library.example.org/en/3": "allow", "nothing": None, None: None,
    }
    rows = [(i, url) for i, url in enumerate(pages)]
    found = urls.judged_urls(spark.createDataFrame(rows, "page_id long, url string"), *urls.train(urls.labelled_urls(spark))).collect()
    for row, (_, url) in zip(sorted(found), rows, strict=True):
        assert row["verdict"] == (pages[url] or row["verdict"])
    assert [r["rule"] for r in sorted(found)][:4] == ["example.com/en/", "www.example.com/en/", "net/es/", None]


def test_languages_on_held_out_texts(spark, none):
    rng = random.Random(5)
    speech = {"en": "the and of to in that is was for with on are", "de": "der und die das nicht mit ist ein auf für sich"}
    rows = [(lang, " ".join(rng.choices(words.split(), k=20))) for lang, words in speech.items() for _ in range(40)]
    known = language.learn(spark.createDataFrame(rows[::2], "lang string, text string"))
    test = [(i, text) for i, (_, text) in enumerate(rows[1::2])] + [(100, None), (101, "123 !"), (102, "ω")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.with_languages(spark.createDataFrame(test, "doc_id long, text string"), known).collect()}
    assert [found[i] for i in range(40)] == [lang for lang, _ in rows[1::2]]
    assert found[100] == found[101] == "und" and found[102] in speech
    assert language.with_languages(none, language.learn(none)).count() == 0


def test_copies_of_a_text_do_not_hide_a_language(spark):
    rng = random.Random(7)
    speech = {"en": "the and of to in that is was for with on are", "de": "der und die das nicht mit ist ein auf für sich"}
    rows = [(lang, " ".join(rng.choices(words.split(), k=20))) for lang, words in speech.items() for _ in range(200)]
    known = language.learn(spark.createDataFrame(rows + 20_000 * [("de", "q")], "lang string, text string"), 50)
    test = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.with_languages(test, known).collect()}
    assert [found[i] for i in range(400)] == [lang for lang, _ in rows]


def test_quality_on_held_out_texts(spark, none):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices("some plain words that make up a text".split(), k=60)) + "."
    rows = [(good(), 1) if i % 2 else (good().upper().replace(" ", "!! "), 0) for i in range(200)]
    model = quality.fit(spark.createDataFrame(rows[:150], "text string, label int"))
    test = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[150:])] + [(99, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality.scored(test, model).collect()}
    assert [found[i]["predicted"] for i in range(50)] == [label for _, label in rows[150:]]
    assert 0 <= found[99]["score"] <= 1
    assert quality.scored(none, quality.fit(none.selectExpr("text", "1 as label"))).count() == 0


def test_repeats_are_found_with_tiny_filters_and_parts(docs, monkeypatch):
    expected = sorted(map(tuple, repeats.without_repeats(docs).drop("kept").collect()), key=str)
    monkeypatch.setattr(storage, "MOST_FILTER_BITS", 6)
    for name, value in {"GROUP_BYTES": 4000, "PACK_BYTES": 500, "BUCKET_WINDOWS": 3}.items():
        monkeypatch.setattr(repeats, name, value)
    assert sorted(map(tuple, repeats.without_repeats(docs).drop("kept").collect()), key=str) == expected


def test_secrets_in_long_texts_are_found_in_one_pass(spark):
    parts = ["login: someone ", "http://site.example/a ", "AbC123xyz456QWErty789 ", "x" * 300 + " ", "password = hunter22 "]
    rng = random.Random(6)
    chosen = [rng.choice(parts) for _ in range(900)]
    text = "".join(chosen)
    found = secrets.secret_report(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, `a.b` int")).first()
    kinds = {"login": "identifier", "http:": "endpoint", "AbC12": "key", "passw": "assign"}
    places, at = [], 0
    for part in chosen:
        if kind := kinds.get(part[:5]):
            places.append((at, at + len(part) - 1, kind))
        at += len(part)
    beside = lambda a, *wanted: any(k in wanted and s - 200 < a[1] and a[0] - 200 < e for s, e, k in places)
    kept = [p for p in places if p[2] == "assign" or ((p[2] == "identifier" or beside(p, "identifier")) and (p[2] == "key" or beside(p, "key", "assign")))]
    assert found["spans"] == ",".join(f"{kind}:{a}:{b}" for a, b, kind in kept)
    clean = secrets.redacted(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, `a.b` int")).first()
    expected, end = "", 0
    for a, b, _ in kept:
        expected, end = expected + text[end:a] + "[secret]", b
    assert clean["text"] == expected + text[end:] and clean["a.b"] == 0


def test_rules_reject_a_document_unlike_trusted_ones(spark):
    rng = random.Random(8)
    plain = [" ".join(rng.choices("the river ran over old stones and under a small bridge near our house".split(), k=60)) for _ in range(60)]
    noisy = [" ".join(rng.choices("Zx9q @@1 wWw7 0k3 KLIK!! xXx 44z7 qQq".split(), k=60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(70, 0)], "doc_id long, quality int")
    trusted = rules.trusted_documents(docs, labels)
    assert {r["doc_id"] for r in trusted.collect()} == set(range(30))
    verdicts = rules.judged(docs, rules.log_ratios(docs, trusted)).where("not base_failed").collect()
    assert len(verdicts) > 60 and all(r["kept"] == (r["doc_id"] < 60) for r in verdicts)
