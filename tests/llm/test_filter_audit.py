"""The audit of filters against a plain replay of every order, on texts made up for the test."""

import re
from collections import Counter
from itertools import permutations

from freshet.llm.filter_audit import audit

SCHEMA = "doc_id long, text string, lang string, part string, mask int"


def test_audit_equals_a_replay_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long, None, "", "", "few words", long.upper(), long + " #", "a b " * 80, "A# " * 90, "ÀÉ " * 150, " \n\t", long + "x", "UP " + "down " * 200]
    rows = [(50 - i, t, ("en", "de", None)[i % 3], "clash", 7) for i, t in enumerate(texts)]
    labels = [(50 - i, i % 2, (i // 2) % 2) for i in range(0, len(rows), 2)] + [(49, None, 1), (999, 1, 1)]
    marks = {i: (q, t) for i, q, t in labels}

    first, documents = {}, []
    for doc_id, text, lang, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        upper = len(re.findall("[A-Z]", text))
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * upper > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first.setdefault(text, doc_id) != doc_id,
        }
        documents.append((lang or "", fails, *marks.get(doc_id, (0, 0))))

    expected = {}
    for part in ("en", "de", ""):
        own, total = [d for d in documents if d[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                here = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                failing = [d for d in own if d[1][name]]
                total[name] += len(here)
                alone = sum(sum(d[1].values()) == 1 for d in failing)
                expected[part, order, step] = (len(left), len(here), len(failing) - len(here), alone, sum(d[2] == 1 for d in here), sum(d[3] == 1 for d in here))
        expected |= {k: (*v, total[k[1][k[2] - 1]]) for k, v in expected.items() if k[0] == part}

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit(docs, marked).collect()
    assert len(found) == len(expected) == 1800
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert audit(docs.limit(0), marked).count() == 0
