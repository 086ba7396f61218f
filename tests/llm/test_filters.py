import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import quality, secret_scan, text_rules, toxicity, url_rules

SCHEMA = "doc_id long, text string, source string"


def test_secrets_equal_a_plain_search():
    # Made-up credentials.
    text = (
        "passwd: 'hunter2x' TOKEN=abc api_key = \"k-123456\" AKIA" + "Z9" * 9 + " password = token: abcdefgh "
        + "é" + "0af3" * 7 + " ſecret=abcdefgh ABC" + "0123abcd" * 4
    )
    expected = [
        (kind, *match.span())
        for kind in secret_scan.BASE_KINDS
        for match in secret_scan.PATTERNS[kind].finditer(text)
        if len(match[1]) >= secret_scan.LEAST[kind]
    ]
    assert sorted(secret_scan.find(text)) == sorted(expected) and len(expected) >= 5


def test_checksum_decides_about_tokens():
    body = "q1w2e3r4t5y6u7i8o9p0a1s2d3f4g5"  # made up
    right = f"ghp_{body}{secret_scan.checksum(body)}"
    wrong = right[:-1] + ("A" if right[-1] != "A" else "B")
    assert [s[0] for s in secret_scan.find(f"{right} {wrong}")] == ["github"]


def test_redaction_leaves_clean_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "plain", "a"), (4, "x secret=abcdef12 y", "a")], SCHEMA)
    texts = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert texts == {1: None, 2: "", 3: "plain", 4: "x [secret] y"}


def _measures(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    runs = list(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_measures_equal_a_plain_count(spark):
    texts = [None, "", " \n ", "a", "a b", "a a a a", "a b c a b c d", "x\ny\nx\n\n \nx", "é*é\x0b|<\x85 b", "a b a b a b " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = text_rules.measured(docs).collect()
    assert {r.doc_id: tuple(r[c] for c in text_rules.MEASURES) for r in rows} == dict(enumerate(map(_measures, texts)))


def test_cascade_verdict_does_not_depend_on_the_order(spark):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    docs = spark.createDataFrame([(1, prose), (2, prose.upper()), (3, None), (4, "### " * 90)], "doc_id int, text string")
    rules = [text_rules.Rule("short", text_rules.too_short_or_repetitive()), *text_rules.prose_rules()]
    for order in (rules, rules[::-1]):
        kept = {r.doc_id: r.kept for r in text_rules.cascade(docs, order, fraction=1.0).collect()}
        assert kept == {1: True, 2: False, 3: False, 4: False}
    assert text_rules.cascade(docs.limit(0), rules).count() == 0


def test_longest_fitting_url_rule_decides(spark):
    rules = [url_rules.Rule("allow", "org"), url_rules.Rule("block", "a.org", "/x"), url_rules.Rule("block", "c.net", "", False)]
    urls = {
        None: ("", "", None, "allow"),
        "a.org/x": ("", "", None, "allow"),
        "http://W.A.org/xy?q=/": ("w.a.org", "/xy", "a.org/x", "block"),
        "http://ba.org/x#y": ("ba.org", "/x", "org/", "allow"),
        "http://c.net": ("c.net", "", None, "block"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, host string")
    rows = url_rules.judge(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert {r.verdict for r in url_rules.judge(pages, []).collect()} == {"allow"}


def test_block_list_decides_only_where_no_rule_fits(spark):
    blocked = [url_rules.Rule("block", "long-name.shop.com", path, False) for path in ("", "/fr/")]
    rules = [*blocked, url_rules.Rule("allow", "com", "/fr/"), url_rules.Rule("allow", "long-name.shop.com", "/fr/")]
    urls = {
        "https://www.long-name.shop.com/fr/1": ("long-name.shop.com/fr/", "allow"),
        "https://www.long-name.shop.com/de/1": (None, "block"),
    }
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()} == urls
    urls["https://www.long-name.shop.com/fr/1"] = ("com/fr/", "allow")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge(pages, rules[:3]).collect()} == urls


@pytest.mark.parametrize(
    ("model", "label", "good", "bad"), [(quality, "quality", "calm words here", "A ## B ## | |"), (toxicity, "toxic", "you idiot there", "you there")]
)
def test_classifiers_learn_and_take_odd_rows(spark, model, label, good, bad):
    # Made-up examples: odd ids are labelled 1.
    rows = [(i, f"{good if i % 2 else bad} n{'abcdefghij'[i % 10]}" * 3, "s") for i in range(120)]
    docs = spark.createDataFrame([*rows, (998, None, "s"), (998, None, "s"), (999, "", "s")], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(5000, 1), (None, 1)], f"doc_id long, {label} int")
    scored = model.score(docs, model.fit(docs, labels, max_rows=70)).collect()
    assert len(scored) == 123 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id < 120)
    untrained = model.score(docs, model.fit(docs, labels.limit(0))).agg(F.min("score"), F.max("score")).first()
    assert untrained[0] == pytest.approx(untrained[1])


def test_quality_is_learned_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 30)
    # Made-up measures: each good row differs from the poor ones in one measure, the last two rows in one of their own.
    rows = [(i // 2, [0.1 * (i % 2), *[0.0] * 6], float(i % 2)) for i in range(100)]
    rows += [(1, [0.0, 0.0, 0.9, *[0.0] * 4], 1.0), (2, [0.0, 0.0, 0.9, *[0.0] * 4], 1.0)]
    table = spark.createDataFrame(rows, "place long, x array<double>, label double")
    met = quality.pairs(table, blocks=4).collect()
    assert len(met) == 5 * len(rows)
    model = quality.train(table)
    assert model.mean == pytest.approx(np.mean([x for _, x, _ in rows], axis=0))
    assert model.weight[0] > 0 and model.weight[2] > 0
    strengths = sorted(model.strength(np.array([x for _, x, _ in rows])))
    assert model.cut == pytest.approx((strengths[49] + strengths[50]) / 2)


def test_a_pair_of_words_can_be_toxic_where_neither_word_is():
    # Made-up rows: 35 % of clean ones hold the insult, 55 % the group, and only toxic ones both.
    rng = np.random.default_rng(3)
    said = [["insult", "group"]] * 10 + [["insult"]] * 7 + [["group"]] * 11 + [[]] * 2
    rows = [(said[i % 30], ["".join(rng.choice(list("abcdefgh"), 3)) for _ in range(15)]) for i in range(2400)]
    found = [np.array(toxicity.terms(" ".join(words + filler))) for words, filler in rows]
    model = toxicity.train(found, np.array([float(len(words) == 2) for words, _ in rows]))
    assert model.score("insult group") > 0.5 > max(model.score("insult"), model.score("group"))


def test_columns_of_the_input_are_kept_whatever_their_names(spark):
    docs = spark.createDataFrame([("a b\na b", 1, 2, 3)], "text string, words int, _lines int, lines int")
    row = text_rules.measured(docs).first()
    assert (row.words, row["_lines"], row.lines, row.n_words, row.n_dup_lines) == (1, 2, 3, 4, 1)
    pages = spark.createDataFrame([("http://a.org/x", 1, 2)], "url string, judged int, _judged int")
    row = url_rules.judge(pages, []).first()
    assert (row.judged, row["_judged"], row.host, row.verdict) == (1, 2, "a.org", "allow")
