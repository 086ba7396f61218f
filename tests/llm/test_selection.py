import hashlib
import itertools
import math
import random
import re
import zlib

from quayside.llm import html_text, resampling


def _expected_draw(docs, target, percent, least_words, seed):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def counts(texts):
        found = [0] * 10_000
        for word in itertools.chain.from_iterable(map(words, texts)):
            found[zlib.crc32(word.encode()) % 10_000] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = words(text)
        weight = sum(gain[zlib.crc32(w.encode()) % 10_000] for w in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((row for row in rows if row[1] >= least_words), key=lambda row: (-row[3], row[0]))
    for place, row in enumerate(eligible[: len(eligible) * percent // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows))


def test_draw_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW", 7)
    random.seed(8)
    vocabulary = [*"abcdefghijk", "Éa", "b1", "Zz"]
    docs = [(i, " ".join(random.choices(vocabulary, k=random.randint(0, 9)))) for i in range(300)] + [(300, None), (301, "")]
    target = [" ".join(random.choices(vocabulary[:4], k=30)), None]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(5)
    drawn = resampling.draw(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, least_words=3)
    assert sorted(map(tuple, drawn.collect())) == _expected_draw(docs, target, 40, 3, 2024)
    assert resampling.draw(table.limit(0), table.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    random.seed(4)
    for _ in range(500):
        a, b = ([random.randrange(4) for _ in range(random.randrange(8))] for _ in range(2))
        kept = [a[place] for place in sorted(html_text.shared_lines(a, b))]
        rest = iter(b)
        assert all(line in rest for line in kept)
        longest = max(n for n in range(len(a) + 1) for c in itertools.combinations(a, n) if _within(c, b))
        assert len(kept) == longest


def _within(lines, others):
    rest = iter(others)
    return all(line in rest for line in lines)


def test_main_text_of_pages(spark):
    """Made-up pages: what markup names goes, and so does what neighbours share outside an article."""
    def page(body, top="<div>Daily News</div>"):
        return f"<html><head><title>T</title><style>p{{}}</style></head><body>{top}{body}<div>All rights reserved</div></body></html>"

    rows = [
        (1, "http://a.org/1", page("<p>One &amp; only<br>story.</p><p>It  ends.</p>")),
        (2, "http://A.org/2?x", page("<p>Another much longer story about things.</p>")),
        (3, "http://a.org/3", page("<article><header><h1>Title</h1></header><p>Daily News</p><div class='comments'><p>Nice</p></div></article>")),
        (4, "http://b.org/1", page("<p>Alone<nav>Menu</nav><form>Name</form><p>here</p>", top="<aside>Side</aside>")),
        (5, None, None), (6, "no address", ""), (7, "http://c.org/1", "<p>cut &lt"), (7, "http://c.org/1", "<p>cut &lt"),
        (8, "http://d.org/1", "<p>Same text</p><p>here</p>"), (9, "http://d.org/1?copy", "<p>Same text</p><p>here</p>"),
    ]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, page string")
    found = html_text.add_text(pages)
    assert found.columns == ["page_id", "url", "page", "text"]
    assert sorted((r.page_id, r.text) for r in found.collect()) == [
        (1, "One & only story.\nIt ends."), (2, "Another much longer story about things."), (3, "Title\nDaily News"),
        (4, "Alone\nhere\nAll rights reserved"), (5, ""), (6, ""), (7, "cut <"), (7, "cut <"),
        (8, "Same text\nhere"), (9, "Same text\nhere"),
    ]
    assert html_text.add_text(pages.limit(0)).count() == 0
