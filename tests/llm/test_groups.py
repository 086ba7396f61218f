import gzip
import io
import itertools
import random

from quayside.llm import decontamination, near_duplicates, warc
from quayside.llm.components import components


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(100, 200 + i) for i in range(20)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {n: 1 for n in range(1, 13)} | {n: 100 for n in [100, *range(200, 220)]}


def _texts():
    """Made-up texts: random words, edited copies of some at many distances, and odd rows."""
    random.seed(11)
    words = ["".join(random.choices("abcdefgh", k=4)) for _ in range(3000)]
    base = [random.choices(words, k=120) for _ in range(4)]
    texts = [" ".join(b) for b in base]
    for _ in range(120):
        copy = list(random.choice(base))
        for _ in range(random.randint(0, 18)):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(" ".join(copy))
    return [*texts, None, "", " \t", "one", "ONE", "one two", texts[0].upper()]


def _expected(texts, size, percent):
    number, sets = {}, []
    for text in texts:
        w = (text or "").lower().split()
        runs = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        sets.append(sum(1 << number.setdefault(run, len(number)) for run in runs))
    group = list(range(len(sets)))
    for (i, a), (k, b) in itertools.combinations(enumerate(sets), 2):
        if 100 * (a & b).bit_count() >= percent * (a | b).bit_count() > 0 and group[i] != group[k]:
            low, high = sorted((group[i], group[k]))
            group = [low if g == high else g for g in group]
    return {i: (a.bit_count(), group[i]) for i, a in enumerate(sets)}


def _groups(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.groups(docs, words=2).collect()}


def test_near_duplicates_equal_all_pairs(spark):
    texts = _texts()
    assert _groups(spark, texts) == _expected(texts, 2, 80)


def test_a_large_group_of_edited_copies_equals_all_pairs(spark):
    """Copies of one made-up text, some edited so much that only other copies, or none, are near enough."""
    random.seed(5)
    words = ["".join(random.choices("abcdefgh", k=4)) for _ in range(500)]
    texts = [random.choices(words, k=100)]
    for _ in range(2000):
        copy = list(texts[0] if random.random() < 0.8 else random.choice(texts))
        for _ in range(random.choice([2, 4, 8, 12])):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(copy)
    texts = [" ".join(text) for text in texts]
    expected = _expected(texts, 2, 80)
    assert 50 < len({component for _, component in expected.values()}) < 1500
    assert _groups(spark, texts) == expected


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "a b c d e f", 1), (1, "A b c d e f", 2), (1, "A b c d e f", 3), (3, None, 4), (None, "x y", 5), (4, "", 6)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept int, row_key string")
    left = near_duplicates.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.row_key) for r in left.collect()) == [(0, "x"), (1, "x"), (3, "x"), (4, "x")]
    assert near_duplicates.without_copies(docs.limit(0)).count() == 0


def test_phrases_equal_a_plain_search(spark):
    random.seed(2)
    vocabulary = ["the", "of", "a", "Éa", "b1"]
    items = [(i, " ".join(random.choices(vocabulary, k=n))) for i, n in enumerate([3, 6, 7, 9, 6, 0])] + [(1, "zz yy"), (9, None)]
    docs = [(i, ", ".join(random.choices(vocabulary, k=random.randint(0, 80)))) for i in range(60)] + [(7, "zz-YY"), (70, None)]
    expected = []
    for doc_id, text in docs:
        w, hit, found = decontamination.words(text), set(), set()
        for item_id, item in items:
            v = decontamination.words(item)
            n = min(5, len(v))
            for i, k in itertools.product(range(len(w) - n + 1), range(len(v) - n + 1)) if n else []:
                if w[i : i + n] == v[k : k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item_id))
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    result = decontamination.phrase_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5
    )
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in result.collect()) == sorted(expected)
    none = decontamination.phrase_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    )
    assert none.where("n_hit > 0").count() == 0 and none.count() == len(docs)


def test_archives_store_equal_payloads_once(spark, tmp_path):
    big = "WARC/1.1\r\n\r\né" * 100
    pages = [(1, "http://a/", big), (3, None, big), (2, "http://b/\r\nX: y", big), (4, "u", "s"), (5, "u", "s"), (6, "u", None)]
    folder = str(tmp_path / "warc")
    warc.write(spark.createDataFrame(pages, "id long, url string, payload string"), folder)
    rows = {r.id: r for r in warc.read(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), **{i: ("response", None) for i in (3, 4, 5, 6)}
    }
    assert bytes(rows[3].payload).decode() == big and rows[1].payload_bytes == len(big.encode())
    files = [gzip.open(io.BytesIO(p.read_bytes())).read() for p in (tmp_path / "warc").glob("part-*.gz")]
    assert sum(f.count("é".encode()) for f in files) == 100


def test_edited_passages_are_found_by_proximity(spark):
    # Made-up passage: every eighth word is changed, or a word is put in after every eighth.
    item = [f"w{i}" for i in range(40)]
    changed = [f"x{i}" if i % 8 == 0 else word for i, word in enumerate(item)]
    longer = [part for i, word in enumerate(item) for part in ([word, "and"] if i % 8 == 0 else [word])]
    apart = [part for word in item for part in (word, "and", "so")]
    texts = [" ".join(["before"] * 30 + doc + ["after"] * 30) for doc in (changed, longer, apart, item[:25])] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "before after"), (9, None)], "item_id long, text string")
    exact = {r.doc_id: r.n_hit for r in decontamination.phrase_matches(docs, items.where("item_id = 7")).collect()}
    assert exact[0] == exact[1] == 0
    nearby = {r.doc_id: r.nearby for r in decontamination.add_nearby_items(docs, items).collect()}
    assert nearby == {0: ["7"], 1: ["7"], 2: [], 3: [], 4: [], 5: []}
    assert {r.doc_id for r in decontamination.add_nearby_items(docs, items.limit(0)).where("size(nearby) = 0").collect()} == set(range(6))
