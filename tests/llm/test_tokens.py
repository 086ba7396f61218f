import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from quayside.llm import byte_bpe, token_counts

# Made-up texts with odd white space, scripts, contractions and runs without a break.
TEXTS = [None, "", " ", "it's", "aaaa" * 300, " \n\t x  y\r\n", "naïve 中文 😀 Ⅷ½", "\x1c\x85　a", "the the the"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_tiktoken(ranks):
    random.seed(3)
    texts = [t or "" for t in TEXTS] + ["".join(random.choices("ab cé's1!\n‍ ", k=40)) for _ in range(500)]
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = [np.array(known.encode_ordinary(text), "<u4").tobytes() for text in texts]
    assert byte_bpe.Encoder(byte_bpe.Merger(ranks)).encode(texts) == expected


def test_round_trip_keeps_every_row_and_column(spark, ranks):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS * 2)], "doc_id int, text string, decoded_by string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == 2 * len(TEXTS)
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.decoded_by == "kept" for r in rows)


def test_one_pass_equals_encoding_then_decoding(spark, ranks):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS * 2)], "doc_id int, text string, ids string")
    apart = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select("doc_id", "ids", "token_ids", "decoded")
    together = byte_bpe.round_trip(docs, ranks).select("doc_id", "ids", "tokens.ids", "tokens.decoded")
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))


def test_empty_table_has_no_tokens(spark, ranks):
    assert byte_bpe.encode(spark.createDataFrame([], "text string"), ranks).count() == 0


def _best(word, scores, unknown):
    """Every segmentation of a word into pieces or single characters."""
    options = []
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        edges = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(word)]
        score, tokens = 0.0, 0
        for a, b in itertools.pairwise(edges):
            piece = word[a:b]
            size = 1 if piece in scores else len(piece.encode())
            if piece not in scores and len(piece) > 1:
                break
            score += scores.get(piece, size * unknown)
            tokens += size
        else:
            options.append((score, -tokens))
    return -max(options)[1]


def test_shared_prefixes_count_like_all_segmentations():
    random.seed(5)
    scores = {"".join(random.choices("ab", k=random.randint(1, 4))): -random.random() * 5 for _ in range(12)}
    words = ["".join(random.choices("abé", k=random.randint(1, 8))) for _ in range(300)]
    counter = token_counts.WordCounter(scores)
    assert counter.count(list(set(words))) == {word: _best(word, scores, counter.unknown) for word in words}


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "ab ab"), (3, "ab ab")], "doc_id int, text string")
    counted = token_counts.add_counts(docs, {"▁ab": -1.0, "▁": -2.0, "a": -3.0})
    assert sorted((r.doc_id, r.n_tokens) for r in counted.collect()) == [(1, 0), (2, 0), (3, 2), (3, 2)]
