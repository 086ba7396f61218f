import os

import corpus_pipeline


def test_all_stages_keep_clean_documents(spark, tmp_path):
    """Made-up documents: clean ones share an id or NULL with contaminated and toxic ones."""
    passage = "the quick brown fox jumps over the lazy dog and then sleeps until noon"
    prose = "a calm morning by the river where {} people read their papers and drink tea in the sun"
    clean = [(i, prose.format(f"number{i} of w{i} x{i} y{i} z{i}")) for i in range(40)]
    toxic = [(100 + i, f"you are a stupid fool number{i} go away v{i} q{i}") for i in range(40)]
    odd = [(1, f"As they say: {passage}."), (None, f"Look, {passage}!"), (None, "a clean text without an id"), (200, None),
           (200, ""), (201, "key AKIA" + "ABCDEFGH12345678"), (201, clean[0][1] + " again"), (2, clean[2][1])]
    rows = [(*row, "en", "s", len(row[1] or ""), "x", "y") for row in [*clean, *toxic, *odd]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _key string, toxicity string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i, _ in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert "TOKENIZER_DIR" in os.environ
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    kept = found.collect()
    assert all(r.round_trip and r._key == "x" and r.toxicity == "y" for r in kept)
    texts = [r.text or "" for r in kept]
    # Document 201 is a near copy of document 0; documents 2 and 200 stand there twice, NULL counting as empty.
    expected = [text for _, text in clean] + ["a clean text without an id", ""]
    assert sorted(t for t in texts if "key" not in t) == sorted(expected)
    assert len(texts) == len(expected) + 1 and not any("AKIA" in t for t in texts)
