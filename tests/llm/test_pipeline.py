"""Each stage of the corpus pipeline on made-up documents."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tickflow.llm.tokens import default_tokenizer


def test_stages(spark, tmp, corpus):
    texts = {row[0]: row[1] for row in corpus if row[0] is not None}
    texts |= {400: "� é " + "é" * 150 + " own", 401: "other � " + "é" * 150 + "ü end �", 402: texts[44]}
    docs = spark.createDataFrame([(i, text, 3, len(text or "")) for i, text in texts.items()], "doc_id long, text string, chunk int, n_chars long")
    spark.createDataFrame([(None, None)], "doc_id long, quality int").write.parquet(f"{tmp}/labels.parquet")
    phrase = " ".join(texts[303].split()[20:32])
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    docs.write.parquet(f"{tmp}/documents.parquet")

    kept = corpus_pipeline.drop_low_quality(spark, docs, tmp)
    assert kept.columns == docs.columns and kept.count() == len(texts)  # Without labels nothing is rejected.

    single = {row.doc_id: row.text for row in corpus_pipeline.drop_near_duplicates(spark, docs, tmp).collect()}
    assert 100 in single and not {101, 102, 103, 104, 402} & single.keys() and texts.keys() - single.keys() <= {101, 102, 103, 104, 402, *range(60)}

    left = {row.doc_id: row for row in corpus_pipeline.drop_repeated_text(spark, docs, tmp).collect()}
    assert left[400].text == texts[400] and left[401].text == "other � end �"  # Half of ü was cut
    assert left[401].n_chars == len(left[401].text) and left[401].chunk == 3
    assert 402 not in left or len(texts[44].encode()) < 200

    clean = {row.doc_id for row in corpus_pipeline.drop_benchmark_text(spark, docs, tmp).collect()}
    assert clean == {i for i, text in texts.items() if phrase not in " ".join((text or "").split())}

    windows = corpus_pipeline.run(spark, tmp).collect()
    ids = np.concatenate([np.frombuffer(window.ids, "<u4") for window in windows])
    assert all(window.n_ids <= 2048 for window in windows)
    decoded = Tokenizer.from_file(default_tokenizer()).decode(ids.tolist(), skip_special_tokens=False)
    assert "other " in decoded and phrase not in decoded and decoded.count("<|endoftext|>") <= len(texts) + 1
