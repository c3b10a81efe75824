"""Each operation against a plain version of its rule on small tables with odd rows."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tickflow.llm.decontamination import WORD_BYTES, benchmark_phrases
from tickflow.llm.embedding_dedup import near_duplicate_vectors
from tickflow.llm.packing import fill_window, pack_documents, plan_windows, token_windows
from tickflow.llm.phrase_repeats import remove_repeated_passages
from tickflow.llm.quality import fit_quality_model, with_quality_score
from tickflow.llm.sharding import interleave_by_source
from tickflow.llm.similar_sets import Signatures, similar_documents
from tickflow.llm.suffix_merge import decode_front, front_code, merge_runs, remove_repeated_bytes
from tickflow.llm.token_store import read_token_files, write_token_files
from tickflow.llm.tokens import default_tokenizer
from tickflow.llm.wavelet import WaveletMatrix
from tickflow.llm.words import word_hashes


def encoded(text, end):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_are_even_and_keep_the_mixture(docs, corpus):
    rows = interleave_by_source(docs, 4, order_by=("doc_id", "text")).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == len(corpus)
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(row[2] for row in corpus).items():
        own = Counter(row.shard for row in rows if row.source == source)
        assert all(abs(own[shard] - n / 4) < 2 for shard in range(4))
    assert interleave_by_source(docs.limit(0), 4).count() == 0


def _without_repeats(corpus, cut, window):
    first = {}
    for doc_id, text, _ in corpus:
        symbols = cut(text)
        for i in range(len(symbols) - window + 1):
            key = symbols[i : i + window] if isinstance(symbols, bytes) else tuple(symbols[i : i + window])
            first[key] = min(first.get(key, np.inf), -1 if doc_id is None else doc_id)
    result = []
    for doc_id, text, _ in corpus:
        symbols, gone = cut(text), set()
        for i in range(len(symbols) - window + 1):
            key = symbols[i : i + window] if isinstance(symbols, bytes) else tuple(symbols[i : i + window])
            if first[key] < (-1 if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        left = [s for i, s in enumerate(symbols) if i not in gone]
        result.append((doc_id, bytes(left) if isinstance(symbols, bytes) else b" ".join(left)))
    return sorted(result, key=str)


def test_repeats_of_bytes_and_words(docs, corpus):
    found = remove_repeated_bytes(docs).select("doc_id", "kept").collect()
    assert sorted(((r[0], bytes(r[1])) for r in found), key=str) == _without_repeats(corpus, lambda t: (t or "").encode(), 50)
    found = remove_repeated_passages(docs).select("doc_id", "kept").collect()
    assert sorted(((r[0], bytes(r[1])) for r in found), key=str) == _without_repeats(corpus, lambda t: (t or "").encode().split(), 13)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_kept_texts_are_sent_to_tasks_once(docs, corpus, capsys):
    found = remove_repeated_bytes(docs, keep=("doc_id", "text"))
    found.explain()
    assert "__text" not in capsys.readouterr().out
    rows = found.collect()
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted((row[:2] for row in corpus), key=str)
    kept = sorted(((r.doc_id, bytes(r.kept)) for r in rows), key=str)
    assert kept == _without_repeats(corpus, lambda t: (t or "").encode(), 50)


def test_passages_that_differ_in_one_word_stay(spark):
    # Made-up numbers whose hashes agree in their low 32 bits.
    one, other = "id0122566", "id0180729"
    low = [int(word_hashes(word.encode())[0]) & 0xFFFFFFFF for word in (one, other)]
    assert low[0] == low[1]
    texts = [f"a b c d e f {word} g h i j k l" for word in (one, other, other)]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(row.kept).decode() for row in sorted(found)] == [*texts[:2], ""]


def test_merging_sorted_runs():
    random = np.random.default_rng(0)
    runs = [sorted({bytes(random.integers(97, 99, random.integers(1, 9)).tolist()) for _ in range(n)}) for n in (30, 1, 0, 12, 40)]
    coded = [decode_front(front_code(run)) if run else ([], []) for run in runs]
    merged = [coded[run][0][place] for run, place, _ in merge_runs(coded)]
    assert merged == sorted(s for run in runs for s in run)


def test_similar_documents(docs, corpus):
    sets = {}
    for doc_id, text, _ in corpus:
        words = (text or "").encode().lower().split() if doc_id is not None else []
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = similar_documents(docs, words=3, percent=90).collect()
    assert len(found) == len(corpus)
    assert all(row.component_id == group[row.doc_id] for row in found)
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in found if row.doc_id is not None)


def test_only_similar_sets_share_signatures():
    random, signatures = np.random.default_rng(3), Signatures(80)
    made = lambda n: random.integers(0, 2**63, n, dtype=np.uint64)
    passage = made(46)
    met = Counter(s for _ in range(300) for s in set(signatures.of(np.concatenate([passage, made(284)])).tolist()))
    assert max(met.values()) == 1  # A passage that all have in common brings none of them together.
    for size in [5, 10, 50, 500] * 50:
        union = made(size)
        smaller = signatures.of(union[: size * 4 // 5])
        assert np.isin(signatures.of(union), smaller).any()


def test_packing_and_token_files(spark, docs, corpus, tmp):
    ids = {row[0]: encoded(row[1], 1) for row in corpus}
    packed = pack_documents(docs, tokenizer=default_tokenizer(), end_id=1, capacity=256)
    pieces = packed.collect()
    assert sum(p.length for p in pieces) == sum(len(ids[row[0]]) for row in corpus)
    windows = defaultdict(list)
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length]
        windows[p.sequence_id].append((p.offset, p.length))
    for some in windows.values():
        assert sorted(some) == [(sum(n for _, n in sorted(some)[:i]), n) for i, (_, n) in enumerate(sorted(some))]
        assert sum(n for _, n in some) <= 256
    filled = {w.sequence_id: np.frombuffer(w.ids, "<u4").tolist() for w in token_windows(packed).collect()}
    assert filled.keys() == windows.keys()
    for p in pieces:
        assert filled[p.sequence_id][p.offset : p.offset + p.length] == ids[p.doc_id][p.start : p.start + p.length]
    assert sum(map(len, filled.values())) == sum(p.length for p in pieces)
    write_token_files(docs, f"{tmp}/ids", tokenizer=default_tokenizer(), end_id=2)
    stored = read_token_files(spark, f"{tmp}/ids").orderBy("start").collect()
    order = [-1 if row.doc_id is None else row.doc_id for row in stored]
    assert order == sorted(order) and len(stored) == len(corpus)
    assert all(row.ids_crc32 == crc([*ids[row.doc_id][:-1], 2]) for row in stored)


def test_window_plan_uses_every_piece():
    assert fill_window({7: 1, 5: 2, 4: 1}, 10) == {5: 2}
    counts = {3: 5, 7: 4, 10: 2, 4: 1}
    used = Counter()
    for windows, some in plan_windows(counts, 10):
        assert sum(k * n for k, n in some) <= 10
        used.update({k: n * windows for k, n in some})
    assert used == counts


def test_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 40, 5_000) * 3
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert (matrix.symbols() == values).all() and (matrix.access(np.arange(99)) == values[:99]).all()
    assert matrix.count(6) == (values == 6).sum() and matrix.count(7) == 0
    assert (matrix.occurrences(6) == np.flatnonzero(values == 6)).all()


def test_benchmark_phrases(spark, docs, corpus):
    passage = corpus[-2][1]
    items = [(1, passage.upper()), (2, "no such words"), (3, None), (4, ""), (None, corpus[20][1])]
    found = benchmark_phrases(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    owners = defaultdict(set)
    for name, text in items:
        words = (text or "").encode().translate(WORD_BYTES).split()
        for i in range(max(1, len(words) - 9) if words else 0):
            owners[tuple(words[i : i + 10])].update([str(name)] if name else [])
    for row in found:
        words, hit, names = (row.text or "").encode().translate(WORD_BYTES).split(), set(), set()
        for size in {len(k) for k in owners}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in owners:
                    hit.update(range(i, i + size))
                    names |= owners[tuple(words[i : i + size])]
        assert (row.n_words, set(row.hit_items)) == (len(words), names)
        assert {i for span in row.hit_spans for i in range(span.start, span.end)} == hit


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 8))
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(base)]
    rows += [(100 + i, i % 2, (v + random.normal(0, 0.03, 8)).tolist()) for i, v in enumerate(base)]
    rows += [(200, 0, base[0].tolist()), (201, None, base[0].tolist()), (202, 0, None), (203, 0, [0.0] * 8), (204, 0, [float("nan")] * 8)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()}
    usable = [(i, label, np.array(v, np.float32).astype(float)) for i, label, v in rows if label is not None and v and np.linalg.norm(v) > 0]
    assert len(found) == len(rows)
    for i, label, v in usable:
        links = sum(j != i and label == other and v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w) for j, other, w in usable)
        assert found[i].n_links == links
    assert all(found[i].n_links == 0 and found[i].kept for i in (201, 202, 203, 204))


def test_quality_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = fit_quality_model(docs, labels.where("doc_id % 4 <> 0"))
    scored = with_quality_score(docs, model, keep=["doc_id"]).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    right = [(row.score >= 0.3) == (row.quality == 1) for row in scored if row.quality is not None]
    assert np.mean(right) > 0.9
    assert with_quality_score(docs.limit(0), fit_quality_model(docs, labels.limit(0))).count() == 0
