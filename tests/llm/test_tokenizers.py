"""Encoding, decoding and aligning tokens against the tokenizer libraries themselves."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm import token_alignment
from tickflow.llm.merge_replay import MergeReplay, default_ranks, read_ranks, with_decoded_bytes, with_token_ids
from tickflow.llm.token_counts import length_histogram
from tickflow.llm.tokens import WORDS, LibraryEncoder, PieceEncoder, byte_letters, default_tokenizer

# Made-up texts: blanks, marks of special tokens, letters newer than some libraries, very long words.
ODD = [
    "", "a", " ", "  a", "a ", "a" * 3_000, " " * 500 + "x", "\n\n  \n a'll 'LL", "a<|endoftext|>b <s> </s>", "՘b ꟝",
    "\x1ca \x1c b", "123456 ١٢", "a▁b", "漢字 \U0001f642\U0001f642 é", "\U0001f642" * 2_000, "ﬁ x　y",
]


def mixed_texts(n):
    chance = random.Random(5)
    letters = "aaabeeehhiinnrtt'  \n\t1é漢\U0001f642　\xa0s."
    return ODD + ["".join(chance.choice(letters) for _ in range(chance.randint(1, 90))) for _ in range(n)]


def parts(ids, sizes):
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def reference():
    return tiktoken.Encoding("test", pat_str=WORDS.pattern, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def test_merge_replay_gives_the_ids_of_single_merges():
    texts, plain = mixed_texts(3_000), reference()
    coder = PieceEncoder(MergeReplay(read_ranks(default_ranks())).word_ids, max_known=500)
    for some in (texts, texts[::-1]):  # The second time, what was forgotten is encoded anew.
        assert parts(*coder.encode(some)) == [plain.encode_ordinary(text) for text in some]


def test_a_merge_can_make_a_pair_of_lower_rank():
    # After x+y becomes rank 301, its pair with z has rank 300 and comes before the other x+y.
    ranks = {bytes([b]): b for b in range(256)} | {b"xyz": 300, b"xy": 301, b"zx": 302}
    plain = tiktoken.Encoding("test", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    words = ["xyzxyz", "xyxyzxy", "zxyzx", "xyz"]
    assert parts(*MergeReplay(ranks).word_ids(words)) == [plain.encode_ordinary(word) for word in words]


def test_ids_and_their_bytes_in_a_table(spark):
    rows = [(i, text, 1) for i, text in enumerate(ODD)] + [(None, None, 2), (0, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __kept int")
    coded = with_token_ids(docs, ranks=default_ranks())
    plain = reference()
    for row in with_decoded_bytes(coded, ranks=default_ranks()).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert coded.count() == len(rows) and with_token_ids(docs.limit(0), ranks=default_ranks()).count() == 0


def test_library_encoder_equals_the_plain_call():
    texts = mixed_texts(3_000)
    for literal in (False, True):
        plain = Tokenizer.from_file(default_tokenizer())
        plain.encode_special_tokens = literal
        found = parts(*LibraryEncoder(default_tokenizer(), literal).encode(texts))
        assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_length_histogram(spark, docs, corpus):
    plain = Tokenizer.from_file(default_tokenizer())
    lengths = [len(plain.encode(text or "", add_special_tokens=False).ids) for _, text, _ in corpus]
    found = {row.n_tokens: row for row in length_histogram(docs, tokenizer=default_tokenizer()).collect()}
    assert {n: row.n_docs for n, row in found.items()} == Counter(lengths)
    for n, row in found.items():
        assert row.docs_at_least == sum(k >= n for k in lengths)
        assert row.tokens_at_least == sum(k for k in lengths if k >= n)
        assert row.truncated_tokens == sum(min(k, n) for k in lengths)
        assert abs(row.quantile - sum(k <= n for k in lengths) / len(lengths)) < 1e-9
    assert length_histogram(docs.limit(0), tokenizer=default_tokenizer()).count() == 0


def aligned_plainly(rows):
    """Cut at every common end, link within the groups and count pairs over all texts."""
    first, second = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=token_alignment.default_pieces())
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    found, holders = [], Counter()
    for name, text in rows:
        groups, whole = [], f" {text}".encode()
        a = [(k, bytes(map(letters.get, first.id_to_token(k)))) for k in first.encode(f" {text}").ids] if text else []
        b = [(k, piece(k)) for k in second.encode(text)] if text else []
        if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            ends_a, ends_b = ([*accumulate(len(t) for _, t in some)] for some in (a, b))
            start = 0
            for end in sorted({*ends_a} & {*ends_b}):
                groups.append([[k for (k, _), e in zip(some, ends) if start < e <= end] for some, ends in ((a, ends_a), (b, ends_b))])
                start = end
        links = Counter((i, j) for some, others in groups for i in some for j in others)
        holders.update(links.keys())
        found.append((name, groups, links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    for name, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            name, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for pair, n in links.items() if holders[pair] == most[pair[0]]),
            sum(n * holders[pair] for pair, n in links.items()), sha256(text.encode()).hexdigest() if groups else "",
        )


def test_aligned_documents(spark):
    rows = [*enumerate(text for text in mixed_texts(150) if len(text) < 3_000), (None, "again"), (7, None), (8, "again"), (8, "again")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, region int")
    arguments = {"tokenizer": default_tokenizer(), "pieces": token_alignment.default_pieces()}
    found = token_alignment.aligned_documents(docs, **arguments).collect()
    assert sorted(map(tuple, found), key=str) == sorted(aligned_plainly(rows), key=str)
    assert token_alignment.aligned_documents(docs.limit(0), **arguments).count() == 0


def test_shared_ends_of_long_stretches_without_any():
    a, b = np.arange(2, 4_001, 2), np.concatenate([np.arange(1, 3_000, 2), np.arange(3_000, 4_001, 5)])
    cut_a, cut_b = token_alignment.shared_ends(a, b, np.array([0]), np.array([len(a)]))
    assert a[cut_a].tolist() == b[cut_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_regions_are_stored_one_by_one(spark, monkeypatch):
    kept, store = [], token_alignment.stored
    monkeypatch.setattr(token_alignment, "stored", lambda *args, **options: kept.append(store(*args, **options)) or kept[-1])
    monkeypatch.setattr(token_alignment, "REGION_CHARS", 1)
    monkeypatch.setattr(token_alignment, "text_blocks", lambda texts, _: (slice(i, i + 1) for i in range(len(texts))))
    docs = spark.createDataFrame([(i, f"made up {i}") for i in range(6)], "doc_id long, text string").coalesce(1)
    arguments = {"tokenizer": default_tokenizer(), "pieces": token_alignment.default_pieces()}
    assert token_alignment.aligned_documents(docs, **arguments).count() == 6
    assert kept[0].count() == 6 and len(kept[0].inputFiles()) == 6
