"""Token alignment against a plain comparison of all token ends, on made-up texts."""

import os
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import token_alignment

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The quick brown fox, jumping", "Straße für alle: 日本語 🙂", None, "", " ", "  two  spaces \n\n\tand tabs ", "a▁b", "<s> </s> <unk> <0x41>",
         "<|endoftext|> is text here", "The quick brown fox, jumping", "x" * 4000, "unbelievably long words " * 700, "\0nul", "é é", "..."]


def tokens_of(text):
    """Ids with their bytes by both tokenizers, from the libraries themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet(), key=ord)
    plain = [c for c in alphabet if ord(c) < 256]
    code = {c: ord(c) for c in plain} | dict(zip([c for c in alphabet if ord(c) > 255], [i for i in range(256) if chr(i) not in plain]))
    b = SentencePieceProcessor(model_file=B_FILE)
    one = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    other = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        other.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    want = (" " + text).encode()
    return (one, other) if all(b"".join(p for _, p in own) == want for own in (one, other)) else ([], [])


def brute_alignment(text):
    one, other = tokens_of(text) if text else ([], [])
    a_ends, b_ends = (np.cumsum([len(piece) for _, piece in own]).tolist() for own in (one, other))
    groups, links, last_a, last_b = [], [], 0, 0
    b_at = {end: k for k, end in enumerate(b_ends)}
    for i, end in enumerate(a_ends):
        if end in b_at:
            k = b_at[end]
            links.append((one[i][0], other[k][0]))
            groups.append(",".join(str(t) for t, _ in one[last_a:i + 1]) + "|" + ",".join(str(t) for t, _ in other[last_b:k + 1]))
            last_a, last_b = i + 1, k + 1
    return len(one), len(other), links, ";".join(groups)


def test_alignment_equals_a_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long, groups string")
    found = {r.doc_id: r for r in token_alignment.compare_tokenizers(docs, A_FILE, B_FILE).collect()}
    want = [brute_alignment(t) for t in TEXTS]
    counts = Counter(link for _, _, links, _ in want for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert sum(n_a > 0 for n_a, *_ in want) >= 9 and len(found) == len(TEXTS)
    for i, (n_a, n_b, links, groups) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(links), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        assert r.groups == groups
    assert token_alignment.compare_tokenizers(docs.limit(0), A_FILE, B_FILE).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_pointers_in_lockstep_find_all_common_ends(seed, monkeypatch):
    monkeypatch.setattr(token_alignment, "LANE_BYTES", 37)
    rng = np.random.default_rng(seed)
    doc_ends = np.unique(rng.integers(1, 900, 6))
    a, b = (np.union1d(doc_ends, rng.integers(1, doc_ends[-1], 300)) for _ in range(2))
    at_a, at_b = token_alignment.common_ends(a, b, doc_ends)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
