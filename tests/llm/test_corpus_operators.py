"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import (byte_pairs, contamination, language_id, language_model, licences, nearest, personal_data, set_join,
                         token_files, toxicity)
from vitrina.session import work_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, keys string, class string, shard int"
ODD = [None, "", " ", "\n \n", "a", "A b", "é!", "x  y ,z . \t w", "1" * 3000, "word " * 4000, "\0nul\0", "日本語 テキスト。", "...  ,,"]


def some_text(rng, words=60, stems=("ra", "to", "li", "mon", "ke", "su")):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, langs=None):
    """Made-up documents; keys, class and shard clash with names that operators use."""
    rows = [(i, t, langs[i] if langs else "xx", "k", "c", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(3)
    base = some_text(rng, 120).split()
    texts = [*ODD, " ".join(base), " ".join(base).upper(), " ".join(base[:60] + ["new"] + base[61:]),
             " ".join(base[:60] + base[80:]), " ".join(base[:50])]
    return texts + [some_text(rng, rng.randint(1, 90)) for _ in range(25)] + ["A b", None]


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def split_space(text):
    return re.findall("[^\x20\x09-\x0D]+", lowered(text))


def split_signs(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_language_model_counts_and_empty_tables(spark, mixed):
    found = {r.doc_id: r for r in language_model.score_texts(documents(spark, mixed), F.col("doc_id") % 5 == 2).collect()}
    tokens = [[*split_space(t), None] for t in mixed]
    known = Counter(w for i, own in enumerate(tokens) if i % 5 != 2 for w in own)
    n = sum(known.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(known[w] > 0 for w in own), n)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert language_model.score_texts(documents(spark, []), F.lit(False)).count() == 0


def brute_groups(texts):
    sets = []
    for words in map(split_space, texts):
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, mixed):
    found = set_join.near_duplicates(documents(spark, mixed)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(mixed)
    assert set_join.near_duplicates(documents(spark, [])).count() == 0


def test_large_families_are_searched_in_cells(spark, monkeypatch):
    monkeypatch.setattr(set_join, "CELL_SETS", 4)
    rng = random.Random(5)
    base = some_text(rng, 100).split()
    texts = [" ".join(base[:i * 3] + ["new"] + base[i * 3:]) for i in range(20)] + [some_text(rng, 40)]
    found = set_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)


def test_passages_equal_brute_force(spark, mixed):
    items = [" ".join(split_signs(mixed[len(ODD)])[20:45]), "ra to", "", None, "not in any text at all"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination.digest(contamination.find_passages(documents(spark, mixed), table)).collect()}
    for i, text in enumerate(mixed):
        words, hit, names = split_signs(text), set(), set()
        for name, item in enumerate(map(split_signs, items)):
            size = min(len(item), 10)
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[k:k + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(words), len(hit), len(names))
        assert found[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    assert contamination.find_passages(documents(spark, mixed), table.limit(0)).filter("size(hits) > 0").count() == 0


def test_items_with_negative_or_missing_ids(spark):
    items = spark.createDataFrame([(-1, "ra to li"), (0, "to li"), (None, "li mon")], "item_id long, text string")
    found = contamination.find_passages(documents(spark, ["ra to li", "li mon"]), items).orderBy("doc_id").collect()
    assert [(r["items"], len(r.hits)) for r in found] == [([-1, 0], 1), ([], 1)]


def test_passages_of_repeated_rows_and_shared_windows(spark):
    rng = random.Random(11)
    words = [some_text(rng, 1) for _ in range(60)]
    passage = " ".join(words[10:40])
    items = spark.createDataFrame([(i, passage) for i in range(30)] + [(99, "Ke")], "item_id long, text string")
    text = " ".join(["x", *words, "y", *words[10:20], *words[30:40], "ke"])
    docs = documents(spark, [text, text, "none"]).withColumn("doc_id", F.lit(7))
    found = contamination.find_passages(docs, items).orderBy("n_words").collect()
    assert [r.n_words for r in found] == [1, 83, 83]
    for row in found[1:]:
        assert row["items"] == [*range(30), 99]
        hit = {i for h in row.hits for i in range(h.start, h.end)}
        single = {i for i, word in enumerate(text.split()) if word == "ke"}
        assert hit == {*range(11, 41), *range(62, 82)} | single
        assert all(a.end < b.start for a, b in zip(row.hits, row.hits[1:]))


def test_token_file_round_trip(spark, mixed):
    from tokenizers import Tokenizer
    name = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    own = Tokenizer.from_file(name)
    own.encode_special_tokens = True
    texts = [*mixed, "<|endoftext|> it's, 'll.", "end. \n next,,x .y"]
    path = work_path(spark, "tokens")
    token_files.write_token_file(documents(spark, texts), path, name, end_id=2)
    start = 0
    for i, row in enumerate(token_files.read_token_file(spark, path).orderBy("doc_id").collect()):
        ids = own.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("most_pieces", [3, 50, 400_000])
def test_ids_stay_the_same_however_few_pieces_are_kept(most_pieces):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        kept = token_files.PieceTokenizer(file.read(), most_pieces)
    parts = ["word", "Straße", " the", " ", "\n", "\nNew", ",", ".", "'s", "##", "[x]", "12", "\0", "\1", "\t", "é", "×", "中", "<|endoftext|>"]
    texts = ["".join(parts[(i * k * k + k) % len(parts)] for k in range(i % 12)) for i in range(600)]
    for i in range(0, len(texts), 100):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in kept.encode(texts[i:i + 100])]
        assert found == [own.ids for own in kept.tokenizer.encode_batch(texts[i:i + 100], add_special_tokens=False)]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0])
    assert token_files.code_lengths(counts, 16).tolist() == [7, 7, 6, 5, 4, 3, 2, 1, 0]
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -n for n in short if n) == 1


def test_byte_pairs_of_cut_texts(spark, mixed, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 64)
    name = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    encoding, split = byte_pairs._encoding(open(name, "rb").read(), byte_pairs.PATTERN), byte_pairs.regex.compile(byte_pairs.PATTERN)
    for text in (t for t in mixed if t):
        cuts = byte_pairs.cut_points(text, split, chunk=64, overlap=16)
        ids = [i for a, b in zip(cuts, [*cuts[1:], len(text)]) for i in encoding.encode_ordinary(text[a:b])]
        assert ids == encoding.encode_ordinary(text)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, mixed), name), name).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(mixed)}


def test_byte_pairs_with_white_space_at_every_place_around_a_border():
    name = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    encoding, split = byte_pairs._encoding(open(name, "rb").read(), byte_pairs.PATTERN), byte_pairs.regex.compile(byte_pairs.PATTERN)
    for space in ("\n\n", "  ", " \n", "\t", "\r\n\r\n", "\x1c ", "\u3000 ", " " * 40, "'s ", " 12 "):
        for place in range(56, 84):
            text = ("word, " * 30)[:place] + space + "next words. " * 12
            cuts = byte_pairs.cut_points(text, split, chunk=64, overlap=16)
            ids = [i for a, b in zip(cuts, [*cuts[1:], len(text)]) for i in encoding.encode_ordinary(text[a:b])]
            assert ids == encoding.encode_ordinary(text)


def test_toxic_passages_on_held_out_texts(spark):
    rng = random.Random(8)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [some_text(rng, 50) + (" zorgal brikto " + some_text(rng, 20) + " zorgal" if bad else "") for bad in toxic]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()
    held = [(r.score >= 0.5) == toxic[r.doc_id] for r in found if r.held_out and r.doc_id < 600]
    assert len(found) == len(texts) + len(ODD) and np.mean(held) > 0.97
    assert all(0 <= r.score < 0.5 for r in found if r.doc_id >= 600)


def test_toxic_texts_are_found_where_few_labels_are_toxic(spark):
    rng = random.Random(5)
    toxic = [i % 50 == 0 for i in range(6000)]
    telling = ("zorgal", "brikto", "wumpel", "gnarfo", "dribnu", "klosta")  # made up; most of their texts are clean
    texts = [" ".join([some_text(rng, 40), *(w for w in telling if rng.random() < (0.7 if bad else 0.02))]) for bad in toxic]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents(spark, texts), labels, F.col("doc_id") % 7 == 0).filter("held_out").collect()
    marked = {r.doc_id for r in found if r.score >= 0.5}
    # With fewer than three of the words, a text is still likelier to be clean than toxic.
    clear = {r.doc_id for r in found if toxic[r.doc_id] and sum(w in texts[r.doc_id] for w in telling) >= 3}
    assert len(clear) > 10 and len(clear & marked) >= 0.95 * len(clear)
    assert sum(not toxic[i] for i in marked) <= 0.01 * len(found)


def maximal_runs(values, first=0):
    """Brute force: the best run, then those of what is left on either side of it."""
    sums = [(round(sum(values[a:b]), 6), a - b, -a) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
    best, size, a = max(sums, default=(0, 0, 0))
    if best <= 0:
        return []
    a, b = -a, -a - size
    return [*maximal_runs(values[:a], first), (first + a, first + b, best), *maximal_runs(values[b:], first + b)]


def test_best_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        values = [rng.choice([-1.0, -1.0, -1.0, 1.37, 2.71, 0.59]) for _ in range(rng.randint(0, 30))]
        at = [i for i, v in enumerate(values) if v > 0]
        found = toxicity.best_runs(at, [values[i] for i in at], cost=1.0)
        assert [(a, b, round(score, 6)) for a, b, score in found] == maximal_runs(values)


def test_best_runs_join_what_they_gain_from():
    assert toxicity.best_runs([2, 4, 50], [3.0, 3.0, 3.0], cost=1.0) == [(2, 5, 5.0), (50, 51, 3.0)]
    assert toxicity.best_runs([], []) == []


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    stems = {"aa": ("ra", "to", "li"), "bb": ("sch", "ung", "ver"), "cc": ("ção", "nha", "lho")}
    langs = [rng.choice(list(stems)) for _ in range(300)]
    texts = [some_text(rng, 30, stems[name]) for name in langs]
    docs = documents(spark, texts + [None, "", "123 ...", "ra to"], langs + [None] * 4)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 == 0).collect()}
    assert np.mean([found[i].lang_pred == name for i, name in enumerate(langs) if i % 4 == 0]) > 0.97
    assert [found[i].lang_pred for i in range(300, 304)] == ["und", "und", "und", "aa"]


def test_personal_data_positions_and_redaction(spark):
    # All addresses and numbers are made up for this test.
    texts = ["é mail a.b@c.example.org_x@y.zz now", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "host 10.0.0.255 or 10.0.0.256",
             "call +1 (555) 010-9999.", "iban GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789 but 123-45-6789", "9" * 5000, None, ""]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: r.spans for r in personal_data.digest(found).collect()}
    assert spans[0] == "email:7:24,email:24:31" and spans[1] == "card:5:24" and spans[2] == "ip:5:15"
    assert spans[3] == "phone:5:22" and spans[4].startswith("iban:5:32") and spans[5].startswith("ssn:4:15")
    assert [spans[i] for i in (6, 7, 8)] == ["", "", ""]
    clean = {r.doc_id: r.t for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[1] == "card <card>, not 4111 1111 1111 1112" and clean[7] is None


def spans_and_redaction(spark, texts):
    found = personal_data.find_personal_data(documents(spark, texts))
    rows = found.select("doc_id", personal_data.joined(F.col("spans")).alias("spans"),
                        personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    return [(r.spans, r.clean) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_account_numbers_end_at_their_own_length(spark):
    # Account numbers from public format examples, in sentences made up for this test.
    number = "DE89370400440532013000"
    spaced = "DE89 3704 0044 0532 0130 00"
    found = spans_and_redaction(spark, [f"{number} Please pay", f"{spaced} BIC COBADEFF", f"{number} 12 euro", f"{number}1 Please pay",
                                        f"VAT DE123456789 IBAN {spaced} NOW", f"{number} GB82 WEST 1234 5698 7654 32 X"])
    assert [clean for _, clean in found] == ["<iban> Please pay", "<iban> BIC COBADEFF", "<iban> 12 euro", f"{number}1 Please pay",
                                             "VAT DE123456789 IBAN <iban> NOW", "<iban> <iban> X"]
    assert found[0][0] == "iban:0:22" and found[1][0] == "iban:0:27"


def test_card_numbers_inside_longer_runs_of_digits(spark):
    # Card numbers for trial payments, in sentences made up for this test.
    number = "4111 1111 1111 1111"
    found = spans_and_redaction(spark, [f"card {number} 12/27", f"{number} 123 45", "no 12 5555555555554444 4111-1111-1111-1111",
                                        f"card {number}", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "4" * 5000, f"10.0.0.255 {number} 12"])
    assert found[0] == ("embedded_card:5:24", "card <embedded_card> 12/27")
    assert found[1][1] == "<embedded_card> 123 45" and found[2][1] == "no 12 <embedded_card> <embedded_card>"
    assert found[3] == ("card:5:24", "card <card>") and found[4][0] == found[5][0] == ""
    assert "1111" not in found[6][1]


def test_context_on_both_sides_and_in_lists(spark):
    # Social security numbers and sentences made up for this test.
    numbers = [f"123-45-{n}" for n in range(6001, 6013)]
    listed, tags = ", ".join(numbers), ", ".join(["<ssn>"] * 12)
    far = " and so on" * 6
    found = spans_and_redaction(spark, ["123-45-6789 is my social security number", f"social security numbers: {listed}",
                                        f"{listed} (social security)", f"part {listed}", f"ssn {numbers[0]}{far} {numbers[1]}"])
    assert [clean for _, clean in found] == ["<ssn> is my social security number", f"social security numbers: {tags}",
                                             f"{tags} (social security)", f"part {listed}", f"ssn <ssn>{far} {numbers[1]}"]
    assert found[0][0] == "ssn:0:11"


def test_personal_data_in_texts_with_thousands_of_matches(spark):
    # Addresses and numbers made up for this test; the texts are longer than the pieces in which they are read.
    parts = [("é", ""), ("mail a@b.example", "email"), ("ssn 123-45-6789", "ssn"), ("4111 1111 1111 1111 12", "embedded_card"), ("日本", "")]
    words = [parts[i % 5] for i in range(3000)]
    at, expected = 0, []
    for text, kind in words:
        start = at + {"email": 5, "ssn": 4}.get(kind, 0)
        expected += [(kind, start, start + 19 if kind == "embedded_card" else at + len(text))] if kind else []
        at += len(text) + 2
    order = ["email", "ssn", "embedded_card"]
    spans, clean = spans_and_redaction(spark, ["; ".join(text for text, _ in words)])[0]
    assert spans == ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(expected, key=lambda e: (order.index(e[0]), e[1])))
    assert clean == "; ".join({"email": "mail <email>", "ssn": "ssn <ssn>", "embedded_card": "<embedded_card> 12"}.get(k, t) for t, k in words)


def test_licence_places(spark):
    texts = ["Licensed under CC BY-NC 4.0. cc by, CC by", "GNU General Public License, version 3", "all rights, reserved: all rights", None, ""]
    found = {r.doc_id: r for r in licences.digest(licences.find_licences(documents(spark, texts))).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 2, 9, "cc-by")
    assert found[0].labels == "cc-by,cc-by-nc" and found[1].labels == "gpl,gpl-3.0" and found[2].n_base == 1
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")


def test_licence_places_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = sorted({word for notice in licences.NOTICES for word in notice.text.split()})
    texts = [*ODD]
    for _ in range(60):
        parts = [rng.choice(licences.NOTICES).text.split() for _ in range(4)] + [rng.choices(vocabulary, k=9) for _ in range(3)]
        rng.shuffle(parts)
        words = [word for part in parts for word in part[rng.randint(0, 2):]]
        texts.append(", ".join(words).upper())
    found = {r.doc_id: r.places for r in licences.find_licences(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, expected = split_signs(text), []
        for notice in licences.NOTICES:
            key, own = notice.key.split(), notice.text.split()
            offset = next(k for k in range(len(own)) if own[k:k + len(key)] == key)
            for at in range(len(words) - len(key) + 1):
                if words[at:at + len(key)] == key:
                    around = [0 <= at - offset + k < len(words) and words[at - offset + k] == word for k, word in enumerate(own)]
                    expected.append((at, round(sum(around) / len(own), 9), notice.label, notice.base))
        assert sorted((p.start, round(p.share, 9), p.label, p.base) for p in found[i]) == sorted(expected)


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((3000, 24))
    data[5] = data[7] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None), (9010, [0.0] * 24), (9020, [float("nan")] * 24), (None, [1.0] * 24), (9030, [1.0]), (9040, [None] * 24)]
    found = nearest.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0, 10).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 3000, 100):
        order = np.lexsort((np.arange(3000), ((data - data[q]) ** 2).sum(axis=1)))
        hits += len(set(order[order != q][:10]) & set(got[q].values()))
    assert len(got) == 30 and hits >= 0.9 * 300 and (got[0][1], got[0][2]) == (5, 7)


def test_nearest_vectors_recall_with_few_lists(spark):
    data = np.random.default_rng(0).standard_normal((4500, 64))
    data /= np.linalg.norm(data, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_vectors(vectors, F.col("id") % 20 == 0, 10).collect()}
    hits = 0
    for q in range(0, 4500, 20):
        order = np.argsort(((data - data[q]) ** 2).sum(axis=1))
        hits += sum((q, int(i)) in found for i in order[order != q][:10])
    assert hits >= 0.9 * 2250
