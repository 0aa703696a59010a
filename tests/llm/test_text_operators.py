"""Text operators against brute force, exact round trips and planted cases; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm.language_id import fit_languages, identify, keep_identified
from larkspur.llm.license_scan import scan_licenses
from larkspur.llm.minhash import keep_one_of_each, near_duplicates
from larkspur.llm.packing import SquaresPacker, WordTokenizer, pack_documents
from larkspur.llm.repeats import remove_repeats, strip_repeats
from larkspur.llm.sentence_pieces import PieceModel, encode_pieces
from larkspur.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity
from larkspur.llm.warc import archive

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["ser", "und", "ich", "olt"]}
SCHEMA = "doc_id long, text string, lang string, kept string, score string, runs string"


def words(rng, n, lang="xa"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, 300) for _ in range(12)]
    near = base[0].split(" ")
    near[7] = "changed"
    shared = words(rng, 120)
    rows = [*base, base[1], base[1], " ".join(near), words(rng, 40) + " " + shared, shared + " " + words(rng, 60)]
    rows += [None, "", " \n ", "a", "é b", "x" * 1000, "A,.B ..c", words(rng, 40_000), base[1].upper()]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    made = [(i, t, "xa", "mine", "own", "too") for i, t in enumerate(texts)]
    return spark.createDataFrame([*made, made[3], (None, "no id", None, None, None, None)], SCHEMA).repartition(3).cache()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = near_duplicates(docs, width=4).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    assert keep_one_of_each(docs).columns == docs.columns


def test_one_full_copy_survives_both_stages(spark):
    rng = random.Random(8)
    twice, nameless, mixed, one, other = (words(rng, 100) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, nameless + " end"), (None, mixed), (7, mixed), (5, mixed), (9, one), (9, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r.doc_id, r.text) for r in strip_repeats(keep_one_of_each(docs)).collect()]
    assert len(left) == 5 and {(1, twice), (5, mixed), (9, one), (9, other)} < set(left)
    assert {t for i, t in left if i is None} <= {nameless, nameless + " end"}


def test_repeats_match_brute_force(docs, texts):
    length = 120
    raw = [(t or "").encode() for t in texts]
    starts = {}
    for text in [*raw, raw[3], b"no id"]:
        for i in range(len(text) - length + 1):
            starts[text[i : i + length]] = starts.get(text[i : i + length], 0) + 1
    for r in remove_repeats(docs, length).collect():
        if r.doc_id is None:
            continue
        text = raw[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(r._kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (r._n_removed, r._n_spans) == (gone.sum(), np.sum(np.diff(gone.astype(int), prepend=0) == 1))
    assert strip_repeats(docs).count() == docs.count()


def test_repeats_are_found_far_into_a_long_text_after_a_short_one(spark):
    rng = np.random.default_rng(6)
    letters = lambda n: rng.integers(97, 123, n, np.uint8).tobytes().decode()
    passages = [letters(450) for _ in range(8)]
    short = "".join(letters(50) + p for p in passages)
    long = letters(8_500_000) + "".join(letters(60) + p for p in passages) + letters(100)
    docs = spark.createDataFrame([(0, short), (1, long)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r._n_removed, r._n_spans) for r in remove_repeats(docs).drop("_kept").collect()}
    assert got == {0: (3_600, 8), 1: (3_600, 8)}


def test_packing_places_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, part in pieces[pieces.doc_id.notna() & (pieces.doc_id != 3)].groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[int(doc)] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in part.sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert zlib.crc32(ids[at : at + p.length].tobytes()) == p.ids_crc32
            at += p.length
        assert at == len(ids)
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert (part.offset.to_numpy() == np.cumsum(part.length) - part.length).all()
        total = part.length.sum()
        assert total <= 2048 and total & (total - 1) == 0


def test_pieces_equal_the_original_library(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judge = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path).where("doc_id is not null").collect():
        assert r.ids == judge.encode(texts[r.doc_id] or "") and r.restored
    own = PieceModel(path, verify=False)
    odd = ["  a   b ", " ", "a\n\n b", "日本語 ▁z"]
    assert [x.tolist() for x in own.encode(odd)] == judge.encode(odd)
    assert [own.decode(x) for x in own.encode(odd)] == [judge.decode(x) for x in judge.encode(odd)]


def test_new_words_are_encoded_in_lines():
    coder = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    real, sizes = coder.encoder, []

    class Watched:
        model = real.model

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return real.encode_batch_fast(texts, **options)

    coder.encoder = Watched()
    text = " ".join(f"word{i}" for i in range(1_000)) + "  end"
    assert coder.encode([text])[0].tolist() == coder.judge.encode(text)
    assert 0 < sum(sizes) < 20


def varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def field(number, value):
    """One protobuf field: a float, a whole number or bytes."""
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value) if isinstance(value, int) else varint(number << 3 | 2) + varint(len(value)) + value


@pytest.mark.parametrize("kind", [1, 2])  # unigram, byte-pair
@pytest.mark.parametrize("squeezed", [0, 1])
@pytest.mark.parametrize("prefixed", [0, 1])
def test_handmade_piece_models(tmp_path, kind, squeezed, prefixed):
    import sentencepiece

    rng, letters = random.Random(1), "▁abcdé"
    longer = sorted({x for x in ("".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(90)) if "▁" not in x[1:]})
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((c, -500.0 - i, 1) for i, c in enumerate(letters))]
    pieces += [(x, -3 - 3 * rng.random() if kind == 1 else -float(i), 1) for i, x in enumerate(rng.sample(longer, len(longer)))]
    made = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, t)) for p, s, t in pieces)
    made += field(2, field(3, kind)) + field(3, field(1, b"identity") + field(3, prefixed) + field(4, squeezed))
    path = tmp_path / "made.model"
    path.write_bytes(made)
    texts = ["".join(rng.choices("abcdé   z▁", k=rng.randint(0, 12))) for _ in range(2_000)] + [" ", "  ", "", " a", "a "]
    judge = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert [x.tolist() for x in PieceModel(str(path)).encode(texts)] == judge.encode(texts)


def test_packed_ids_equal_the_tokenizers_on_odd_texts():
    from tokenizers import Tokenizer

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(2)
    texts = ["".join(rng.choices("abcABC.,!'  \n'sSİIıÉßẞΣσς\u0307\u0308À1２日ǅ\u00ad\u3000\x85", k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["<|endoftext|> a", "<|ENDOFTEXT|>", "<|startoftext|>x", "İSTANBUL. İ. Aİ,"]
    told = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in WordTokenizer(path).encode(texts, 1)] == [[*e.ids, 1] for e in told]


def test_new_words_are_encoded_a_few_at_a_time():
    tokenizer, sizes = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    real = tokenizer.encoder

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return real.encode_batch_fast(words, **options)

    tokenizer.encoder = Counting()
    text = " ".join(f"a{i}" for i in range(5_000))
    assert tokenizer.encode([text], 1)[0].tolist() == [*real.encode(text, add_special_tokens=False).ids, 1]
    assert max(sizes) <= 2_000


def test_pieces_go_where_squares_grow_least():
    window, rng = 12, random.Random(6)
    packer, count = SquaresPacker(window), [0] * (window + 1)
    for _ in range(3_000):
        size, options = rng.randint(1, window - 1), {}
        for level in [0, *(h for h in range(1, window - size + 1) if count[h])]:
            after = count.copy()
            after[level] -= level > 0
            after[level + size] += level + size < window
            options[level] = (sum(n * n for n in after), after)
        packer.place((0,), size)
        found = packer.count.tolist()
        assert sum(n * n for n in found[:window]) == min(o[0] for o in options.values())
        assert found in [o[1] for o in options.values()]
        count = found


def test_languages_are_told_apart_on_unseen_texts(spark, docs):
    rng = random.Random(9)
    rows = [(i, words(rng, 20, lang), lang) for i in range(200) for lang in SYLLABLES]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = spark.createDataFrame([(words(rng, 8, lang), lang) for _ in range(50) for lang in SYLLABLES], "text string, lang string")
    assert identify(fresh, model).where("lang != lang_pred").count() == 0
    judged = {r.doc_id: r for r in identify(docs, model).collect()}
    assert judged[17].lang_pred == judged[18].lang_pred == judged[19].lang_pred == "und"
    assert keep_identified(docs, model).columns == docs.columns
    assert identify(docs, fit_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxic_passages_are_found(spark, docs):
    rng = random.Random(3)
    bad = ["vilekan", "vilesto", "grubnak"]  # made-up insults
    rows = []
    for i in range(400):
        text = words(rng, 60).split(" ")
        if i % 4 == 0:
            text[20:20] = rng.choices(bad, k=4)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 300"))
    scored = score_toxicity(table, model).where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    assert scored.where("toxic = 1").first().passages[0]["first"] == 20
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert score_toxicity(docs, fit_toxicity(table, table.limit(0))).where("score > 0.5").count() == 0


def test_toxicity_of_a_sample_follows_the_true_mix(spark):
    rng = random.Random(4)
    bad = ["vilekan", "vilesto", "grubnak"]  # made-up insults
    rows = []
    for i in range(6_000):
        text, toxic = words(rng, 30).split(" "), i % 20 == 0
        # Some clean texts quote an insult, some toxic ones hold just one.
        text[9:9] = rng.choices(bad, k=rng.randint(1, 3) if toxic else int(rng.random() < 0.1))
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    whole, part = (score_toxicity(table, fit_toxicity(table, table, max_documents=n)).orderBy("doc_id").toPandas()["score"] for n in (6_000, 600))
    assert abs(whole.mean() - 0.05) < 0.01 and abs(part.mean() - whole.mean()) < 0.015
    assert (part - whole).abs().mean() < 0.03


def test_segments_are_maximal():
    assert maximal_segments([0, 1, 50], [2.0, 3.0, 4.0], 0.1) == [(0, 1, 5.0), (50, 50, pytest.approx(4.0))]
    assert maximal_segments([0, 3], [2.0, 3.0], 0.1) == [(0, 3, pytest.approx(4.8))]
    assert maximal_segments([], [], 0.1) == []


def test_licenses(spark):
    rows = [
        (1, "Under the MIT License, or the\nmit-license."), (2, "licensed under the Apache License, Version 2.0."), (3, "apache é license gnu general public"),
        (4, None), (5, "GNU General Public License, version 3"), (5, "CC BY"),
    ]
    got = {(r.doc_id, r.n_words): r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = got[1, 8]
    assert (one.n_base, one.first_word, one.last_word, one.base_labels) == (2, 2, 6, "mit")
    assert got[2, 8].labels == "apache,apache-2.0" and got[3, 6].n_base == 0 and got[3, 6].first_word is None
    assert got[4, 0].labels == "" and got[5, 6].labels == "gpl,gpl-3.0" and got[5, 2].base_labels == "cc-by"


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(i, f"http://a/{i}", t) for i, t in enumerate(["<p>é</p>" * 50, None, "", "<p>é</p>" * 50, "b\r\n\r\nc", "x" * 300_000])]
    back = {r.page_id: r for r in archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc")).collect()}
    assert len(back) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        assert back[page].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode() and back[page].payload_bytes == len(raw)
        assert back[page].payload is None or bytes(back[page].payload) == raw
    assert [back[i].refers_to for i in range(6)] == [None, None, 1, 0, None, None]
    assert archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none")).count() == 0
