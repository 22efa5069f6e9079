"""The corpus operators on small made-up rows, odd ones included, against plain computations."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import fingerprints, language, merge_replay, near_duplicates, packing, quality, repeated_passages, token_counts, token_files, toxicity, word_tokens
from tallyspark.llm.common import connected_components, materialize, tokenizer_file
from tallyspark.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
RANDOM = np.random.default_rng(3)
WORDS = ["".join(RANDOM.choice(list("abcdefghiklmnoprstu"), RANDOM.integers(2, 9))) for _ in range(4000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


BASE = prose(300)
EDITED = " ".join("changed" if k in (40, 200) else w for k, w in enumerate(BASE.split()))
PASSAGE = prose(60)
#: Invented texts: copies, a near copy, a shared passage, no words, null, white space, accents, special strings, one long word.
TEXTS = [BASE, BASE, EDITED, f"{prose(80)} {PASSAGE} {prose(30)}", f"{prose(20)} {PASSAGE}\n{prose(90)}", "", None, " \n\t ", "Été 日本 😀 don't 10,5 <|endoftext|>", "a" * 3000, prose(9000), "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "en", None, None, "x") for k, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(docs, no_docs):
    found = by_id(near_duplicates.near_duplicates(docs))
    assert [found[k].component_id for k in range(len(TEXTS))] == [0, 0, 0, *range(3, len(TEXTS))]
    assert [found[k].n_shingles for k in (5, 6, 7, 11)] == [0, 0, 0, 1]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_equal_all_pairs_compared(spark):
    # made-up texts: chains of edits, so that some links lie just above the threshold and some just below; one row has no id
    texts = []
    for _ in range(6):
        words = prose(120).split()
        for _ in range(9):
            texts.append(" ".join(words))
            for place in RANDOM.choice(len(words), RANDOM.integers(1, 5), replace=False):
                words[place] = str(RANDOM.choice(WORDS))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 6 < len(set(component)) < len(texts)
    rows = [*enumerate(texts), (None, texts[0])]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame([(k, t, None, None, None, None) for k, t in rows], SCHEMA)))
    assert [found[k].component_id for k in range(len(texts))] == component
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert found[None].component_id is None and found[None].kept


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # invented rows: one repeated as it is, one id with two texts, copies without an id
    other, alone = prose(200), prose(200)
    rows = [(4, BASE), (4, BASE), (7, EDITED), (7, other), (9, alone), (9, alone), (None, BASE), (None, alone)]
    docs = spark.createDataFrame([(k, t, "en", None, None, "x") for k, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(4, BASE), (7, other), (9, alone)]


@pytest.mark.parametrize("block", [20_000, 0])
def test_repeated_passages_match_every_string(docs, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK_PHRASES", max(block, 2))
    texts = [(t or "").encode() for t in TEXTS]
    times = {}
    for t in texts:
        for k in range(len(t) - 199):
            times[t[k : k + 200]] = times.get(t[k : k + 200], 0) + 1
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    for k, t in enumerate(texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if times[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        assert (found[k].n_bytes, found[k].n_removed, found[k].kept_sha256) == (len(t), gone.sum(), hashlib.sha256(rest).hexdigest())


def test_strings_with_one_equal_hash_stay_apart(spark):
    # made-up bytes: the first eight differ, and the ones at 32 make up for it in a 64-bit xxHash with Spark's seed
    p1, p2, word = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 2**64

    def state(value):
        mixed = (42 + p1 + p2 + value * p2) % word
        return ((mixed << 31 | mixed >> 33) * p1) % word

    strings = [b"".join(n.to_bytes(8, "little") for n in (v, 0, 0, 0, -state(v) * pow(p2, -1, word) % word)) + bytes(160) for v in (1, 2)]
    rows = spark.createDataFrame([(1, k, 1, bytearray(s), 0, 0) for k, s in enumerate(strings)], "context long, phrase long, n long, data binary, low long, high long")
    assert rows.select(F.xxhash64("data")).distinct().count() == 1
    assert repeated_passages._by_hash(rows, 200).count() == 0
    assert repeated_passages._by_hash(rows.union(rows), 200).count() == 4


def test_cut_documents_keep_their_columns(docs, no_docs):
    cut = repeated_passages.without_repeated_passages(docs)
    assert cut.columns == docs.columns
    rows = by_id(cut)
    assert rows[6].text is None and rows[11].text == "one two" and rows[0].text == "" and rows[3].row == "x"
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_packing_is_gapless_and_whole(docs, no_docs):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_buffer(vocabulary)
    rows = packing.pack(docs, vocabulary).collect()
    for k, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own] == [r.ids_crc32 for r in own]
        assert sum(r.length for r in own) == len(ids)
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_plan_uses_every_piece_once():
    histogram = {4096: 3, 4000: 5, 96: 2, 50: 9, 2048: 7, 1: 4}
    used = {}
    for times, chosen in packing.plan(histogram):
        assert sum(chosen) <= 4096
        for length in chosen:
            used[length] = used.get(length, 0) + times
    assert used == histogram


@pytest.mark.parametrize(
    "histogram, sequences",
    [({1: 100_000}, 25), ({2: 50_000, 1: 3}, 25), ({4000: 2, 3: 5000, 1: 90_000}, 28)],
)
def test_thousands_of_tiny_pieces_share_sequences(histogram, sequences):
    plan = packing.plan(histogram)
    assert sum(times for times, _ in plan) == sequences == -(-sum(k * n for k, n in histogram.items()) // 4096)
    assert sum(times * sum(chosen) for times, chosen in plan) == sum(k * n for k, n in histogram.items())


def test_plans_are_never_worse_than_best_fit():
    draw = np.random.default_rng(5)
    for k in range(40):
        lengths = draw.integers(1 + 400 * (k % 4), 4097 if k % 2 else 2200, 400).tolist()
        spaces: list[int] = []  # plain best-fit decreasing, one piece at a time
        for length in sorted(lengths, reverse=True):
            fitting = [s for s in spaces if s >= length]
            if fitting:
                spaces.remove(min(fitting))
            spaces.append((min(fitting) if fitting else 4096) - length)
        histogram = dict(zip(*[a.tolist() for a in np.unique(lengths, return_counts=True)]))
        assert sum(times for times, _ in packing.best_fit(histogram)) == len(spaces)
        plan = packing.plan(histogram)
        assert sum(times for times, _ in plan) <= len(spaces)
        assert sorted(length for times, chosen in plan for length in chosen * times) == sorted(lengths)
        assert all(sum(chosen) <= 4096 for _, chosen in plan)


def test_token_files_round_trip(spark, docs, scratch):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_buffer(vocabulary)
    token_files.write_token_files(docs, vocabulary, f"{scratch}/files", 3)
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch}/files").collect()):
        ids = np.array([*whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_simple_8b_holds_any_width():
    lengths = RANDOM.integers(0, 1500, 60)
    ids = (RANDOM.integers(0, 2**32, lengths.sum(), dtype=np.uint64) >> RANDOM.integers(0, 32, lengths.sum(), dtype=np.uint64)).astype(np.uint32)
    words, block_words, blocks = token_files.pack(ids, lengths)
    block_ids = np.concatenate([np.minimum(512, n - 512 * np.arange(b)) for n, b in zip(lengths, blocks)])
    assert (token_files.unpack(words, block_words, block_ids) == ids).all()


def test_byte_level_tokens_equal_the_library(docs):
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=merge_replay.read_ranks(vocabulary), special_tokens={})
    for k, r in by_id(merge_replay.encode_and_decode(docs, vocabulary)).items():
        ids = library.encode_ordinary(TEXTS[k] or "")
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[k] or "").encode()).hexdigest()


def test_spliced_counts_equal_the_library(docs):
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    for k, r in by_id(token_counts.count_tokens(docs, vocabulary, chunk=500)).items():
        assert r.n_tokens == len(library.encode(TEXTS[k] or "")) and r.over_limit == (r.n_tokens > 4096)


def test_splicing_texts_with_few_or_odd_spaces():
    encoder = token_counts.model(tokenizer_file("piece_bpe_32k.model"))
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list(letters), 3000)) for letters in ["ab\n", "the \n\n", "in \t\r", "ab ", "é\n x", "abcdefgh", "\n", " "] for _ in range(5)]
    for text in [*texts, "x" * 2500 + " y z " + "x" * 700, prose(300).replace(" ", "\n")]:
        assert sum(token_counts.encode_spliced(encoder, text, 300, 20), []) == encoder.encode(text)


def test_long_texts_without_spaces_are_encoded_a_few_times_only(monkeypatch):
    encoder = token_counts.model(tokenizer_file("piece_bpe_32k.model"))
    encoded = []
    whole = token_counts._boundaries
    monkeypatch.setattr(token_counts, "_boundaries", lambda e, text: encoded.append(len(text)) or whole(e, text))
    for text in ["xy" * 20_000, "word\n" * 8_000]:
        encoded.clear()
        assert sum(map(len, token_counts.encode_spliced(encoder, text, 500))) == len(encoder.encode(text))
        assert sum(encoded) <= 3 * len(text)


def test_words_of_odd_texts_equal_the_library():
    vocabulary = tokenizer_file("word_bpe_49k.json")
    whole, words = Tokenizer.from_buffer(vocabulary), word_tokens.encoder(vocabulary)
    odd = ["İstanbul ΣΑΣ", "a\x1cb\xa0c", "It'S 007, ok!!", "<|ENDOFTEXT|> <|endoftext|>x", "é ́", "٠0"]
    assert [np.frombuffer(b, "<u4").tolist() for b in words.encode([t.encode() for t in odd])] == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_fingerprints_find_all_near_ones(docs):
    prints = fingerprints.fingerprints(docs, ["doc_id"])
    found = {k: int(r.fingerprint, 16) for k, r in by_id(prints).items()}
    assert found[0] == found[1] and found[5] == found[6] and len(found) == len(TEXTS)
    pairs = {(int(r.query, 16), int(r.fingerprint, 16)) for r in fingerprints.near_fingerprints(prints, prints).collect()}
    values = set(found.values())
    assert pairs == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= fingerprints.RADIUS}


def test_quality_rejects_symbols_and_short_texts(spark):
    rows = [(k, prose(200), "en", "s", None, "x") for k in range(60)]
    rows += [(100, " ".join(w + "$$$" for w in prose(200).split()), "en", "s", None, "x"), (101, "short", "en", "s", None, "x"), (102, None, None, None, None, None)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(60))
    assert quality.text_counts("a b c a b c\na b\n\na b") == (10, 10, 0, 1, 8)
    assert quality.assess(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_sources_are_judged_by_their_own_documents(spark):
    # made-up texts: one source of the language writes with far longer words than the other
    long_words = lambda: " ".join(a + b + c for a, b, c in zip(*(prose(150).split() for _ in range(3))))
    rows = [(k, prose(150), "en", "plain", None, "x") for k in range(190)] + [(1000 + k, long_words(), "en", "terms", None, "x") for k in range(50)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {r[0] for r in rows}


def test_factorization_machine_learns_an_interaction():
    texts = [[0], [1], [0, 1], []] * 50  # only both terms together have the label
    rows = np.repeat(np.arange(200), [len(t) for t in texts])
    bias, weights, factors = toxicity.fit(rows, np.array([p for t in texts for p in t]), np.array([0.0, 0, 1, 0] * 50), 2)
    machine = toxicity.FactorizationMachine({10: 0, 11: 1}, bias, weights, factors)
    alone, other, both, none = machine.score([{10}, {11}, {10, 11}, {12}])
    assert both > 0.7 and max(alone, other, none) < 0.5


def test_penalties_are_those_with_the_least_loss_on_texts_set_aside(monkeypatch):
    # made-up terms: the first has the label, the others are noise; a penalty that forbids any weight loses
    draw = np.random.default_rng(2)
    labels = (np.arange(400) % 3 == 0).astype(float)
    texts = [[0] * bool(y) + (1 + draw.choice(30, 3, replace=False)).tolist() for y in labels]
    monkeypatch.setattr(toxicity, "PENALTIES", ((100.0, 100.0), (1e-4, 1e-2)))
    assert toxicity.choose_penalties(texts, labels, 31) == (1e-4, 1e-2)
    assert toxicity.choose_penalties(texts[:3], np.zeros(3), 31) == (1e-4, 1e-2)


def test_toxicity_and_language_on_held_out_rows(spark):
    # made-up words stand for two languages and for insults
    own = lambda k: " ".join(w + ("ung" if k % 2 else "ing") for w in prose(30).split())
    rows = [(k, f"{own(k)} {'grumblor' if k % 5 == 0 else ''}", "de" if k % 2 else "en", None, None, None) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None), (901, "123 ! ½ ²", None, None, None, None)], SCHEMA)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scored = by_id(docs.select("doc_id", toxicity.scorer(toxicity.train(docs, labels))("text").alias("score")))
    assert all((scored[k].score > 0.7) == (k % 5 == 0) for k in range(200, 300))
    assert scored[900].score < 0.5
    identify = language.identifier(spark, language.train(docs.where("doc_id < 200")))
    named = by_id(docs.select("doc_id", identify("text").alias("p")).select("doc_id", "p.*"))
    assert all(named[k].lang_pred == ("de" if k % 2 else "en") for k in range(200, 300))
    assert named[900].lang_pred == named[901].lang_pred == "und"


def test_parities_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(5)
    for size, changed in ((0, 3), (40, 0), (40, 10), (900, 300), (9000, 4000)):
        both = rng.integers(0, 2**63, size, dtype=np.uint64)
        a, b = (np.unique(np.concatenate([both, rng.integers(0, 2**63, changed, dtype=np.uint64)])) for _ in range(2))
        bits = near_duplicates._parities(a) ^ near_duplicates._parities(b)
        least = int(np.unpackbits(bits.view(np.uint8)).sum())
        assert least <= len(np.setxor1d(a, b))
        assert least > 0 or changed == 0


def test_few_links_are_written_in_few_files(spark, many_partitions):
    folder = checkpoint_dir(spark).removeprefix("file://")
    written = lambda: sum(name.startswith("part-") for _, _, names in os.walk(folder) for name in names)
    links = materialize(spark.createDataFrame([(k, k + 1) for k in range(1, 9)] + [(20, 21), (30, 30)], "a long, b long"))
    before = written()
    found = connected_components(links)
    # three rounds or more, each written twice; 16 files each time if shuffle partitions decided
    assert written() - before < 32
    assert {(r.node, r.component) for r in found.collect()} == {(k, 1) for k in range(1, 10)} | {(20, 20), (21, 20)}
