"""Text operators against plain Python on small texts made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from conftest import data_dir

from pitwall.llm import bpe, fingerprints, langid, packing, passages, simhash, substrings, suffix_sort, toxicity
from pitwall.llm.tokens import load_encoding, split_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS, JSON = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/byte_bpe_50k.json"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))


PASSAGE = prose(99, 60)
ODD_TEXTS = [
    None, "", "   \n\t", "one", "two words", "a b c", prose(1, 30), prose(1, 30), prose(2, 4000) + " " + PASSAGE,
    PASSAGE + " " + prose(3, 50), "x" * 700, "ab" * 300, "Füße très 中文 🙂 \x1c ٣ <|endoftext|> it's  ok " * 9,
    prose(4, 40) + " " + prose(1, 30) + ".", "!!! ??? ...", None,
]


def table(spark, texts):
    """Documents with columns named like those that operators add themselves."""
    rows = [(i, t, i, "clash", f"src{i % 2}", "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, fingerprint string, spans string, lang string")


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def brute_force_removal(texts, length=substrings.LENGTH):
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            piece = data[start:start + length]
            gone[start:start + length] |= piece in seen
            seen.add(piece)
        found.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()),
                      int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return found


def test_repeated_bytes_equal_brute_force(spark, odd, none):
    spans = {r.id: r.spans for r in substrings.repeated_spans(odd).collect()}
    got = [substrings.kept_bytes(t, spans.get(i)) for i, t in enumerate(ODD_TEXTS)]
    assert got == brute_force_removal(ODD_TEXTS)
    assert sum(n for _, n, _ in got) > 800
    assert substrings.repeated_spans(none).count() == 0


def test_removal_keeps_other_columns_and_whole_characters(odd):
    kept = substrings.without_repeats(odd)
    assert kept.columns == odd.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].text is None and rows[7].text == ""
    assert {r.fingerprint for r in rows.values()} == {"clash"}


def test_suffix_ranks_equal_plain_sorting():
    rng = np.random.default_rng(0)
    for turn in range(60):
        data = rng.integers(97, 97 + 1 + turn % 3, 400).astype(np.uint8)
        data[200:] = data[:200]
        starts, depth = rng.permutation(300), int(rng.choice([5, 24, 30, 100]))
        groups = rng.integers(0, 3, 300) * 7
        keys = [(int(g), data[s:s + depth].tobytes()) for s, g in zip(starts, groups, strict=True)]
        first = {}
        for place, key in enumerate(sorted(keys)):
            first.setdefault(key, place)
        assert suffix_sort.sort_suffixes(data, starts, groups, depth).tolist() == [first[k] for k in keys]


def test_simhash_groups_equal_brute_force(spark, odd, none):
    near = [prose(5, 300), prose(5, 300) + " end", *ODD_TEXTS] + [prose(s, 3) for s in range(40)]
    rows = simhash.near_duplicate_groups(table(spark, near)).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicate_groups(none).count() == 0
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} >= {0, 3, 4, 6} and kept.filter("doc_id = 7").count() == 0


def test_simhash_links_find_every_close_pair(spark):
    rng = random.Random(3)
    centre = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centre for _ in range(12)} | set(centre)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()
    neighbours = {v: {v} for v in signed.values()}
    for row in links:
        assert ((row.a ^ row.b) & (1 << 64) - 1).bit_count() <= 2
        neighbours[row.a].add(row.b)
        neighbours[row.b].add(row.a)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                assert neighbours[signed[a]] & neighbours[signed[b]]
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.range(1).withColumnRenamed("id", "fingerprint"), 4)


def test_simhash_links_at_one_bit_join_whole_chains(spark):
    # Each value differs from the next in one bit, and the smallest are at the ends.
    chain = [0b0001, 0b1001, 0b1011, 0b0011 | 1 << 3 | 1 << 6, 0b0011 | 1 << 6]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in chain], "fingerprint long"), 1).collect()
    assert {frozenset(r) for r in links} == {frozenset(p) for p in zip(chain, chain[1:])}


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (1, prose(5, 90)), (None, prose(6, 90)), (None, prose(6, 90)), (None, PASSAGE), (2, prose(5, 90))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, PASSAGE), (1, prose(5, 90)), (0, prose(6, 90))])


def test_packing_is_gapless_and_tight(spark, odd, none):
    rows = packing.pack_pieces(packing.tokenized_pieces(odd, JSON, with_ids=True)).collect()
    reference = tokenizers.Tokenizer.from_file(JSON)
    for number, text in enumerate(ODD_TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        assert [i for r in own for i in r.input_ids] == ids
        assert all(r.length == 2048 for r in own[1:]) and [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))] and sum(n for _, n in placed) <= 2048
    assert packing.pack_pieces(packing.tokenized_pieces(none, JSON)).count() == 0


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    assert len(packing.pack(lengths, 10)) == 3
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(0, 80))]
        start = packing.best_fit(lengths, 100)
        bins = packing.local_search([list(b) for b in start], lengths, 100)
        assert sorted(p for b in bins for p in b) == list(range(len(lengths)))
        assert all(sum(lengths[p] for p in b) <= 100 for b in bins) and len(bins) <= len(start)


def test_passages_survive_edits_and_name_an_earlier_holder(spark, odd, none):
    words = PASSAGE.split()
    words[20:22] = ["edited"]
    texts = [*ODD_TEXTS, prose(6, 80) + " " + " ".join(words), prose(7, 200)]
    found = {(r.id, r.source): r for r in passages.shared_passages(table(spark, texts)).collect()}
    edited = found[(len(ODD_TEXTS), 8)]
    assert edited.end - edited.start >= 50 and 0.9 < edited.similarity < 1
    assert (9, 8) in found and not any(i == len(texts) - 1 for i, _ in found)
    assert passages.shared_passages(none).count() == 0


def test_any_eleven_equal_words_share_a_seed():
    for i in range(200):
        shared = " ".join(f"{w}{i}" for w in prose(i, 11).split())
        a, b = (set(passages.seeds_of(f"{prose(s + i, 40)} {shared} {prose(s - i, 40)}")[0].tolist()) for s in (1000, 5000))
        assert a & b & set(passages.seeds_of(shared)[0].tolist())


def test_a_passage_is_found_at_each_place_of_a_document(spark):
    run = " ".join(["again"] * 3000)
    texts = [PASSAGE, " ".join([prose(11, 90), PASSAGE, prose(12, 70), PASSAGE, prose(13, 20)]), prose(14, 9) + " " + run, run]
    found = sorted((r.id, r.start, r.end, r.source) for r in passages.shared_passages(table(spark, texts)).collect())
    assert found[:2] == [(1, 90, 150, 0), (1, 220, 280, 0)]
    assert [(i, s) for i, _, _, s in found[2:]] == [(3, 2)] and found[2][2] - found[2][1] > 2900


def test_a_passage_whose_halves_stand_in_earlier_documents(spark):
    words = PASSAGE.split()[:50]
    halves = [prose(21, 30) + " " + " ".join(words[:25]), " ".join(words[25:]) + " " + prose(22, 30)]
    docs = table(spark, [*halves, *(f"{prose(s, 60)} {' '.join(words)} {prose(s + 9, 60)}" for s in (23, 24, 25))])
    for parts in (1, 5):
        found = {(r.id, r.start, r.end, r.source) for r in passages.shared_passages(docs.repartition(parts, "doc_id")).collect()}
        assert found == {(3, 60, 110, 2), (4, 60, 110, 2)}


@pytest.mark.parametrize(("words", "edits"), [(50, 5), (60, 9)])
def test_edited_passages_are_found(spark, words, edits):
    rng, rows = random.Random(words), []
    text = lambda n: [f"w{rng.randrange(30_000)}" for _ in range(n)]
    for i in range(0, 1000, 2):
        passage = text(words)
        rows.append((i, " ".join(text(60) + passage + text(60))))
        for place in rng.sample(range(words), edits):
            passage[place] = "edited"
        rows.append((i + 1, " ".join(text(40) + passage + text(60))))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Nothing but the passage itself belongs together.
    assert all(r.id == r.source + 1 and r.start >= 38 and r.end <= 42 + words for r in found)
    assert len({r.id for r in found}) >= 0.9 * 500


def test_long_texts_align_in_proportion_to_their_length():
    same = ["again"] * 1_000_000
    assert passages.align(same, 500, 900_000, same, 500, 900_000) == (0, 1_000_000, 0, 1_000_000, 1.0)
    rng = random.Random(8)
    text = [f"w{rng.randrange(30_000)}" for _ in range(20_000)]
    shorter = [w for w in text if rng.random() > 0.1]
    assert passages.aligned_words(text, shorter) == len(shorter)


def test_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert passages.common_words(a, b) == table[-1][-1]


def test_fingerprint_likeness_estimates_generalised_jaccard(spark):
    pairs = [(prose(s, 200), prose(s, 100 + s) + " " + prose(s + 50, 80)) for s in range(40)] + [("", ""), (None, "a"), ("one", "one")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint("a").alias("of_a"), fingerprints.fingerprint("b").alias("of_b"))
    rows = rows.withColumn("near", fingerprints.likeness(rows.of_a, rows.of_b)).collect()
    errors = []
    for row in rows:
        a, b = (dict(zip(*(x.tolist() for x in fingerprints.weighted_terms(t or "")), strict=True)) for t in (row.a, row.b))
        both = [(a.get(k, 0), b.get(k, 0)) for k in a.keys() | b.keys()]
        errors.append(row.near - (sum(map(min, both)) / sum(map(max, both)) if both else 1))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25


def test_ids_equal_direct_encoding_and_decode_to_the_text(odd, none):
    encoding = load_encoding(RANKS)
    rows = bpe.encode_documents(odd, RANKS).withColumn("back", bpe.decoded("input_ids", RANKS)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.input_ids == encoding.encode_ordinary(text) and bytes(row.back) == text.encode()
    assert bpe.encode_documents(none, RANKS).count() == 0


def test_split_words_agrees_with_the_tokenizer():
    encoding, rng = load_encoding(RANKS), random.Random(4)
    signs = list("  \n\t'stmdrevlAZ09é½\x1c\x1d\x85\xa0") + ["　", " ", "中", "٣", "🙂", "́"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 12)))
        words = split_words(text)
        assert "".join(words) == text
        assert [i for w in words for i in encoding.encode_ordinary(w)] == encoding.encode_ordinary(text)


def test_languages_of_unseen_documents(spark, odd, none):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = langid.document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    models = langid.train(docs)
    found = {r.doc_id: r for r in langid.identify(odd, models).collect()}
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (0, 1, 2, 14))
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].lang_pred in models.languages
    assert langid.identify(none, models).count() == 0
    assert {r.lang_pred for r in langid.identify(odd, langid.train(none)).collect()} == {"und"}


def test_small_models_reject_other_languages_and_keep_their_own(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    models = langid.train(docs, max_ngrams=2000)
    assert all(len(keys) <= 2000 for m in models.models for keys, _ in m.grams)
    kept = langid.keep_identified(docs, models)
    assert kept.columns == docs.columns and kept.count() > 0.98 * docs.count()
    foreign = ["Η γλώσσα αυτή δεν υπάρχει στα κείμενα. " * 5, "Ten tekst jest napisany w innym języku. " * 5, "bcdfg hjklm npqrs tvwxz " * 20]
    assert langid.keep_identified(table(spark, foreign), models).count() == 0


def test_kneser_ney_models_equal_plain_counting(spark, none):
    words = ["abra cadabra abracadabra", "bar", "कि की रद्द", "\u0e17\u0e35\u0e48"]
    docs = table(spark, words)
    model, small = (langid.train(docs, max_ngrams=n).models[0] for n in (10**6, 9))
    counts = dict(zip(*(x.tolist() for x in np.unique(langid.character_keys(words)[0], return_counts=True)), strict=True))
    for size in range(langid.ORDER, 0, -1):
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        totals = Counter()
        for key, n in counts.items():
            totals[key >> 16] += n
        shares = {key: pytest.approx((n - discount) / totals[key >> 16]) for key, n in counts.items()}
        keys, share = model.grams[size - 1]
        assert dict(zip(keys.tolist(), share.tolist(), strict=True)) == shares
        # A model with little room stores fewer n-grams, with the same shares.
        keys, share = small.grams[size - 1]
        assert 0 < len(keys) < len(shares) and all(shares[k] == v for k, v in zip(keys.tolist(), share.tolist(), strict=True))
        counts = Counter(key & (1 << 16 * (size - 1)) - 1 for key in counts)
    symbols = model.grams[0][0]
    for some in (model, small):
        for context in model.contexts[-1][0] << np.uint64(16):
            unseen = some.probabilities(np.array([context | np.uint64(0x7777)]))[0]
            missing = some.symbols - len(symbols)
            assert some.probabilities(context | symbols).sum() + missing * unseen == pytest.approx(1)
    assert langid.character_keys(["कि"])[1].tolist() == [0, 3]
    with pytest.raises(ValueError, match="no document"):
        langid.keep_identified(docs, langid.train(none))
    assert langid.keep_identified(none, langid.train(none)).count() == 0


def test_toxic_documents_of_unseen_labels(spark, odd, none):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.85
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.06
    untaught = toxicity.train(odd, labels.filter("false"))
    assert {round(r.score, 6) for r in toxicity.score(odd, untaught).collect()} == {0.0}
    assert toxicity.score(none, untaught).count() == 0 and toxicity.keep_clean(odd, untaught).count() == len(ODD_TEXTS)


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text == PASSAGE, r.text == "") for r in substrings.without_repeats(docs).collect())
    assert kept == [(0, True, False), (1, True, False), (1, True, False), (2, False, True)]
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).collect()] == [1] * 4
    assert {(r.id, r.source) for r in passages.shared_passages(docs).collect()} == {(2, 1)}
    assert bpe.encode_documents(docs, RANKS).count() == 4
    assert packing.pack_pieces(packing.tokenized_pieces(docs, JSON)).count() == 4


def test_texts_of_one_id_may_differ_in_length(spark):
    """The shorter text has no room for the other's repeated passage."""
    texts = [(1, "x" * 300 + PASSAGE), (1, "short"), (2, "y" * 300 + PASSAGE)]  # made up for this test
    kept = substrings.without_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert len(kept.collect()) == 3


def test_groups_that_span_batches_are_sorted_whole(monkeypatch):
    rng = np.random.default_rng(1)
    segments = [bytes(rng.integers(97, 123, 130, np.uint8)) for _ in range(6)]
    rows = pa.record_batch([pa.array(np.repeat([1, 2, 3], 12)), pa.array(range(36)), pa.array([0] * 36, pa.int32()),
                            pa.array([segments[2 * (i // 12) + i % 2] for i in range(36)])], names=["meeting", "id", "start", "segment"])
    monkeypatch.setattr(substrings, "_SORT_BYTES", 500)
    found = list(substrings._sort(rows.slice(at, 5) for at in range(0, 36, 5)))
    assert len(found) == 3
    assert sorted(i for b in found for i in b.column("id").to_pylist()) == [i for i in range(36) if i % 12 > 1]


def test_digest_queries_cover_the_table(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for row in bpe.encoding_digests(spark, folder).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
    ordered = [texts[i].decode() for i in sorted(texts)]
    expected = [(hashlib.sha256(k).hexdigest(), n, s) for k, n, s in brute_force_removal(ordered)]
    got = substrings.repetition_digests(spark, folder).orderBy("doc_id").collect()
    assert [(r.kept_sha256, r.n_removed, r.n_spans) for r in got] == expected
