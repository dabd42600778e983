"""Tokenizer alignment against one that compares every token with every other, on texts
made up for the test."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from pitwall.llm import alignment
from pitwall.llm.tokens import load_encoding

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "a", "a ", "  a  b ", "Füße très 中文 🙂🙃 \x1c ٣ it's  ok\r\n\tif (x) {\r\n", "changed ▁ by a tokenizer", "<|endoftext|> <s>x</s> <0x0A>",
    "the cat sat on the mat; the cat sat.", "the cat sat on the mat; the cat sat.", "x" * 5000, "\n\n  \n a b   ć 漢字かな交じり文 ﬁ", "Ἀρχιμήδης " * 50,
]


def brute_force(texts):
    a_model = tokenizers.Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    bytes_of = load_encoding(PATHS[0]).decode_single_token_bytes
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    found, held = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        names = [b_model.id_to_piece(i) for i in b]
        sizes = [[len(bytes_of(i)) for i in a], [1 if b_model.is_byte(i) else len(n.replace("▁", " ").encode()) for i, n in zip(b, names)]]
        joined = b"".join(bytes([int(n[3:5], 16)]) if b_model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names))
        if not text or joined != (" " + text).encode():
            a, b, sizes = [], [], [[], []]
        a_end, b_end = (np.cumsum(s).astype(int).tolist() for s in sizes)
        links = [(i, j) for i, x, m in zip(a, a_end, sizes[0]) for j, y, n in zip(b, b_end, sizes[1]) if x - m < y and y - n < x]
        groups, before = [], 0
        for cut in sorted(set(a_end) & set(b_end)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if before < e <= cut) for ids, ends in ((a, a_end), (b, b_end))))
            before = cut
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
        held.update(set(links))
    best = defaultdict(int)
    for (i, _), count in held.items():
        best[i] = max(best[i], count)
    return [(a, b, g, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), groups) for a, b, g, links, groups in found]


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SHARE_BYTES", 200)
    monkeypatch.setattr(alignment, "_AT_ONCE", 5)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, share int")
    result = alignment.align_tokenizers(docs.repartition(3), *PATHS).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in result] == brute_force(TEXTS)
    assert alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([("x", "one two")] * 3, "name string, body string")
    rows = alignment.align_tokenizers(docs, *PATHS, id_col="name", text_col="body").collect()
    assert [(r.name, r.n_links, r.count_sum) for r in rows] == [("x", 2, 6)] * 3


def test_digests_of_the_documents_table(spark, small_dir):
    rows = alignment.alignment_digests(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    assert all(len(r.groups_sha256) == 64 and r.n_groups <= min(r.n_a, r.n_b) for r in rows if r.n_a)
    assert sum(r.n_a > 0 for r in rows) > 0.9 * len(rows)
