"""Vector and archive operators against plain Python on rows made up for the tests."""

import hashlib
import io
import zipfile

import numpy as np
import pytest
from conftest import data_dir

import corpus_pipeline
from pitwall.llm import components, vectors, warc, zip_directory


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 150)] + [(7, 7), (200, 200), (101, 100), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {200: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = list(rng.normal(size=(300, 16)))
    for spread in (0.05, 0.12, 0.2):
        centre = rng.normal(size=16)
        rows += [centre + rng.normal(size=16) * spread for _ in range(90)]
    rows += [rows[0] * 3, rows[0] * 1e200, rows[1]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, []]
    data = [(i, [float(x) for x in r], i % 3, 7) for i, r in enumerate(rows)] + [(1000 + i, r, 0, 7) for i, r in enumerate(odd)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, id int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    unit = np.array([r / np.abs(r).max() for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(links, group, len(rows)).min(1))
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(rows))] == [
        (int(n), int(g), bool(g == i)) for i, (n, g) in enumerate(zip(links.sum(1), group, strict=True))]
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))
    assert vectors.near_duplicate_vectors(table.filter("false")).count() == 0


def test_separate_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(8)
    single, hot = rng.normal(size=(12_000, 64)), rng.normal(size=64) + 0.02 * rng.normal(size=(6_000, 64))
    twins = single[:600] + 0.4 * rng.normal(size=(600, 64))
    rows = np.concatenate((single, hot, twins))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    units = vectors.unit_vectors(table, "vec_id", "embedding")
    truth, enough = vectors._audited_links(units, 0.9)
    of = {r.id: r["count"] for r in truth.groupBy("id").count().collect()}
    assert enough and sum(n <= vectors.SMALL_GROUP for n in of.values()) >= vectors.AUDIT_LINKED
    group = {r.vec_id: r.component_id for r in vectors.near_duplicate_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = np.flatnonzero((unit[:600] * unit[18_000:]).sum(1) >= 0.9)
    assert len(linked) > 300 and np.mean([group[i] == group[18_000 + i] for i in linked.tolist()]) >= 0.99
    monkeypatch.setattr(vectors, "_recall", lambda *_: 0.5)
    monkeypatch.setattr(vectors, "MOST_ROUNDS", 2)
    with pytest.raises(RuntimeError):
        vectors.near_duplicate_vectors(table.limit(50))


def test_archives_give_back_every_page(spark, tmp_path):
    long, short = "<p>" + "long text é " * 100, "<p>short"
    pages = [(1, "http://a.test/ü x", long, "c"), (2, None, long, "c"), (3, "http://b.test\n", short, "c"), (4, "u", short, "c"),
             (5, "u", None, "c"), (6, "u", "", "c"), (7, "u", long, "c"), (8, "u", "y" * 300_000, "c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload_digest string")
    archives = warc.write_archives(table, str(tmp_path / "archives"), archive_bytes=600)
    rows = {int(r.id): r for r in warc.read_archives(archives).collect()}
    assert archives.count() > 1 and len(rows) == len(pages)
    for number, _, html, _ in pages:
        row, payload = rows[number], (html or "").encode()
        revisit = number in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", "7") if revisit else ("response", None))
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert revisit or bytes(row.payload) == payload
    assert warc.read_archives(warc.write_archives(table.filter("false"), str(tmp_path / "none"))).count() == 0


def test_zip_directories_with_and_without_zip64():
    for wide in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            with archive.open("é/data.bin", "w", force_zip64=wide) as member:
                member.write(b"stored bytes")
            archive.writestr("packed.txt", "a" * 1000, zipfile.ZIP_DEFLATED)
            archive.comment = b"a comment"
        members = zip_directory.read_directory(file, len(file.getvalue()))
        assert [(m.name, m.stored) for m in members] == [("é/data.bin", True), ("packed.txt", False)]
        file.seek(zip_directory.data_offset(file, members[0]))
        assert file.read(members[0].size) == b"stored bytes"
    with pytest.raises(ValueError):
        zip_directory.read_directory(io.BytesIO(b"no archive" * 9), 90)


def test_zip64_fields_are_read_where_the_short_ones_overflow(monkeypatch):
    # A low limit makes zipfile write ZIP64 records for small members, too.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name in ("a", "b", "c"):
            archive.writestr(name, name * 50)
    members = zip_directory.read_directory(file, len(file.getvalue()))
    for member in members:
        file.seek(zip_directory.data_offset(file, member))
        assert file.read(member.size) == member.name.encode() * 50


def test_pipeline_stages_keep_the_columns_and_most_documents(spark, tmp_path):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.select("doc_id").distinct().count())
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
