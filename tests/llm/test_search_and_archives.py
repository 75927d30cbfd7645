"""Vector searches against brute force, archives as round trips, and the whole pipeline."""

from __future__ import annotations

import base64
import glob
import hashlib
from math import floor

import numpy as np
import zstandard

import corpus_pipeline
from llm import inner_product, neighbours, warc


def vectors(spark, count=3000, hot=600):
    """Clustered vectors, many equal ones, and some that take no part."""
    rng = np.random.default_rng(3)
    values = rng.standard_normal((40, 16))[rng.integers(0, 40, count)] + rng.standard_normal((count, 16)) * 0.4
    values[100 : 100 + hot] = values[100]
    values = (values / 5).astype(np.float32)
    rows = [(i, [float(x) for x in v], 0.5, 1) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(count + i, v, 0.5, 1) for i, v in enumerate(odd)]
    return values.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double, rank int")


def test_neighbours_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 100)
    monkeypatch.setattr(neighbours, "PART", 150)
    values, table = vectors(spark)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    found = {}
    for r in neighbours.nearest(table).collect():
        found.setdefault(r.query_id, {})[r.rank] = r
    hits = 0
    for query in range(0, 3000, 50):
        cosines = np.round(units @ units[query], 12)
        wanted = [i for i in np.lexsort((np.arange(3000), -cosines)) if i != query][:5]
        own = [found[query][rank] for rank in range(1, 6)]
        hits += len({r.vec_id for r in own} & set(wanted))
        assert all(abs(r.score - units[query] @ units[r.vec_id]) < 1e-12 for r in own)
        if 100 <= query < 700:
            assert [r.vec_id for r in own] == wanted
    assert hits >= 0.9 * 5 * 60
    assert neighbours.nearest(table.limit(0)).count() == 0 and neighbours.nearest(table.where("vec_id = 50")).count() == 0


def test_neighbours_of_one_direction_and_many_lengths_come_in_order_of_their_ids(spark):
    rows = [(i, [2.0 ** (i * 7 % 20), 3 * 2.0 ** (i * 7 % 20)]) for i in range(20)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(n, n) for n in range(1, 6)]


def test_products_of_large_components_and_other_lengths(spark):
    for scale in (1.0, 1e4, 3e6, 1e7):
        rows = [(i, [scale * ((i + 1) * 7 % 11) + 0.3, -0.01 * i]) for i in range(0, 150, 3)]
        table = spark.createDataFrame([*rows, (50_000, [1.0]), (50_001, [2.0])], "vec_id long, embedding array<double>")
        whole = {i: [floor(256 * x) for x in v] for i, v in rows}
        found = inner_product.highest(table).collect()
        score = {i: min(sum(a * b for a, b in zip(whole[0], v)), 2**63 - 1) for i, v in whole.items() if i}
        best = sorted(score, key=lambda i: (-score[i], i))[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == 0) == [(n, i, score[i]) for n, i in enumerate(best, 1)]
        assert [(r.vec_id, r.score) for r in found if r.query_id == 50_000] == [(50_001, 256 * 512)]


def test_isolated_vectors_find_their_neighbours_beside_tight_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 12)  # four directions, as with a million vectors
    rng = np.random.default_rng(5)
    values = rng.standard_normal((40, 16))[rng.integers(0, 40, 3000)] + rng.standard_normal((3000, 16)) * 0.01
    alone = np.arange(0, 3000, 50)[::3]
    values[np.concatenate([alone + i for i in range(8)])] = rng.standard_normal((8 * len(alone), 16))
    values = values.astype(np.float32).astype(float)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 60 and all(len(own) == 5 for own in found.values())
    hits = sum(len(found[q] & set(np.argsort(-(units @ units[q]))[:6].tolist())) for q in alone.tolist())
    assert hits >= 0.85 * 5 * len(alone)


def test_highest_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK", 700)
    monkeypatch.setattr(inner_product, "QUERY_BLOCK", 25)
    values, table = vectors(spark)
    whole = np.floor(256 * values).astype(int)
    rows = inner_product.highest(table).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in rows}
    for query in range(0, 3000, 50):
        scores = whole @ whole[query]
        wanted = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, scores[i]) for i in wanted]
    assert inner_product.highest(table.limit(0)).count() == 0


def test_archives_give_back_all_pages(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "long " * 40_000, "\r\n\r\nWARC/1.1\r\n"] + [f"<html>page {i % 50} of a site</html>" for i in range(400)]
    pages = [(i, None if i % 7 == 0 else f"http://example.org/{i}\n x", t, "revisit") for i, t in enumerate(html)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, record_type string"), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    last = {t or "": i for i, t in enumerate(html)}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), found[i]
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[text or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", last[text or ""], None)
    for path in glob.glob(f"{folder}/part-*"):
        content = open(path, "rb").read()
        assert content[:4] == b"\x5d\x2a\x4d\x18"  # a dictionary comes first, and every frame can be read by itself
        size = int.from_bytes(content[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size])).decompressobj()
        frames = content[8 + size :].removeprefix(warc.SEPARATOR.encode())
        assert reader.decompress(frames).endswith(b"\r\n\r\n") and reader.unused_data.startswith(warc.SEPARATOR.encode())
    warc.write_archives(spark.createDataFrame(pages[:0], "page_id long, url string, html string, record_type string"), folder + "2")
    assert warc.read_archives(spark, folder + "2").count() == 0


def test_pipeline_keeps_its_promises(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, sf0001)
        assert after.columns == docs.columns
        after = after.checkpoint()
        assert 0 < after.count() <= before.count() and after.exceptAll(before).count() == 0, name
        before = after
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.count() > 0 and tokens.where("size(ids) <> n_tokens").count() == 0


def test_pipeline_takes_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
    assert docs.count() == 0
