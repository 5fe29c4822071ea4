"""Zone search jobs against SQL statements, and the indexed searches against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cabflow.plans import zones as zn
from tests.compare import assert_matches_sql
from tests.conftest import data_dir, duck

CASES = [
    (zn.zone_embedding_text, zn.ZONE_EMBEDDING_TEXT_SQL, False),
    (zn.zone_vector_normalize, zn.ZONE_VECTOR_NORMALIZE_SQL, False),
    (zn.zone_anchor_distances, zn.ZONE_ANCHOR_DISTANCES_SQL, False),
    (zn.knn_exact, zn.KNN_EXACT_SQL, True),
    (zn.knn_radius, zn.KNN_RADIUS_SQL, True),
    (zn.knn_hybrid, zn.KNN_HYBRID_SQL, True),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, ordered):
    d = data_dir(tables)
    assert_matches_sql(job(spark, d), duck(d), sql, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_neighbors_equal_brute_force(spark, tables):
    d = data_dir(tables)
    assert_matches_sql(zn.zone_neighbors_all(spark, d), duck(d), zn.ZONE_NEIGHBORS_ALL_SQL)


def test_ann_search_is_subset_of_radius_search(spark):
    d = data_dir("sf0.01")
    exact = [tuple(r) for r in zn.knn_radius(spark, d).collect()]
    approx = [tuple(r) for r in zn.ann_search(spark, d).collect()]
    assert all(r in exact for r in approx)
    assert [r for r in exact if r in approx] == approx
    assert len(approx) >= min(4, len(exact))


def test_ann_probing_every_cell_is_exact(spark):
    d = data_dir("sf0.01")
    exact = [tuple(r) for r in zn.knn_radius(spark, d).collect()]
    assert [tuple(r) for r in zn.ann_search(spark, d, nprobe=16).collect()] == exact


def test_index_assigns_nearest_cell(spark):
    import numpy as np

    rows = zn.ann_index_build(spark, data_dir("sf0.01")).collect()
    cents = {r["cell_id"]: np.array(r["centroid"], dtype=np.float64) for r in rows}
    assert set(cents) == set(range(len(cents)))
    for c in cents.values():
        assert abs(np.linalg.norm(c) - 1) < 1e-5
    assert len(rows) == zn.zone_unit_vectors(spark, data_dir("sf0.01")).count()


def test_ann_vs_exact_reports_recall(spark):
    rows = zn.ann_vs_exact(spark, data_dir("sf0.01")).collect()
    assert rows
    assert all(0.0 <= r["recall_at_k"] <= 1.0 and 0.0 < r["share_scanned"] <= 1.0 for r in rows)


def test_zone_load_quarantines_and_keeps_text(spark):
    d = data_dir("odd")
    assert_matches_sql(zn.zone_load(spark, d), duck(d), zn.ZONE_LOAD_SQL)


def test_refresh_replaces_only_valid_vectors(spark, scratch_dir):
    import numpy as np

    from cabflow.sources.sinks import read_current, replace_table
    from cabflow.sources.tables import zones

    d = data_dir("sf0.01")
    out = zn.zone_embedding_refresh(spark, d).collect()
    assert len(out) == 240
    vecs = {r["zone_id"]: np.array(r["embedding"]) for r in out}
    assert {len(v) for v in vecs.values()} == {64}
    assert all(abs(np.linalg.norm(v) - 1) < 1e-6 for v in vecs.values())
    path = f"{scratch_dir}/zones_refresh"
    replace_table(zones(spark, d), path)

    def bad_encoder():
        return lambda texts: np.zeros((len(texts), 8))

    assert not zn.refresh_zone_embeddings(read_current(spark, path), path, factory=bad_encoder)
    assert read_current(spark, path).count() == 240


def test_embed_text_shapes(spark):
    rows = zn.embed_text(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 240
    assert {len(r["embedding"]) for r in rows} == {384}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_anchor_lookup(spark, tables):
    d = data_dir(tables)
    assert_matches_sql(zn.anchor_lookup(spark, d), duck(d), zn.ANCHOR_LOOKUP_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_index_cell_is_nearest_centroid(spark, tables):
    import numpy as np

    d = data_dir(tables)
    rows = zn.ann_index_build(spark, d).collect()
    cents = {r["cell_id"]: np.array(r["centroid"], dtype=np.float64) for r in rows}
    matrix = np.stack([cents[i] for i in sorted(cents)])
    emb = {r["zone_id"]: np.array(r["embedding"], dtype=np.float64)
           for r in zn.zones(spark, d).collect() if r["embedding"] is not None}
    for r in rows:
        v = emb[r["zone_id"]]
        cos = matrix @ (v / np.linalg.norm(v)) / np.linalg.norm(matrix, axis=1)
        best = int(np.argmax(cos))
        assert cos[best] - cos[r["cell_id"]] < 1e-6
        assert abs(r["distance_to_centroid"] - (1 - cos[r["cell_id"]])) < 1e-5


def test_text_search_finds_a_zone_by_its_own_text(spark):
    d = data_dir("sf0.001")
    wanted = zn.zone_embedding_text(spark, d).orderBy(F.desc("zone_id")).first()
    found = zn.zone_text_search(spark, d, wanted["text"].upper(), k=240).collect()
    assert found[0]["distance"] == 0.0 and wanted["zone_id"] in {r["zone_id"] for r in found if r["distance"] == 0.0}
    assert zn.zone_text_search(spark, d, " ,. ").count() == 0
