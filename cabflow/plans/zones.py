"""Zone dimension jobs: load, text, embeddings, normalisation and search.

The search anchor is the lowest-id zone whose name contains "HIA" (the main
airport), read once; its vector becomes a literal in the distance
expression, so exact search is a single scan with a top-k and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import l2_normalize, zone_text
from cabflow.operators import embed as emb
from cabflow.operators import vector_search as vs
from cabflow.plans.zone_index import index_entries, load_index, save_index, search_index
from cabflow.session import new_work_dir
from cabflow.sources.sinks import (bind_by_name, publish_version, read_current, read_version, replace_table,
                                   write_version)
from cabflow.sources.tables import ZONE_EMBEDDING_DIM, ZONE_SCHEMA, zones

ANCHOR_NAME_PART = "HIA"
ZONE_COLUMNS = ["zone_id", "zone_name", "borough", "zone_type"]
FALLBACK_DIM = 64


def zone_embedding_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence embedded for each zone."""
    return zones(spark, tables_dir, ZONE_COLUMNS).select("zone_id", zone_text().alias("text"))


ZONE_EMBEDDING_TEXT_SQL = """
SELECT zone_id, zone_name || ', ' || borough || ', ' || zone_type || ' zone, New York City' AS text
FROM taxi_zones
"""


def zone_vector_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding scaled to unit length; zero and NULL vectors unchanged."""
    return zones(spark, tables_dir, ["zone_id", "embedding"]).select(
        "zone_id", l2_normalize("embedding").alias("embedding"))


ZONE_VECTOR_NORMALIZE_SQL = """
SELECT zone_id,
       list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / (
           sqrt(list_sum(list_transform(embedding, lambda y: CAST(y AS DOUBLE) * CAST(y AS DOUBLE))))
           + 1e-8) AS FLOAT)) AS embedding
FROM taxi_zones
"""


def anchor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search anchor: the lowest-id zone whose name contains "HIA" (case-sensitive)."""
    z = zones(spark, tables_dir, ZONE_COLUMNS)
    return (z.where(F.col("zone_name").contains(ANCHOR_NAME_PART))
            .orderBy(F.col("zone_id").asc()).limit(1))


ANCHOR_LOOKUP_SQL = """
SELECT zone_id, zone_name, borough, zone_type FROM taxi_zones
WHERE contains(zone_name, 'HIA') ORDER BY zone_id LIMIT 1
"""


def _anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = zones(spark, tables_dir)
    _, vec = vs.anchor(z, ANCHOR_NAME_PART)
    return z.withColumn("distance", vs.anchor_distance("embedding", vec))


def zone_anchor_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine distance from the main airport's embedding to every zone's."""
    return _anchored(spark, tables_dir).select("zone_id", "distance")


def zone_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose embedding cannot be compared with the anchor's, with the reason."""
    z = zones(spark, tables_dir)
    _, vec = vs.anchor(z, ANCHOR_NAME_PART)
    return vs.vector_report(z, "zone_id", "embedding", None if vec is None else len(vec))


_DUCK_DISTANCES = """
WITH a AS (
  SELECT embedding AS av FROM taxi_zones WHERE zone_name LIKE '%HIA%' ORDER BY zone_id LIMIT 1),
d AS (
  SELECT z.*,
         CASE WHEN z.embedding IS NULL OR len(z.embedding) <> len(a.av)
                   OR list_sum(list_transform(z.embedding, lambda x: CAST(x AS DOUBLE) * x)) = 0
                   OR list_sum(list_transform(a.av, lambda x: CAST(x AS DOUBLE) * x)) = 0 THEN NULL
              ELSE least(greatest(1 - list_dot_product(CAST(z.embedding AS DOUBLE[]),
                                                       CAST(a.av AS DOUBLE[]))
                   / (sqrt(list_sum(list_transform(z.embedding, lambda x: CAST(x AS DOUBLE) * x)))
                      * sqrt(list_sum(list_transform(a.av, lambda x: CAST(x AS DOUBLE) * x)))), 0), 2)
         END AS distance
  FROM taxi_zones z, a)
"""

ZONE_ANCHOR_DISTANCES_SQL = _DUCK_DISTANCES + "SELECT zone_id, distance FROM d"


def knn_exact(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k zones nearest to the main airport, the airport included."""
    return vs.top_k(_anchored(spark, tables_dir), "distance", k, "zone_id").select(
        *ZONE_COLUMNS, "distance")


KNN_EXACT_SQL = _DUCK_DISTANCES + """
SELECT zone_id, zone_name, borough, zone_type, round_even(distance * 10000, 0) / 10000 AS distance
FROM d WHERE distance IS NOT NULL
ORDER BY round_even(distance * 10000, 0), zone_id LIMIT 5
"""


def knn_radius(spark: SparkSession, tables_dir: str, radius: float = 0.5, k: int = 5) -> DataFrame:
    """Up to k zones nearest to the airport among those strictly within ``radius``."""
    near = _anchored(spark, tables_dir).where(F.col("distance") < F.lit(radius))
    return vs.top_k(near, "distance", k, "zone_id").select(*ZONE_COLUMNS, "distance")


KNN_RADIUS_SQL = _DUCK_DISTANCES + """
SELECT zone_id, zone_name, borough, zone_type, round_even(distance * 10000, 0) / 10000 AS distance
FROM d WHERE distance < 0.5
ORDER BY round_even(distance * 10000, 0), zone_id LIMIT 5
"""


def knn_hybrid(spark: SparkSession, tables_dir: str, borough: str = "Central",
               radius: float = 0.7, k: int = 5) -> DataFrame:
    """Up to k zones of one borough (exact string) within ``radius`` of the airport."""
    near = _anchored(spark, tables_dir).where(
        (F.col("borough") == F.lit(borough)) & (F.col("distance") < F.lit(radius)))
    return vs.top_k(near, "distance", k, "zone_id").select(
        "zone_id", "zone_name", "borough", "distance")


KNN_HYBRID_SQL = _DUCK_DISTANCES + """
SELECT zone_id, zone_name, borough, round_even(distance * 10000, 0) / 10000 AS distance
FROM d WHERE borough = 'Central' AND distance < 0.7
ORDER BY round_even(distance * 10000, 0), zone_id LIMIT 5
"""


def zone_unit_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vs.unit_vectors(zones(spark, tables_dir), "zone_id", "embedding", ZONE_EMBEDDING_DIM)


def zone_neighbors_all(spark: SparkSession, tables_dir: str, k: int = 5,
                       cells: int = 16) -> DataFrame:
    """For every zone with a valid embedding, its k nearest other valid zones.

    The zones are indexed first (written to the work folder, which also cuts
    the lineage of the k-means and assignment jobs); the search then reads
    only the cells that can hold a neighbour.
    """
    index = build_zone_index(spark, tables_dir, new_work_dir(spark, "zone_index"), cells)
    found = vs.exact_neighbors(index.members, index, k)
    return found.select(F.col("qid").cast("int").alias("zone_id"), F.col("rank").cast("int"),
                        F.col("xid").cast("int").alias("neighbor_id"), "distance")


ZONE_NEIGHBORS_ALL_SQL = """
WITH v AS (SELECT zone_id, CAST(embedding AS DOUBLE[]) AS e FROM taxi_zones
           WHERE embedding IS NOT NULL AND len(embedding) = 384
             AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x)) > 0),
p AS (SELECT a.zone_id, b.zone_id AS neighbor_id,
             round_even(least(greatest(1 - list_dot_product(a.e, b.e)
                / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))), 0), 2)
                * 10000, 0) / 10000 AS distance
      FROM v a JOIN v b ON a.zone_id <> b.zone_id)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY distance, neighbor_id) AS rank
  FROM p) WHERE rank <= 5
"""


def build_zone_index(spark: SparkSession, tables_dir: str, path: str, cells: int = 16,
                     centroids=None) -> vs.IvfIndex:
    index = vs.build_ivf(zone_unit_vectors(spark, tables_dir), cells, centroids=centroids)
    save_index(index, path)
    return load_index(spark, path)


def ann_index_build(spark: SparkSession, tables_dir: str, cells: int = 16) -> DataFrame:
    """Inverted-file cosine index over zone embeddings: each zone's cell and centroid."""
    path = new_work_dir(spark, "zone_index")
    build_zone_index(spark, tables_dir, path, cells)
    return index_entries(spark, path)


def ann_search(spark: SparkSession, tables_dir: str, radius: float = 0.5, k: int = 5,
               nprobe: int = 2, cells: int = 16, index_path: str | None = None) -> DataFrame:
    """Approximate top-k within ``radius`` of the airport, scanning ``nprobe`` index cells.

    ``index_path`` names a stored index to search; without one the zones are
    indexed first.  Only the probed cells' partitions are read, and the
    candidates are ranked by their exact distance.
    """
    z = zones(spark, tables_dir)
    _, vec = vs.anchor(z, ANCHOR_NAME_PART)
    if vec is None or len(vec) != ZONE_EMBEDDING_DIM or not any(vec):
        return z.limit(0).select(*ZONE_COLUMNS, F.lit(None).cast("double").alias("distance"))
    if index_path is None:
        index_path = new_work_dir(spark, "zone_index")
        build_zone_index(spark, tables_dir, index_path, cells)
    top = search_index(spark, index_path, vec, radius, k, nprobe)
    return (z.select(*ZONE_COLUMNS).join(F.broadcast(top), "zone_id")
            .orderBy("distance", "zone_id").select(*ZONE_COLUMNS, "distance"))


def ann_vs_exact(spark: SparkSession, tables_dir: str, k: int = 5, nprobe: int = 2,
                 cells: int = 16) -> DataFrame:
    """Recall at k and share of vectors scanned by approximate search, per query zone.

    Every zone with a valid embedding is a query; the exact answer is its k
    nearest other zones.
    """
    index = build_zone_index(spark, tables_dir, new_work_dir(spark, "zone_index"), cells)
    vectors = index.members
    exact = vs.exact_neighbors(vectors, index, k)
    approx = vs.approximate_neighbors(vectors, index, k, nprobe)
    hits = exact.join(approx.select("qid", "xid"), ["qid", "xid"], "left_semi") \
        .groupBy("qid").agg(F.count(F.lit(1)).alias("_hits"))
    wanted = exact.groupBy("qid").agg(F.count(F.lit(1)).alias("_wanted"))
    counts = spark.createDataFrame(
        [(int(c), int(n)) for c, n in zip(index.cells["cell_id"], index.cells["n"])],
        "cell_id int, n long")
    total = int(index.cells["n"].sum())
    scanned = (vs.probe_cells(vs.query_cells(vectors, index), nprobe)
               .join(F.broadcast(counts), "cell_id")
               .groupBy("qid").agg(F.sum("n").alias("_scanned")))
    return (wanted.join(hits, "qid", "left").join(scanned, "qid", "left")
            .select(F.col("qid").cast("int").alias("zone_id"), F.lit(k).alias("k"),
                    F.lit(nprobe).alias("nprobe"),
                    (F.coalesce(F.col("_hits"), F.lit(0)) / F.col("_wanted")).alias("recall_at_k"),
                    (F.col("_scanned") / F.lit(float(total))).alias("share_scanned")))


def load_zones(df: DataFrame, path: str, dim: int = ZONE_EMBEDDING_DIM):
    """Bind a zone batch to the declared schema; write accepted rows sorted by zone_id.

    Rows with a NULL value go to quarantine with reason 'null', rows whose
    embedding is not ``dim`` floats with reason 'length'.  A repeated zone_id
    among accepted rows fails the load before anything is written.
    Returns (accepted, quarantined), both as written; the quarantine table lies
    beside the zone table.
    """
    bound = bind_by_name(df, ZONE_SCHEMA)
    any_null = F.lit(False)
    for f in ZONE_SCHEMA.fields:
        any_null = any_null | F.col(f.name).isNull()
    reason = F.when(any_null, "null").when(F.size("embedding") != dim, "length")
    tagged = bound.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    repeated = accepted.groupBy("zone_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"zone_id {repeated[0]['zone_id']} occurs more than once")
    replace_table(accepted, path, sort_cols=["zone_id"])
    replace_table(quarantined, f"{path}_quarantine")
    return read_current(df.sparkSession, path), read_current(df.sparkSession, f"{path}_quarantine")


def zone_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the zone batch under its declared schema; return the accepted zones."""
    accepted, _ = load_zones(zones(spark, tables_dir), new_work_dir(spark, "taxi_zones"))
    return accepted


ZONE_LOAD_SQL = """
SELECT zone_id, zone_name, borough, zone_type, embedding FROM taxi_zones
WHERE zone_id IS NOT NULL AND zone_name IS NOT NULL AND borough IS NOT NULL
  AND zone_type IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 384
"""


def embed_text(spark: SparkSession, tables_dir: str, factory=None,
               dim: int = ZONE_EMBEDDING_DIM) -> DataFrame:
    """Each zone's text encoded to ``dim`` floats as a batch job.

    ``factory`` supplies a pretrained encoder; without one the token-hash
    encoder stands in.
    """
    texts = zone_embedding_text(spark, tables_dir)
    return emb.embed(texts, "text", "embedding", factory, dim).select("zone_id", "text",
                                                                      "embedding")


def zone_text_search(spark: SparkSession, tables_dir: str, description: str = "airport zone in Central",
                     k: int = 5, factory=None, dim: int = ZONE_EMBEDDING_DIM) -> DataFrame:
    """The ``k`` zones whose text best matches a description typed by a user.

    The description goes through the encoder that embeds the zones' texts.
    One without any known token matches nothing.
    """
    encoder = (factory or emb.hashing_factory(dim))()
    wanted = [float(x) for x in encoder([description])[0]]
    found = embed_text(spark, tables_dir, factory, dim).withColumn("distance", vs.anchor_distance("embedding", wanted))
    return vs.top_k(found, "distance", k, "zone_id").select("zone_id", "text", "distance")


def check_vectors(df: DataFrame, vec_col: str = "embedding", tol: float = 1e-6) -> dict:
    """Length, norm and NULL checks of fresh embeddings, as counts of failing rows."""
    norm = F.sqrt(F.aggregate(vec_col, F.lit(0.0),
                              lambda a, x: a + x.cast("double") * x.cast("double")))
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col(vec_col).isNull(), 1)).alias("null"),
                 F.countDistinct(F.size(vec_col)).alias("lengths"),
                 F.count(F.when(F.abs(norm - F.lit(1.0)) > F.lit(tol), 1)).alias("bad_norm")).first()
    return row.asDict()


def refresh_zone_embeddings(zone_table: DataFrame, path: str, factory=None,
                            dim: int = FALLBACK_DIM) -> bool:
    """Recompute embeddings from zone text and replace the table only if all pass the checks.

    The checks read the version as written, so an encoder that gives another
    vector each time cannot slip an unchecked one in.
    """
    spark = zone_table.sparkSession
    fresh = emb.embed(zone_table.select(*ZONE_COLUMNS).withColumn("_text", zone_text()),
                      "_text", "embedding", factory, dim).drop("_text")
    version = write_version(fresh, path, sort_cols=["zone_id"])
    checks = check_vectors(read_version(spark, path, version, fresh.schema))
    if checks["null"] or checks["lengths"] != 1 or checks["bad_norm"]:
        return False
    publish_version(spark, path, version, fresh.schema)
    return True


def zone_embedding_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every zone's embedding and replace a copy of the zone table."""
    path = new_work_dir(spark, "taxi_zones")
    replace_table(zones(spark, tables_dir), path, sort_cols=["zone_id"])
    refresh_zone_embeddings(read_current(spark, path), path)
    return read_current(spark, path).select(*ZONE_COLUMNS, "embedding")
