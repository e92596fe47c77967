"""Graph jobs over a folder holding the ``graph_lines`` and ``vertex_names``
parquet tables.

Traversal jobs first write the parsed edge table once under the session's
shared work folder, so every level of a traversal scans compact typed edges
instead of re-parsing text.  The SQL constants state the results over the raw
tables, with a recursive query for the traversals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import components, graph, importance, traversal
from tessera.operators.links import Links, write_links
from tessera.session import materialize
from tessera.sources.readers import read_table

MAX_DEGREE = 1
MAX_DEPTH = 10
TOP_K = 10
# Hubs used as traversal sources when measuring many pairs at once.
PAIR_SOURCES = 3


def _adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return graph.parse_adjacency(read_table(spark, folder, "graph_lines").select("line"))


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vertex_names").select("vertex_id", "name")


def _written_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges, _ = materialize(graph.adjacency_edges(_adjacency(spark, folder)), "graph-edges")
    return edges


def _written_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, Links]:
    """Parse the adjacency text once; write the kept lines and the edge list.

    Traversal jobs need degrees (from the lines, which keep neighbour-less
    vertices) and edges (scanned at every level); both come from one parse.
    """
    adjacency, _ = materialize(_adjacency(spark, folder), "graph-adjacency")
    return adjacency, write_links(graph.adjacency_edges(adjacency))


def _vertices(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """All ids that head a kept line or are listed as a neighbour."""
    return adjacency.select("vertex_id").unionByName(edges.select(F.col("dst").alias("vertex_id"))).distinct()


def _hubs(degrees: DataFrame, n: int) -> list[int]:
    rows = degrees.orderBy(F.desc("degree"), F.asc("vertex_id")).select("vertex_id").limit(n).collect()
    return [int(r[0]) for r in rows]


def _least_connected(degrees: DataFrame) -> int | None:
    row = degrees.orderBy(F.asc("degree"), F.asc("vertex_id")).select("vertex_id").first()
    return None if row is None else int(row[0])


# Shared SQL: kept adjacency lines and the directed edges they list.
_ADJACENCY_CTE = r"""
WITH toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS t
  FROM graph_lines
),
adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS vertex_id,
         list_filter(list_transform(t[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+')
                                                        THEN TRY_CAST(x AS BIGINT) END),
                     lambda v: v IS NOT NULL) AS nb,
         len(t) - 1 AS n_rest
  FROM toks
  WHERE regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
),
edges AS (SELECT vertex_id AS src, unnest(nb) AS dst FROM adj),
deg AS (SELECT vertex_id, count(*)::BIGINT AS lines, sum(len(nb))::BIGINT AS degree FROM adj GROUP BY vertex_id)
"""

# Traversal from the hub (highest degree, smaller id on ties), depth ≤ 10.
_REACH_FROM_HUB_CTE = _ADJACENCY_CTE + """
, hub AS (SELECT vertex_id FROM deg ORDER BY degree DESC, vertex_id LIMIT 1),
reach AS (
  SELECT (SELECT vertex_id FROM hub) AS vertex_id, 0 AS depth
  UNION
  SELECT e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.vertex_id WHERE r.depth < 10
),
dist AS (SELECT vertex_id, min(depth)::INTEGER AS distance FROM reach GROUP BY vertex_id)
"""
_REACH_FROM_HUB_CTE = _REACH_FROM_HUB_CTE.replace("WITH toks", "WITH RECURSIVE toks", 1)


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree and line count of every vertex heading an adjacency line."""
    return graph.vertex_degrees(_adjacency(spark, folder))


VERTEX_DEGREES_SQL = _ADJACENCY_CTE + "SELECT vertex_id, lines, degree FROM deg"


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each out-degree."""
    return graph.degree_distribution(graph.vertex_degrees(_adjacency(spark, folder)))


DEGREE_DISTRIBUTION_SQL = _ADJACENCY_CTE + "SELECT degree, count(*)::BIGINT AS vertices FROM deg GROUP BY degree"


def obscure_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Named vertices with at most one listed connection, least connected first."""
    return graph.obscure_vertices(_adjacency(spark, folder), _names(spark, folder), MAX_DEGREE)


OBSCURE_VERTICES_SQL = _ADJACENCY_CTE + """
SELECT d.vertex_id, n.name, d.degree FROM deg d JOIN vertex_names n ON n.vertex_id = d.vertex_id
WHERE d.degree <= 1 ORDER BY d.degree, d.vertex_id
"""


def least_connected_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Named vertices whose degree equals the least degree of the graph."""
    return graph.least_connected_vertices(_adjacency(spark, folder), _names(spark, folder))


LEAST_CONNECTED_VERTICES_SQL = _ADJACENCY_CTE + """
SELECT d.vertex_id, n.name, d.degree FROM deg d JOIN vertex_names n ON n.vertex_id = d.vertex_id
WHERE d.degree = (SELECT min(degree) FROM deg) ORDER BY d.vertex_id
"""


def low_degree_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All vertices at or below degree one, with names where known."""
    low = graph.low_degree_vertices(graph.vertex_degrees(_adjacency(spark, folder)), MAX_DEGREE)
    return graph.attach_vertex_names(low, _names(spark, folder), "left").select("vertex_id", "degree", "name")


LOW_DEGREE_VERTICES_SQL = _ADJACENCY_CTE + """
SELECT d.vertex_id, d.degree, n.name FROM deg d LEFT JOIN vertex_names n ON n.vertex_id = d.vertex_id
WHERE d.degree <= 1
"""


def most_connected_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vertices with the most listed connections."""
    return graph.most_connected_vertices(_adjacency(spark, folder), _names(spark, folder), TOP_K)


MOST_CONNECTED_VERTICES_SQL = _ADJACENCY_CTE + """
, top AS (SELECT vertex_id, degree FROM deg ORDER BY degree DESC, vertex_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY t.degree DESC, t.vertex_id))::INTEGER AS rank, t.vertex_id, n.name, t.degree
FROM top t LEFT JOIN vertex_names n ON n.vertex_id = t.vertex_id
ORDER BY rank
"""


def vertex_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One merged, sorted neighbour list per vertex, written for reuse."""
    merged, _ = materialize(graph.merge_adjacency(_adjacency(spark, folder)), "vertex-adjacency")
    return merged


VERTEX_ADJACENCY_SQL = _ADJACENCY_CTE + """
SELECT vertex_id, list_sort(flatten(list(nb))) AS neighbors FROM adj GROUP BY vertex_id
"""


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The directed edge list, one row per listed neighbour, written for reuse."""
    return _written_edges(spark, folder)


GRAPH_EDGES_SQL = _ADJACENCY_CTE + "SELECT src, dst FROM edges"


def graph_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the adjacency parser kept and dropped, and which ids lack names."""
    lines = read_table(spark, folder, "graph_lines").select("line")
    return graph.graph_parse_report(lines, _names(spark, folder))


GRAPH_PARSE_REPORT_SQL = _ADJACENCY_CTE + """
, ids AS (SELECT vertex_id FROM adj UNION SELECT dst FROM edges)
SELECT (SELECT count(*) FROM graph_lines)::BIGINT AS lines,
       (SELECT count(*) FROM adj)::BIGINT AS kept_lines,
       ((SELECT count(*) FROM graph_lines) - (SELECT count(*) FROM adj))::BIGINT AS dropped_lines,
       (SELECT coalesce(sum(n_rest - len(nb)), 0) FROM adj)::BIGINT AS dropped_tokens,
       (SELECT count(DISTINCT vertex_id) FROM adj)::BIGINT AS vertices,
       (SELECT count(*) FROM edges)::BIGINT AS edges,
       (SELECT count(*) FROM ids WHERE vertex_id NOT IN (SELECT vertex_id FROM vertex_names))::BIGINT
         AS unnamed_vertices,
       (SELECT count(*) FROM vertex_names WHERE name IS NULL)::BIGINT AS null_names
"""


def bfs_distances(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Hop distance from ``source`` (the most connected vertex if not given) to
    every vertex within ten hops."""
    adjacency, edges = _written_graph(spark, folder)
    hubs = _hubs(graph.vertex_degrees(adjacency), 1) if source is None else [source]
    if not hubs:
        return spark.createDataFrame([], "vertex_id BIGINT, distance INT")
    return traversal.bfs_distances(edges, hubs[0], MAX_DEPTH)


BFS_DISTANCES_SQL = _REACH_FROM_HUB_CTE + "SELECT vertex_id, distance FROM dist"


def bfs_level_stats(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Per traversal level from ``source`` (the most connected vertex if not
    given): vertices first reached and edges leaving them."""
    adjacency, edges = _written_graph(spark, folder)
    hubs = _hubs(graph.vertex_degrees(adjacency), 1) if source is None else [source]
    if not hubs:
        return spark.createDataFrame([], "level INT, frontier_size BIGINT, edges_out BIGINT")
    distances = traversal.bfs_distances(edges, hubs[0], MAX_DEPTH)
    return traversal.bfs_level_stats(edges.edges, distances)


BFS_LEVEL_STATS_SQL = _REACH_FROM_HUB_CTE + """
, sizes AS (SELECT distance AS level, count(*) AS frontier_size FROM dist GROUP BY 1),
outs AS (SELECT d.distance AS level, count(*) AS edges_out FROM dist d JOIN edges e ON e.src = d.vertex_id GROUP BY 1)
SELECT s.level::INTEGER AS level, s.frontier_size::BIGINT AS frontier_size,
       coalesce(o.edges_out, 0)::BIGINT AS edges_out
FROM sizes s LEFT JOIN outs o ON o.level = s.level
"""


def degrees_of_separation(spark: SparkSession, folder: str, source: int | None = None,
                          target: int | None = None) -> DataFrame:
    """Hops from ``source`` to ``target``, and the edges arriving at that hop.
    If not given, they are the most connected vertex and the least connected
    one (lowest degree, then smallest id)."""
    adjacency, edges = _written_graph(spark, folder)
    degrees = graph.vertex_degrees(adjacency)
    hubs = _hubs(degrees, 1) if source is None else [source]
    target = _least_connected(degrees) if target is None else target
    if not hubs or target is None:
        return spark.createDataFrame([(None, 0)], "distance INT, directions BIGINT")
    return traversal.degrees_of_separation(edges, hubs[0], target, MAX_DEPTH)


DEGREES_OF_SEPARATION_SQL = _REACH_FROM_HUB_CTE + """
, target AS (SELECT vertex_id FROM deg ORDER BY degree, vertex_id LIMIT 1),
hit AS (SELECT distance FROM dist WHERE vertex_id = (SELECT vertex_id FROM target))
SELECT CASE WHEN (SELECT vertex_id FROM hub) = (SELECT vertex_id FROM target) THEN 0
            ELSE (SELECT distance FROM hit) END::INTEGER AS distance,
       CASE WHEN (SELECT vertex_id FROM hub) = (SELECT vertex_id FROM target) THEN 0
            ELSE (SELECT count(*) FROM edges e JOIN dist d ON d.vertex_id = e.src
                  WHERE e.dst = (SELECT vertex_id FROM target) AND d.distance = (SELECT distance FROM hit) - 1)
       END::BIGINT AS directions
"""


def obscure_to_hub_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How far every vertex of degree at most one is from the most connected vertex."""
    adjacency, edges = _written_graph(spark, folder)
    degrees = graph.vertex_degrees(adjacency)
    hubs = _hubs(degrees, 1)
    low = graph.low_degree_vertices(degrees, MAX_DEGREE)
    low = graph.attach_vertex_names(low, _names(spark, folder), "left")
    if not hubs:
        return low.select("vertex_id", "name", "degree", F.lit(None).cast("bigint").alias("hub_id"),
                          F.lit(None).cast("int").alias("distance"))
    distances = traversal.bfs_distances(edges, hubs[0], MAX_DEPTH)
    return low.join(distances, "vertex_id", "left").select(
        "vertex_id", "name", "degree", F.lit(hubs[0]).cast("bigint").alias("hub_id"), "distance"
    )


OBSCURE_TO_HUB_DISTANCE_SQL = _REACH_FROM_HUB_CTE + """
SELECT d.vertex_id, n.name, d.degree, (SELECT vertex_id FROM hub) AS hub_id, x.distance
FROM deg d LEFT JOIN vertex_names n ON n.vertex_id = d.vertex_id LEFT JOIN dist x ON x.vertex_id = d.vertex_id
WHERE d.degree <= 1
"""


def separation_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of separation from each of the three most connected vertices
    to every vertex of degree at most one, and from each hub to itself."""
    adjacency, edges = _written_graph(spark, folder)
    degrees = graph.vertex_degrees(adjacency)
    hubs = _hubs(degrees, PAIR_SOURCES)
    if not hubs:
        return spark.createDataFrame([], "source BIGINT, target BIGINT, distance INT, directions BIGINT")
    sources = F.array(*(F.lit(h).cast("bigint") for h in hubs))
    low = graph.low_degree_vertices(degrees, MAX_DEGREE).select(
        F.explode(sources).alias("source"), F.col("vertex_id").alias("target")
    )
    own = spark.createDataFrame([(h, h) for h in hubs], "source BIGINT, target BIGINT")
    return traversal.separation_for_pairs(edges, low.unionByName(own), MAX_DEPTH)


SEPARATION_FOR_PAIRS_SQL = (_ADJACENCY_CTE + """
, hubs AS (SELECT vertex_id AS source FROM deg ORDER BY degree DESC, vertex_id LIMIT 3),
pairs AS (
  SELECT h.source, d.vertex_id AS target FROM hubs h, deg d WHERE d.degree <= 1
  UNION SELECT source, source FROM hubs
),
reach AS (
  SELECT source, source AS vertex_id, 0 AS depth FROM hubs
  UNION
  SELECT r.source, e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.vertex_id WHERE r.depth < 10
),
dist AS (SELECT source, vertex_id, min(depth) AS distance FROM reach GROUP BY 1, 2),
arr AS (
  SELECT p.source, p.target, count(*) AS directions
  FROM pairs p JOIN dist t ON t.source = p.source AND t.vertex_id = p.target
  JOIN edges e ON e.dst = p.target
  JOIN dist s ON s.source = p.source AND s.vertex_id = e.src AND s.distance = t.distance - 1
  GROUP BY 1, 2
)
SELECT p.source, p.target,
       CASE WHEN p.source = p.target THEN 0 ELSE t.distance END::INTEGER AS distance,
       CASE WHEN p.source = p.target THEN 0 ELSE coalesce(a.directions, 0) END::BIGINT AS directions
FROM pairs p LEFT JOIN dist t ON t.source = p.source AND t.vertex_id = p.target
LEFT JOIN arr a ON a.source = p.source AND a.target = p.target
""").replace("WITH toks", "WITH RECURSIVE toks", 1)


def separation_chains(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """The chain of vertices that links ``source`` (the most connected vertex if
    not given) to every vertex it reaches within ten hops."""
    adjacency, edges = _written_graph(spark, folder)
    hubs = _hubs(graph.vertex_degrees(adjacency), 1) if source is None else [source]
    if not hubs:
        return spark.createDataFrame([], "vertex_id BIGINT, distance INT, chain ARRAY<BIGINT>")
    return traversal.separation_chains(edges, hubs[0], MAX_DEPTH)


def separation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many ordered pairs of vertices lie within each number of hops up to ten."""
    adjacency, _ = materialize(_adjacency(spark, folder), "graph-adjacency")
    edges = graph.adjacency_edges(adjacency)
    return traversal.separation_distribution(_vertices(adjacency, edges), edges, MAX_DEPTH)


def vertex_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the graph's attention that every vertex gets, with names where known."""
    adjacency, edges = _written_graph(spark, folder)
    scores = importance.pagerank(_vertices(adjacency, edges.edges), edges)
    return graph.attach_vertex_names(scores, _names(spark, folder), "left").select("vertex_id", "name", "score")


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """The part of the graph that every vertex belongs to, the group in which all
    reach each other, and the sizes of both."""
    adjacency, _ = materialize(_adjacency(spark, folder), "graph-adjacency")
    edges = graph.adjacency_edges(adjacency)
    return components.graph_components(_vertices(adjacency, edges), edges)


GRAPH_COMPONENTS_SQL = (_ADJACENCY_CTE + """
, ids AS (SELECT vertex_id FROM adj UNION SELECT dst FROM edges),
reach AS (SELECT vertex_id AS a, vertex_id AS b FROM ids UNION SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b),
ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
linked AS (SELECT vertex_id AS a, vertex_id AS b FROM ids UNION SELECT r.a, w.dst FROM linked r JOIN ways w ON w.src = r.b),
parts AS (SELECT a AS vertex_id, min(b) AS component_id, count(*) AS component_size FROM linked GROUP BY a),
mutual AS (
  SELECT r.a AS vertex_id, min(r.b) AS mutual_id, count(*) AS mutual_size
  FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a GROUP BY r.a
)
SELECT vertex_id, component_id, component_size::BIGINT AS component_size, mutual_id, mutual_size::BIGINT AS mutual_size
FROM parts JOIN mutual USING (vertex_id)
""").replace("WITH toks", "WITH RECURSIVE toks", 1)


def connection_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new connections for every vertex: those that most of its connections have."""
    found = graph.suggest_connections(graph.adjacency_edges(_adjacency(spark, folder)), TOP_K)
    names = _names(spark, folder).withColumnRenamed("vertex_id", "suggested_id")
    return found.join(names, "suggested_id", "left").select("vertex_id", "rank", "suggested_id", "name", "shared")


CONNECTION_SUGGESTIONS_SQL = _ADJACENCY_CTE + """
, e AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
shared AS (
  SELECT a.src AS vertex_id, b.dst AS suggested_id, count(*) AS shared
  FROM e a JOIN e b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY shared DESC, suggested_id) AS rank
  FROM shared s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = s.vertex_id AND e.dst = s.suggested_id)
)
SELECT r.vertex_id, r.rank::INTEGER AS rank, r.suggested_id, n.name, r.shared::BIGINT AS shared
FROM ranked r LEFT JOIN vertex_names n ON n.vertex_id = r.suggested_id
WHERE r.rank <= 10
"""
