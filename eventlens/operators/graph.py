"""Graph algorithms implemented as iterative joins. Each iteration is written to the shared scratch space.

*Memberships* are the ``member, hub`` edges of a bipartite graph, such as users and IP addresses. Members that share a
hub are connected, but are never expanded into pairs, so the cost stays linear even for a hub with millions of members.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.files import Folder
from eventlens.operators.joins import lookup_join
from eventlens.session import materialize, scratch_path

# Reusing one random node order lets a star graph contract immediately; reseeding it periodically keeps
# the expected number of iterations logarithmic on any graph.
_ITERATIONS_PER_ORDER = 8
_RANK_STEPS_PER_WRITE = 8
# Id of the virtual node that ``page_rank`` routes all random jumps through.
_TELEPORT_NODE = -1


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return connected components as ``member, group_id, members, hubs``, with the smallest member as ``group_id``."""
    edges = memberships.distinct()
    anchors = edges.groupBy("hub").agg(
        F.expr("min_by(member, xxhash64(0, member)) AS anchor")
    )
    star_edges = materialize(lookup_join(edges, anchors, ["hub"]).drop("hub"), "stars")

    members = star_edges.groupBy(F.expr("member AS node")).agg(
        F.expr("count_if(member = anchor) AS hubs")
    )
    labelled = lookup_join(
        members, label_components(star_edges.toDF("a", "b")), ["node"], "left"
    )
    labelled = materialize(
        labelled.withColumn("label", F.expr("coalesce(label, node)")), "components"
    )
    components = labelled.groupBy("label").agg(
        F.expr("min(node) AS group_id"),
        F.expr("count(*) AS members"),
        F.expr("sum(hubs) AS hubs"),
    )
    return lookup_join(
        labelled.selectExpr("node AS member", "label"), components, ["label"]
    ).drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for the endpoints of edges ``a, b``, with one label per connected component.

    Uses randomised contraction: each node is labelled with the first node of its neighbourhood in a random order,
    and nodes with the same label are merged until no edges remain (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    label_maps = []
    for iteration in count():
        adjacency = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        sort_key = f"xxhash64({iteration // _ITERATIONS_PER_ORDER}, {{}})"
        candidates = adjacency.selectExpr(
            "node",
            f"IF({sort_key.format('node')} < {sort_key.format('other')}, node, other) AS label",
        )
        labels = candidates.groupBy("node").agg(
            F.expr(f"min_by(label, {sort_key.format('label')}) AS label")
        )
        label_maps.append(materialize(labels, "names"))

        relabelled = lookup_join(edges, label_maps[-1].toDF("a", "new_a"), ["a"])
        relabelled = lookup_join(relabelled, label_maps[-1].toDF("b", "new_b"), ["b"])
        contracted = relabelled.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.distinct(), "edges")
        if edges.isEmpty():
            break

    def compose_label_maps(later_map: DataFrame, earlier_map: DataFrame) -> DataFrame:
        joined = lookup_join(
            earlier_map, later_map.toDF("label", "final"), ["label"], "left"
        )
        return joined.selectExpr("node", "coalesce(final, label) AS label")

    return reduce(compose_label_maps, reversed(label_maps))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable member's nearest source as ``member, hops, source``. Ties go to the smallest source.

    This is a multi-source breadth-first search. Single-member hubs and visited hubs cannot lead to new members,
    so each hop joins only the unvisited shared hubs and appends the members it reaches to a single table.
    """
    spark = memberships.sparkSession
    levels_path = scratch_path(spark, "levels")
    work_dir = Folder(spark, scratch_path(spark, "unvisited"))

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    shared_hubs = (
        memberships.groupBy("hub")
        .agg(F.expr("min(member) < max(member) AS is_shared"))
        .filter("is_shared")
    )
    current_name = work_dir.new_name("hop-")
    unvisited = write_and_reload(
        lookup_join(memberships.distinct(), shared_hubs, ["hub"]).drop("is_shared"),
        work_dir.child(current_name),
    )
    frontier = write_and_reload(
        sources.distinct().selectExpr("member", "member AS source"),
        f"{levels_path}/hops=0",
    )
    for hops in count(1):
        if frontier.isEmpty():
            visited = spark.read.schema(
                f"{frontier.schema.toDDL()}, hops BIGINT"
            ).parquet(levels_path)
            return visited.select("member", "hops", "source")
        reached_hubs = (
            lookup_join(unvisited, frontier, ["member"])
            .groupBy("hub")
            .agg(F.expr("min(source) AS source"))
        )
        previous_name = current_name
        current_name = work_dir.new_name("hop-")
        with_source = write_and_reload(
            lookup_join(unvisited, reached_hubs, ["hub"], "left"),
            work_dir.child(current_name),
        )
        work_dir.discard(previous_name)

        unvisited = with_source.filter("source IS NULL").drop("source")
        reached = (
            with_source.filter("source IS NOT NULL")
            .groupBy("member")
            .agg(F.expr("min(source) AS source"))
        )
        # Hubs from earlier levels are already removed, so only members of the current frontier can be revisited.
        frontier = write_and_reload(
            reached.join(frontier, "member", "left_anti"), f"{levels_path}/hops={hops}"
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank as ``node, score`` from distinct ``node`` rows and ``origin, target, weight`` edges.

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node, it teleports to
    a random node. Scores sum to 1, and iteration stops once the L1 change of a step is within ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance at least 1e-12"
        )
    # Every iteration shuffles the nodes, so replace potentially long names with numeric ids.
    node_ids = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("id")), "nodes"
    )
    num_nodes = node_ids.count()
    if not num_nodes:
        return node_ids.selectExpr("node", "0D AS score")
    for endpoint in ("origin", "target"):
        edges = (
            lookup_join(edges, node_ids.toDF(endpoint, "id"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    transitions = materialize(
        _build_transitions(
            node_ids.select("id"), num_nodes, materialize(edges, "links"), damping
        ),
        "transitions",
    )

    # As in ``lookup_join``, a struct join key lets Spark split the skewed partition of a high-degree node.
    join_condition = F.expr("struct(origin AS id) = struct(id)")
    incoming_score = F.expr("sum(score * chance) AS score")

    def propagate_scores(current_scores: DataFrame) -> DataFrame:
        return (
            transitions.join(current_scores, join_condition)
            .groupBy("target")
            .agg(incoming_score)
            .withColumnRenamed("target", "id")
        )

    scores = transitions.filter(f"origin = {_TELEPORT_NODE}").selectExpr(
        "target AS id", "chance AS score"
    )
    while True:
        for _ in range(_RANK_STEPS_PER_WRITE):
            scores = propagate_scores(scores)
        previous_scores = materialize(scores, "scores")
        scores = propagate_scores(previous_scores)
        joined = scores.join(previous_scores.toDF("id", "older_score"), "id")
        delta, total_score = joined.selectExpr(
            "sum(abs(score - older_score))", f"sum(IF(id = {_TELEPORT_NODE}, 0, score))"
        ).first()
        if delta <= tolerance * total_score:
            return node_ids.join(scores, "id").select(
                "node", (F.col("score") / total_score).alias("score")
            )


def _build_transitions(
    node_ids: DataFrame, num_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix as ``origin, target, chance``, routing all random jumps through a teleport node.

    This keeps the table linear in size and avoids a global sum between iterations, without changing the other
    nodes' relative scores. The teleport node has a self-loop with probability 0.5, which makes the walk aperiodic.
    """
    out_weights = edges.groupBy("origin").agg(F.expr("sum(weight) AS total"))
    probability = f"{damping}D * weight / total AS chance"
    edge_transitions = lookup_join(edges, out_weights, ["origin"]).selectExpr(
        "origin", "target", probability
    )
    teleports = lookup_join(
        node_ids.toDF("origin"), out_weights, ["origin"], "left"
    ).selectExpr(
        f"stack(2, origin, {_TELEPORT_NODE}L, IF(total IS NULL, 1, {1 - damping}D), {_TELEPORT_NODE}L, origin, {0.5 / num_nodes}D)"
    )
    return edge_transitions.union(teleports).union(
        node_ids.sparkSession.sql(f"SELECT {_TELEPORT_NODE}, {_TELEPORT_NODE}, 0.5D")
    )
