"""Link-graph operators: adjacency, damped transition weights, rank steps,
components, traversal and hub/authority scores.

Everything stays distributed: edges and rank vectors live on the executors,
the Python driver only counts iterations and reads one-row results (vertex
count, convergence measures).  Iterative loops cut their lineage every step,
either with a reliable checkpoint or by writing a stored table.  Their joins
ask for a merge join, since a broadcast in each step would pass through the
driver.

The rank of the damped step is computed in its sparse form.  With ``N``
vertices, damping ``d``, out-degree ``deg(i)`` (edge records, repeats
included), ``S`` the vertices with an out-edge and ``live = sum of r[i] over
S``::

    r'[j] = (1-d)/N * live + d * sum over distinct links i->j of r[i] / deg(i)

which equals multiplying the dense damped matrix
``M[i,j] = (1-d)/N + d*A[i,j]/deg(i)`` (rows only for i in S) by ``r``, at a
cost of O(edges + vertices) per step instead of O(N^2).
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.operators.aggregates import normalize_sum, out_degree
from tessera.operators.joins import SplitSide, join_split, skew_join, split_by_hot_keys
from tessera.session import cut_lineage
from tessera.sources.storage import BATCH, BatchStore

DAMPING = 0.85
ITERATIONS = 3
# Levels of a traversal kept apart before they are written as one table.
LEVELS_APART = 16


# --------------------------------------------------------------------------
# Graph shape
# --------------------------------------------------------------------------


def vertex_table(edges: DataFrame, extra_ids: DataFrame | None = None) -> DataFrame:
    """Distinct vertex ids ``id``: edge endpoints plus ``extra_ids`` (column ``id``)."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if extra_ids is not None:
        ids = ids.unionByName(extra_ids.select("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """The 0/1 adjacency: each distinct directed link once, self-loops kept."""
    return edges.select("src", "dst").distinct()


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column index of matrix cells ``i, j, weight``."""
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "weight")


def link_shares(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``i, j, weight`` per distinct link: the damped share of its rank that page i passes to j."""
    cells = join_split(split_by_hot_keys(adjacency(edges), "src"), out_degree(edges))
    return cells.select(F.col("src").alias("i"), F.col("dst").alias("j"), (F.lit(damping) / F.col("degree")).alias("weight"))


def transition_weights(
    edges: DataFrame, vertex_count: int, damping: float = DAMPING
) -> DataFrame:
    """Explicit link cells of the damped matrix: ``i, j, weight, teleport``.

    One row per distinct link; every other cell of a row i with an out-link
    implicitly holds ``teleport = (1-d)/N``.
    """
    teleport = (1.0 - damping) / vertex_count
    return link_shares(edges, damping).select(
        "i", "j", (F.lit(teleport) + F.col("weight")).alias("weight"), F.lit(teleport).alias("teleport")
    )


def matrix_vector_product(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """``y[i] = sum_j weight[i,j] * x[j]`` for cells ``i, j, weight`` and ``id, rank``.

    Every cell's column must have a vector entry, else the job fails; vector
    entries that no cell uses are ignored.
    """
    x = vector.select(F.col("id").alias("j"), F.col("rank").alias("__x"))
    joined = cells.join(x, "j", "left")
    missing = F.concat(F.lit("no vector entry for column "), F.col("j").cast("string"))
    checked = joined.where(F.when(F.col("__x").isNull(), F.raise_error(missing)).otherwise(F.lit(True)))
    return checked.groupBy(F.col("i").alias("id")).agg(F.sum(F.col("weight") * F.col("__x")).alias("rank"))


def dense_index(ids: DataFrame, col: str = "id") -> DataFrame:
    """Number distinct ids 1..N in ascending order: ``id, idx``.

    Range partitioning sorts the ids across tasks; each task numbers its own
    rows and adds the row count of the tasks before it (a table with one row
    per partition), so no single task sees all ids.
    """
    ranged = cut_lineage(ids.select(col).repartitionByRange(col).withColumn("__pid", F.spark_partition_id()))
    local = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(col)))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return local.join(F.broadcast(offsets), "__pid").select(
        col, (F.col("__rn") + F.col("__off")).cast("bigint").alias("idx")
    )


def dense_matrix_arrays(edges: DataFrame, vertices: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The damped matrix as ``i, weights``: one array of N weights per source with out-links.

    Weights are in ascending vertex-id order (position k holds the column of
    the k-th smallest id).  Each row is one record of N numbers, so this form
    suits graphs whose N weights fit in one record.
    """
    n = vertices.count()
    idx = dense_index(vertices)
    cells = transition_weights(edges, n, damping)
    placed = cells.join(idx.select(F.col("id").alias("j"), "idx"), "j")
    rows = placed.groupBy("i").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("m"),
        F.first("teleport").alias("t"),
    )
    weights = F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint")),
        lambda k: F.coalesce(F.try_element_at(F.col("m"), k), F.col("t")),
    )
    return rows.select("i", weights.alias("weights"))


def dense_matrix_lines(edges: DataFrame, vertices: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The damped matrix as text: one ``i<TAB>w1,...,wN`` line per source with out-links."""
    rows = dense_matrix_arrays(edges, vertices, damping)
    text = F.array_join(F.transform("weights", lambda w: w.cast("string")), ",")
    return rows.select("i", F.concat(F.col("i").cast("string"), F.lit("\t"), text).alias("value"))


def dense_transposed_product(rows: DataFrame, vector: DataFrame, vertices: DataFrame) -> DataFrame:
    """``y[j] = sum_i M[i, j] * x[i]`` for dense rows ``i, weights`` and ``id, rank``.

    Each row is scaled by its own vector entry before it is exploded, and the
    products are summed per column position with partial aggregation, so no
    join ever touches the N^2 cells.  Every row needs a vector entry, else the
    job fails.  Returns ``id, rank`` for the columns (vertices) of the matrix.
    """
    x = vector.select(F.col("id").alias("i"), F.col("rank").alias("__x"))
    joined = rows.join(x, "i", "left")
    missing = F.concat(F.lit("no vector entry for row "), F.col("i").cast("string"))
    checked = joined.where(F.when(F.col("__x").isNull(), F.raise_error(missing)).otherwise(F.lit(True)))
    scaled = checked.select(F.posexplode(F.transform("weights", lambda w: w * F.col("__x"))).alias("pos", "p"))
    sums = scaled.groupBy((F.col("pos") + 1).cast("bigint").alias("idx")).agg(F.sum("p").alias("rank"))
    ids = dense_index(vertices)
    return ids.join(sums, "idx").select("id", "rank")


def transition_matrix(edges: DataFrame, vertices: DataFrame, damping: float = DAMPING) -> DataFrame:
    """All cells ``i, j, weight`` of the damped matrix: N per source with out-links.

    Each row is built as one array of N weights and exploded, so no cross join
    is planned; the output is quadratic in the number of vertices by nature.
    """
    v = cut_lineage(vertices.select("id"))
    rows = dense_matrix_arrays(edges, v, damping)
    cells = rows.select("i", F.posexplode("weights").alias("pos", "weight")).select(
        "i", (F.col("pos") + 1).cast("bigint").alias("j"), "weight"
    )
    return matrix_cells_to_ids(cells, v)


def matrix_cells_to_ids(cells: DataFrame, vertices: DataFrame) -> DataFrame:
    """Map the 1-based column positions ``j`` of dense cells back to vertex ids."""
    idx = dense_index(vertices)
    return cells.join(idx.select(F.col("idx").alias("j"), F.col("id").alias("__id")), "j").select(
        "i", F.col("__id").alias("j"), "weight"
    )


# --------------------------------------------------------------------------
# The damped rank step
# --------------------------------------------------------------------------


def content_digest(df: DataFrame) -> str:
    """A name for the rows of ``df``, repeats included, that their order does not change."""
    columns = [F.col(c) for c in df.columns]
    both = [F.sum(h.cast("decimal(20,0)")) for h in (F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))]
    return "|".join(str(x) for x in df.agg(F.count(F.lit(1)), *both).first())


class RankModel:
    """Loop-invariant inputs of the rank step, built once and kept in memory."""

    def __init__(self, edges: DataFrame, vertices: DataFrame, damping: float = DAMPING):
        self.damping = damping
        # Partitioned by id once, so the per-step left join with the
        # contributions (grouped by the same key) moves only those.
        self.vertices = vertices.select("id").repartition("id").persist()
        self.vertex_count = self.vertices.count()
        if self.vertex_count == 0:
            raise ValueError("the graph has no vertices")
        deg = out_degree(edges)
        self.sources = deg.select(F.col("src").alias("id")).persist()
        coef = deg.select("src", (F.lit(damping) / F.col("degree")).alias("coef"))
        self.links: SplitSide = split_by_hot_keys(adjacency(edges), "src").attach(coef).persist()
        self._edges = edges

    @property
    def digest(self) -> str:
        """Names the graph by its vertices and edge lines, in any order."""
        return f"{content_digest(self.vertices)}|{content_digest(self._edges.select('src', 'dst'))}"

    def step(self, ranks: DataFrame, decimals: int | None = None) -> DataFrame:
        """One damped step from ``id, rank`` (every vertex) to the next ``id, rank``."""
        r = ranks.select(F.col("id").alias("src"), "rank")
        contrib = join_split(self.links, r).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("coef") * F.col("rank")).alias("__c")
        )
        live = ranks.join(self.sources, "id", "left_semi").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("__live")
        )
        teleport = (1.0 - self.damping) / self.vertex_count
        nxt = self.vertices.join(contrib.hint("merge"), "id", "left").crossJoin(F.broadcast(live))
        rank = F.lit(teleport) * F.col("__live") + F.coalesce(F.col("__c"), F.lit(0.0))
        if decimals is not None:
            rank = F.bround(rank, decimals)
        return nxt.select("id", rank.alias("rank"))

    def start(self, ranks: DataFrame | None = None, default: float = 1.0) -> DataFrame:
        """Starting vector over all vertices: supplied ranks, else ``default``."""
        base = self.vertices
        if ranks is None:
            return base.select("id", F.lit(default).alias("rank"))
        given = ranks.select("id", F.col("rank").cast("double").alias("__r"))
        return base.join(given, "id", "left").select(
            "id", F.coalesce(F.col("__r"), F.lit(default)).alias("rank")
        )

    def release(self) -> None:
        self.vertices.unpersist()
        self.sources.unpersist()
        self.links.unpersist()


_RANK_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("rank", T.DoubleType())])
_STEP_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("fingerprint", T.StringType())])


def power_iterate(
    model: RankModel,
    ranks: DataFrame,
    iterations: int = ITERATIONS,
    step_decimals: int | None = None,
    store_path: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply the rank step ``iterations`` times, feeding each output back in.

    No convergence test and no normalisation.  With ``store_path`` the vector
    of every completed step is stored there; a later call with the same
    arguments continues after the last whole step, and a finished run returns
    the stored result.  ``stop_after`` ends the call after that many steps, as a
    stopped run would.
    """
    spark = ranks.sparkSession
    store = BatchStore(spark, store_path, _STEP_SCHEMA) if store_path else None
    fingerprint, done, current = "", 0, ranks

    def finished(batch: str) -> DataFrame:
        return store.read("ranks", _RANK_SCHEMA).where(F.col(BATCH) == batch).select("id", "rank")

    if store is not None:
        content = f"{model.damping}|{iterations}|{step_decimals}|{model.digest}|{content_digest(ranks)}"
        fingerprint = hashlib.sha1(content.encode()).hexdigest()
        last = store.entries().orderBy(F.desc("step")).first()
        if last is not None:
            if last["fingerprint"] != fingerprint:
                raise ValueError(f"{store_path} holds a rank run with other arguments or input")
            done, current = last["step"], finished(last[BATCH])
    ran = 0
    while done < iterations:
        if stop_after is not None and ran >= stop_after:
            break
        nxt = model.step(current, step_decimals)
        done += 1
        ran += 1
        if store is not None:
            batch = store.add({"ranks": nxt}, spark.createDataFrame([(done, fingerprint)], _STEP_SCHEMA))
            current = finished(batch)
        else:
            current = cut_lineage(nxt)
    return current


def damped_rank(
    edges: DataFrame,
    vertices: DataFrame,
    ranks: DataFrame | None = None,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    step_decimals: int | None = None,
    normalize: bool = True,
    store_path: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """The damped rank job: ``iterations`` steps, then division by the total.

    Dangling vertices lose their rank and repeated edges leak rank, exactly as
    the step defines.  A zero total gives NULL ranks.
    """
    model = RankModel(edges, vertices, damping)
    start = model.start(ranks)
    result = power_iterate(model, start, iterations, step_decimals, store_path, stop_after)
    # The result is read from a checkpoint or the stored table, so the cached
    # model inputs are no longer needed (with zero steps it is recomputed).
    model.release()
    if normalize:
        out = normalize_sum(result, "rank")
        if step_decimals is not None:
            out = out.withColumn("rank", F.bround("rank", step_decimals))
        return out
    return result


# --------------------------------------------------------------------------
# Textbook PageRank
# --------------------------------------------------------------------------


def _checkpoint_measured(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute one-row ``metrics`` over the saved rows.

    Measuring what was saved counts every row once, also when Spark had to
    compute some of them again.
    """
    saved = cut_lineage(df)
    return saved, saved.agg(*metrics).first().asDict()


def pagerank(
    edges: DataFrame,
    vertices: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank to convergence over distinct non-loop links.

    Rank of dangling pages is spread evenly over all pages, so ranks sum to 1.
    Stops when the largest relative change of a rank falls below
    ``tolerance``; the error is then below about ``tolerance * d / (1-d)``.
    Each iteration checkpoints the new vector and reads from it the change and
    the dangling mass that the next step needs.  Raises
    when ``max_iterations`` do not reach the tolerance.
    """
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    outs = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    v = vertices.select("id").join(outs.withColumnRenamed("src", "id"), "id", "left")
    v = v.select("id", (F.col("out").isNull()).alias("dangling")).repartition("id").persist()
    n = v.count()
    if not n:
        return v.select("id", F.lit(0.0).alias("rank"))
    coef = outs.select("src", (F.lit(1.0) / F.col("out")).alias("coef"))
    side = split_by_hot_keys(links, "src").attach(coef).persist()
    dangling_mass = F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling")
    state, m = _checkpoint_measured(v.select("id", "dangling", F.lit(1.0 / n).alias("rank")), dangling_mass)
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        r = state.select(F.col("id").alias("src"), "rank")
        contrib = join_split(side, r).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("coef") * F.col("rank")).alias("__c")
        )
        spread = damping * (m["dangling"] or 0.0) / n
        nxt = state.join(contrib.hint("merge"), "id", "left").select(
            "id",
            "dangling",
            (F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("__c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("__prev"),
        )
        change = F.max(F.abs(F.col("rank") - F.col("__prev")) / F.col("rank")).alias("change")
        state, m = _checkpoint_measured(nxt, change, dangling_mass)
        state = state.drop("__prev")
        if m["change"] is None or m["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {m.get('change')} after {max_iterations} iterations")
    side.unpersist()
    v.unpersist()
    return state.select("id", "rank")


# --------------------------------------------------------------------------
# Connected components
# --------------------------------------------------------------------------


def _min_neighbour(e: DataFrame) -> DataFrame:
    """For each node of undirected edges ``u, v``: the least of it and its neighbours."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both, both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _large_star(e: DataFrame) -> DataFrame:
    both, m = _min_neighbour(e)
    return both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Edges are oriented larger -> smaller, so each node's group holds its
    # smaller neighbours.
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    to_min = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    self_to_min = m.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_to_min).distinct()


def _all_point_at_roots(e: DataFrame) -> bool:
    """Whether every node of ``e`` points at one node, and that one at none."""
    ends = e.select(F.col("u").alias("id"), F.lit(1).alias("out")).unionByName(e.select(F.col("v").alias("id"), F.lit(0).alias("out")))
    points, root = F.sum("out"), F.min("out") == 0
    return ends.groupBy("id").agg(points.alias("points"), root.alias("root")).where("points > 1 OR (points > 0 AND root)").isEmpty()


def connected_components(
    edges: DataFrame, nodes: DataFrame | None = None, src: str = "src", dst: str = "dst", max_rounds: int = 200
) -> DataFrame:
    """Component of every node, as the smallest node of its component.

    Uses the alternating large-star / small-star rounds of Kiveris et al.
    (2014), which need O(log^2 n) rounds, each a few shuffles.  Link direction
    is ignored.  ``nodes`` (column ``id``) adds nodes that may lie on no edge.
    Returns ``id, component``; raises when ``max_rounds`` do not suffice.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    e = cut_lineage(e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(cut_lineage(_large_star(e))))
        if _all_point_at_roots(e):
            break
    else:
        raise RuntimeError(f"components are not settled after {max_rounds} rounds")
    labels = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("id"), F.col("v").alias("component"))
    labelled = labels.unionByName(roots).distinct()
    if nodes is None:
        return labelled
    return nodes.select("id").distinct().join(labelled, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


# --------------------------------------------------------------------------
# Strongly connected components
# --------------------------------------------------------------------------


def _least_reaching(links: DataFrame) -> tuple[DataFrame, SplitSide, SplitSide]:
    """For each end of ``links``: the least id that reaches it (``up``) and that it reaches (``down``).

    Each step passes on what the step before has changed, until nothing
    changes.  Also returns the links split by source and by target.
    """
    by_src, by_dst = split_by_hot_keys(links, "src").persist(), split_by_hot_keys(links, "dst").persist()
    least = F.least("src", "dst")
    ends = F.array(
        F.struct(F.col("src").alias("id"), F.col("src").alias("up"), least.alias("down")),
        F.struct(F.col("dst").alias("id"), least.alias("up"), F.col("dst").alias("down")),
    )
    state = by_src.rows().select(F.inline(ends)).groupBy("id").agg(F.min("up").alias("up"), F.min("down").alias("down"))
    state = state.withColumns({"up_moved": F.col("up") < F.col("id"), "down_moved": F.col("down") < F.col("id")})
    any_moved = F.count_if(F.col("up_moved") | F.col("down_moved")).alias("moved")
    state, m = _checkpoint_measured(state, any_moved)
    while m["moved"]:
        up = join_split(by_src, state.where("up_moved").select(F.col("id").alias("src"), "up"))
        down = join_split(by_dst, state.where("down_moved").select(F.col("id").alias("dst"), "down"))
        none = F.lit(None).cast(links.schema["src"].dataType)
        passed = up.select(F.col("dst").alias("id"), "up", none.alias("down")).unionByName(
            down.select(F.col("src").alias("id"), none.alias("up"), "down")
        )
        passed = passed.groupBy("id").agg(F.min("up").alias("__up"), F.min("down").alias("__down"))
        step = state.join(passed.hint("merge"), "id", "left").select(
            "id",
            F.least("up", "__up").alias("up"),
            F.least("down", "__down").alias("down"),
            F.coalesce(F.col("__up") < F.col("up"), F.lit(False)).alias("up_moved"),
            F.coalesce(F.col("__down") < F.col("down"), F.lit(False)).alias("down_moved"),
        )
        state, m = _checkpoint_measured(step, any_moved)
    state = state.select("id", "up", "down")
    return state, by_src, by_dst


def strongly_connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Groups of vertices that reach each other: ``id, component, closed``.

    The component is its smallest id; it is closed when no link leaves it.
    A vertex whose least ancestor is also its least descendant shares a cycle
    with it, and so belongs to that vertex's component.  The members of any
    other component agree in both, so links between vertices that differ are
    dropped and the rest is searched again.  Steps per search grow with the
    number of links on the longest shortest path.
    """
    links = cut_lineage(adjacency(edges))
    open_links = links.where(F.col("src") != F.col("dst"))
    found: list[DataFrame] = []
    while not open_links.isEmpty():
        state, by_src, by_dst = _least_reaching(open_links)
        found.append(state.where(F.col("up") == F.col("down")).select("id", F.col("up").alias("component")))
        unsettled = state.where(F.col("up") != F.col("down")).withColumn("part", F.struct("up", "down")).drop("up", "down")
        from_open = cut_lineage(join_split(by_src, unsettled.withColumnsRenamed({"id": "src", "part": "from_part"})))
        both = skew_join(from_open, unsettled.withColumnsRenamed({"id": "dst", "part": "to_part"}), "dst")
        open_links = cut_lineage(both.where(F.col("from_part") == F.col("to_part")).select("src", "dst"))
        by_src.unpersist()
        by_dst.unpersist()
    labels = vertices.select("id").distinct()
    if found:
        labels = labels.join(reduce(DataFrame.unionByName, found), "id", "left")
        labels = labels.select("id", F.coalesce("component", "id").alias("component"))
    else:
        labels = labels.withColumn("component", F.col("id"))
    labels = cut_lineage(labels)
    from_label = cut_lineage(skew_join(links, labels.withColumnsRenamed({"id": "src", "component": "from_component"}), "src"))
    ends = skew_join(from_label, labels.withColumnsRenamed({"id": "dst", "component": "to_component"}), "dst")
    leaving = ends.where(F.col("from_component") != F.col("to_component")).select(F.col("from_component").alias("component"))
    components = labels.select("component").distinct().join(leaving.distinct().withColumn("leaves", F.lit(True)), "component", "left")
    return skew_join(labels, components.select("component", F.col("leaves").isNull().alias("closed")), "component").select(
        "id", "component", "closed"
    )


# --------------------------------------------------------------------------
# Traversal
# --------------------------------------------------------------------------


def hop_distance(spark: SparkSession, edges: DataFrame, start: int, max_hops: int | None = None) -> DataFrame:
    """Fewest directed hops from ``start`` to every reachable vertex: ``id, hops``.

    A breadth-first search, one join per level.  Each level is written once
    and again only when ``LEVELS_APART`` of them become one table.
    """
    side = split_by_hot_keys(adjacency(edges), "src").persist()
    frontier = cut_lineage(spark.range(1).select(F.lit(start).cast("bigint").alias("id"), F.lit(0).alias("hops")))
    levels = [frontier]
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        visited = reduce(DataFrame.unionByName, levels)
        reached = join_split(side, frontier.select(F.col("id").alias("src")))
        nxt = reached.select(F.col("dst").alias("id")).distinct().join(visited.hint("merge"), "id", "left_anti")
        frontier = cut_lineage(nxt.select("id", F.lit(hops).alias("hops")))
        if frontier.isEmpty():
            break
        levels = [*levels, frontier] if len(levels) < LEVELS_APART else [cut_lineage(visited), frontier]
    side.unpersist()
    return reduce(DataFrame.unionByName, levels)


# --------------------------------------------------------------------------
# Hubs and authorities
# --------------------------------------------------------------------------


def _norm(c: str):
    return F.sqrt(F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0))).alias("norm")


def hits(edges: DataFrame, vertices: DataFrame, rounds: int = 20) -> DataFrame:
    """Hub and authority scores after ``rounds`` normalised updates.

    Links are distinct pairs (self-loops kept).  Each round sets
    ``a[j] = sum of h[i] over links i->j`` and then ``h[i] = sum of a[j]``,
    each divided by its Euclidean norm (a zero vector stays zero).  Every
    half-round checkpoints the unnormalised scores of linked pages and reads
    their norm from there, which the next half-round applies.  Pages without links score 0 and join in at the end.
    """
    links = adjacency(edges)
    by_src = split_by_hot_keys(links, "src").persist()
    by_dst = split_by_hot_keys(links, "dst").persist()
    h = by_src.rows().select(F.col("src").alias("id")).distinct()
    h = h.select("id", F.lit(1.0).alias("hub"))
    h_scale = 1.0
    a, a_scale = None, 1.0
    for _ in range(rounds):
        hub = h.select(F.col("id").alias("src"), (F.col("hub") * F.lit(h_scale)).alias("hub"))
        a = join_split(by_src, hub).groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("authority"))
        a, m = _checkpoint_measured(a, _norm("authority"))
        a_scale = 1.0 / m["norm"] if m["norm"] else 0.0
        auth = a.select(F.col("id").alias("dst"), (F.col("authority") * F.lit(a_scale)).alias("authority"))
        h = join_split(by_dst, auth).groupBy(F.col("src").alias("id")).agg(F.sum("authority").alias("hub"))
        h, m = _checkpoint_measured(h, _norm("hub"))
        h_scale = 1.0 / m["norm"] if m["norm"] else 0.0
    by_src.unpersist()
    by_dst.unpersist()
    hub = h.select("id", (F.col("hub") * F.lit(h_scale)).alias("hub"))
    authority = a.select("id", (F.col("authority") * F.lit(a_scale)).alias("authority"))
    scored = vertices.select("id").join(hub, "id", "left").join(authority, "id", "left")
    return scored.select(
        "id", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority")
    )
