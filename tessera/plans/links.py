"""Jobs over the crawled link graph (``link_edges``), the page catalog and the
starting rank vector (``start_ranks``).

An edge line is split at every tab or comma after trailing separators are
dropped; it is valid when its first two fields are unsigned decimal ids from
1 to 2^63-1.  The vertex set V is every catalog page plus every endpoint of a
valid line.  The rank jobs follow the damped step of
``tessera.operators.graph`` (dangling pages lose rank, repeated lines leak).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import page_address
from tessera.operators import graph, neighbourhoods
from tessera.operators.aggregates import out_degree as out_degree_op
from tessera.operators.aggregates import top_n
from tessera.operators.joins import skew_join
from tessera.operators.matrix import BlockMatrix
from tessera.operators.ordered import numbered
from tessera.operators.records import (
    edge_rejects,
    parse_edges,
    parse_start_ranks,
    start_rank_rejects as start_rank_rejects_op,
    usable_start_ranks,
)
from tessera.session import cut_lineage, scratch_path, stable_dir
from tessera.sources.sinks import ReplacingOutput, write_lines, write_ranks
from tessera.sources.text import load_table, parse_matrix, read_lines, read_pairs, with_dataset

EDGES = "link_edges"
CATALOG = "page_catalog"
RANKS = "start_ranks"


def edge_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, EDGES)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, CATALOG)


def edges(spark: SparkSession, root: str) -> DataFrame:
    """Valid edges ``source_file, line_offset, src, dst``, repeats and loops kept."""
    return parse_edges(edge_lines(spark, root)).select("source_file", "line_offset", "src", "dst")


def vertices(spark: SparkSession, root: str, e: DataFrame | None = None) -> DataFrame:
    """V: catalog page ids plus valid endpoints, column ``id``."""
    e = edges(spark, root) if e is None else e
    return graph.vertex_table(e, catalog(spark, root).select(F.col("page_id").alias("id")))


# SQL pieces shared by the expected-result queries.
_EDGE_PARTS = "regexp_split_to_array(regexp_replace(value, '[\\t,]+$', ''), '[\\t,]')"
_ID_OK = "regexp_full_match({f}, '[0-9]+') AND coalesce(TRY_CAST({f} AS BIGINT) > 0, false)"
_EDGES = f"""
SELECT source_file, line_offset, CAST(p[1] AS BIGINT) AS src, CAST(p[2] AS BIGINT) AS dst
FROM (SELECT *, {_EDGE_PARTS} AS p FROM link_edges)
WHERE coalesce(len(p), 0) >= 2 AND {_ID_OK.format(f='p[1]')} AND {_ID_OK.format(f='p[2]')}
"""
_VERTICES = f"SELECT page_id AS id FROM page_catalog UNION SELECT src FROM ({_EDGES}) UNION SELECT dst FROM ({_EDGES})"


# -- parsing and quarantine --------------------------------------------------

EDGE_LIST_SQL = _EDGES


def edge_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed ids of every valid link line."""
    return edges(spark, root)


EDGE_REJECTS_SQL = f"""
SELECT source_file, line_offset, value,
       CASE WHEN coalesce(len(p), 0) < 2 THEN 'too_few_fields' ELSE 'not_a_number' END AS reason
FROM (SELECT *, {_EDGE_PARTS} AS p FROM link_edges)
WHERE NOT (coalesce(len(p), 0) >= 2 AND {_ID_OK.format(f='p[1]')} AND {_ID_OK.format(f='p[2]')})
"""


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Link lines that are not edges, with the reason."""
    return edge_rejects(edge_lines(spark, root))


_RANK_OK = "regexp_full_match(p[2], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_START_RANKS = f"""
SELECT source_file, line_offset, value, CAST(p[1] AS BIGINT) AS id, CAST(p[2] AS DOUBLE) AS rank
FROM (SELECT *, {_EDGE_PARTS} AS p FROM start_ranks)
WHERE coalesce(len(p), 0) >= 2 AND {_ID_OK.format(f='p[1]')} AND {_RANK_OK}
"""
START_RANK_PARSE_SQL = f"SELECT source_file, line_offset, id, rank FROM ({_START_RANKS})"


def start_rank_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed id and rank of every readable start-rank line."""
    return parse_start_ranks(load_table(spark, root, RANKS)).select("source_file", "line_offset", "id", "rank")


START_RANK_REJECTS_SQL = f"""
WITH r AS ({_START_RANKS}), rep AS (SELECT id FROM r GROUP BY id HAVING count(*) > 1)
SELECT s.source_file, s.line_offset, s.value,
       CASE WHEN r.id IS NULL THEN 'unreadable' WHEN rep.id IS NOT NULL THEN 'repeated_id' ELSE 'bad_rank' END AS reason
FROM start_ranks s
LEFT JOIN r ON s.source_file = r.source_file AND s.line_offset = r.line_offset
LEFT JOIN rep ON rep.id = r.id
WHERE r.id IS NULL OR rep.id IS NOT NULL OR r.rank < 0
"""


def start_rank_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Start-rank lines unusable as a starting rank, with the reason."""
    return start_rank_rejects_op(load_table(spark, root, RANKS))


TAGGED_SQL = """
SELECT CASE WHEN contains(source_file, '/') THEN regexp_extract(source_file, '([^/]*)/[^/]*$', 1) ELSE '' END AS dataset,
       source_file, line_offset, value
FROM (SELECT source_file, line_offset, value FROM link_edges UNION ALL
      SELECT source_file, line_offset, value FROM start_ranks)
"""


def tagged_graph_lines(spark: SparkSession, root: str) -> DataFrame:
    """Edge and start-rank lines as one bag, labelled with their folder name."""
    cols = ["source_file", "line_offset", "value"]
    bag = edge_lines(spark, root).select(*cols).unionByName(load_table(spark, root, RANKS).select(*cols))
    return with_dataset(bag).select("dataset", *cols)


# -- degrees and shape -------------------------------------------------------

OUT_DEGREE_SQL = f"SELECT src, CAST(count(*) AS BIGINT) AS degree FROM ({_EDGES}) GROUP BY src"


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines leaving each page, repeats and self-loops counted."""
    return out_degree_op(edges(spark, root))


ADJACENCY_SQL = f"SELECT DISTINCT src, dst FROM ({_EDGES})"


def adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct directed link once."""
    return graph.adjacency(edges(spark, root))


IN_DEGREE_SQL = f"""
SELECT dst, CAST(count(*) AS BIGINT) AS in_links, CAST(count(DISTINCT src) AS BIGINT) AS sources
FROM ({_EDGES}) GROUP BY dst
"""


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    """Incoming lines and distinct linking pages per page.

    Counted per (dst, src) pair first, so a hub receiving a quarter of all
    links is aggregated by many tasks.
    """
    per_pair = edges(spark, root).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("__n"))
    return per_pair.groupBy("dst").agg(
        F.sum("__n").cast("bigint").alias("in_links"), F.count(F.lit(1)).alias("sources")
    )


DANGLING_SQL = f"""
WITH e AS ({_EDGES}), v AS ({_VERTICES})
SELECT v.id, v.id IN (SELECT page_id FROM page_catalog) AS in_catalog,
       CAST((SELECT count(*) FROM e WHERE e.dst = v.id) AS BIGINT) AS in_links
FROM v WHERE v.id NOT IN (SELECT src FROM e)
"""


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every page of V: ``id, in_catalog, out_links, in_links`` (valid lines), in one aggregation."""

    def seen(page: str, listed: bool, outs: int, ins: int) -> Column:
        columns = [F.col(page).alias("id"), F.lit(listed).alias("listed"), F.lit(outs).alias("outs"), F.lit(ins).alias("ins")]
        return F.struct(*columns)

    ends = edges(spark, root).select(F.inline(F.array(seen("src", False, 1, 0), seen("dst", False, 0, 1))))
    listed = catalog(spark, root).where(F.col("page_id").isNotNull()).select(F.inline(F.array(seen("page_id", True, 0, 0))))
    return ends.unionByName(listed).groupBy("id").agg(
        F.max("listed").alias("in_catalog"), F.sum("outs").alias("out_links"), F.sum("ins").alias("in_links")
    )


def dangling_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of V that are the source of no valid line."""
    return page_links(spark, root).where(F.col("out_links") == 0).select("id", "in_catalog", "in_links")


GRAPH_STATS_SQL = f"""
WITH e AS ({_EDGES}), v AS ({_VERTICES}), d AS (SELECT DISTINCT src, dst FROM e)
SELECT CAST((SELECT count(*) FROM v) AS BIGINT) AS vertices,
       CAST((SELECT count(*) FROM e) AS BIGINT) AS valid_lines,
       CAST((SELECT count(*) FROM link_edges) - (SELECT count(*) FROM e) AS BIGINT) AS rejected_lines,
       CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_links,
       CAST((SELECT count(*) FROM d WHERE src = dst) AS BIGINT) AS self_loops,
       CAST((SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e)) AS BIGINT) AS dangling,
       CAST((SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e) AND id NOT IN (SELECT dst FROM e)) AS BIGINT) AS isolated
"""


def link_graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary: vertices, valid and rejected lines, links, loops, dangling, isolated."""
    per_vertex = page_links(spark, root).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_links"), F.lit(0)).alias("valid_lines"),
        F.count_if(F.col("out_links") == 0).cast("bigint").alias("dangling"),
        F.count_if((F.col("out_links") == 0) & (F.col("in_links") == 0)).cast("bigint").alias("isolated"),
    )
    per_line = edge_lines(spark, root).agg(F.count(F.lit(1)).alias("__all"))
    per_link = graph.adjacency(edges(spark, root)).agg(
        F.count(F.lit(1)).alias("distinct_links"),
        F.count_if(F.col("src") == F.col("dst")).cast("bigint").alias("self_loops"),
    )
    row = per_vertex.crossJoin(per_line).crossJoin(per_link)
    return row.select(
        "vertices",
        "valid_lines",
        (F.col("__all") - F.col("valid_lines")).alias("rejected_lines"),
        "distinct_links",
        "self_loops",
        "dangling",
        "isolated",
    )


URL_ALIASES_SQL = """
SELECT url, list_sort(list(DISTINCT page_id)) AS page_ids FROM page_catalog GROUP BY url HAVING count(DISTINCT page_id) >= 2
"""


def url_aliases(spark: SparkSession, root: str) -> DataFrame:
    """URLs listed under two or more page ids, with the sorted ids."""
    pairs = catalog(spark, root).select("url", "page_id").distinct()
    g = pairs.groupBy("url").agg(F.array_sort(F.collect_list("page_id")).alias("page_ids"))
    return g.where(F.size("page_ids") >= 2)


RECIPROCAL_SQL = f"""
WITH d AS (SELECT DISTINCT src, dst FROM ({_EDGES}))
SELECT x.src AS a, x.dst AS b FROM d x JOIN d y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different pages linking to each other (a < b)."""
    d = graph.adjacency(edges(spark, root))
    fwd = d.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = d.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.join(back, ["a", "b"])


# -- hosts -------------------------------------------------------------------

HOST_LINKS_SQL = f"""
WITH e AS ({_EDGES}), h AS (SELECT page_id, lower(host) AS host FROM page_catalog WHERE host IS NOT NULL)
SELECT s.host AS from_host, t.host AS to_host, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT (e.src, e.dst)) AS BIGINT) AS page_pairs
FROM e JOIN h s ON s.page_id = e.src JOIN h t ON t.page_id = e.dst GROUP BY 1, 2
"""


def host_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Link lines and distinct page pairs between hosts.

    Lines are reduced to counts per page pair before the catalog joins, so
    repeated lines are joined once.
    """
    pairs = edges(spark, root).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("__n"))
    hosts = catalog(spark, root).where(F.col("host").isNotNull()).select(
        F.col("page_id"), F.lower("host").alias("host")
    )
    # Hub pages receive a large share of the links: the join on the target
    # page splits those hot keys off and broadcasts their host rows.
    with_from = pairs.join(hosts.select(F.col("page_id").alias("src"), F.col("host").alias("from_host")), "src")
    to_hosts = hosts.select(F.col("page_id").alias("dst"), F.col("host").alias("to_host"))
    j = skew_join(cut_lineage(with_from), to_hosts, "dst")
    return j.groupBy("from_host", "to_host").agg(
        F.sum("__n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("page_pairs")
    )


def host_pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    """Textbook PageRank of hosts: each pair of linked hosts is one link."""
    hosts = catalog(spark, root).where(F.col("host").isNotNull()).select(F.lower("host").alias("id")).distinct()
    pairs = host_link_graph(spark, root).select(F.col("from_host").alias("src"), F.col("to_host").alias("dst"))
    return graph.pagerank(cut_lineage(pairs), hosts).select(F.col("id").alias("host"), "rank")


BROKEN_LINKS_SQL = f"""
SELECT e.src, e.dst, s.url AS src_url, t.url AS dst_url, t.http_status, CAST(count(*) AS BIGINT) AS lines
FROM ({_EDGES}) e JOIN page_catalog t ON t.page_id = e.dst LEFT JOIN page_catalog s ON s.page_id = e.src
WHERE t.http_status BETWEEN 400 AND 599 GROUP BY ALL
"""


def broken_link_report(spark: SparkSession, root: str) -> DataFrame:
    """Links to pages whose last fetch failed, with both URLs.

    Lines are counted per page pair before the catalog joins; a failed page
    that very many pages link to is joined by broadcast.
    """
    pages = catalog(spark, root)
    failed = pages.where(F.col("http_status").between(400, 599)).select(
        F.col("page_id").alias("dst"), F.col("url").alias("dst_url"), "http_status"
    )
    pairs = edges(spark, root).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))
    broken = skew_join(cut_lineage(pairs), failed, "dst")
    sources = pages.select(F.col("page_id").alias("src"), F.col("url").alias("src_url"))
    return broken.join(sources, "src", "left").select("src", "dst", "src_url", "dst_url", "http_status", "lines")


# -- one id for every page -----------------------------------------------------

_MERGED_PAGES = """
SELECT page_id, min(page_id) OVER (PARTITION BY regexp_replace(lower_host || rest, '/$', '')) AS merged
FROM (SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_host,
             substr(u, length(host) + 1) AS rest
      FROM (SELECT page_id, u, regexp_extract(u, '^[^/?#]*') AS host
            FROM (SELECT page_id, regexp_replace(url, '^https?://', '', 'i') AS u FROM page_catalog)))
"""
MERGED_LINKS_SQL = f"""
WITH m AS ({_MERGED_PAGES})
SELECT coalesce(s.merged, e.src) AS src, coalesce(t.merged, e.dst) AS dst, CAST(count(*) AS BIGINT) AS lines
FROM ({_EDGES}) e LEFT JOIN m s ON s.page_id = e.src LEFT JOIN m t ON t.page_id = e.dst
WHERE coalesce(s.merged, e.src) <> coalesce(t.merged, e.dst) GROUP BY 1, 2
"""


def merge_pages(pages: DataFrame) -> DataFrame:
    """``page_id, merged_id`` of every catalog page; pages with the same address share the smallest id.

    Addresses are compared by :func:`tessera.functions.text.page_address`.
    """
    named = pages.select("page_id", page_address("url").alias("address"))
    smallest = named.groupBy("address").agg(F.min("page_id").alias("merged_id"))
    # A page without a URL keeps its own id.
    return named.join(smallest, "address", "left").select("page_id", F.coalesce("merged_id", "page_id").alias("merged_id"))


def merge_links(links: DataFrame, merged: DataFrame) -> DataFrame:
    """Links ``src, dst, lines`` between merged pages; those inside one page are left out."""
    moved = merged.where(F.col("page_id") != F.col("merged_id"))
    for end in ("src", "dst"):
        renamed = moved.select(F.col("page_id").alias(end), F.col("merged_id").alias("__to"))
        links = links.join(renamed, end, "left").withColumn(end, F.coalesce("__to", end)).drop("__to")
    return links.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("lines").alias("lines"))


def run_merged_link_graph_job(links: DataFrame, pages: DataFrame, output: str) -> DataFrame:
    """Write the merged id of every page and the links between merged pages as parquet tables."""
    spark = links.sparkSession
    merge_pages(pages).write.mode("errorifexists").parquet(f"{output}/pages")
    merged = spark.read.schema("page_id bigint, merged_id bigint").parquet(f"{output}/pages")
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))
    merge_links(counted, merged).write.mode("errorifexists").parquet(f"{output}/links")
    return spark.read.schema("src bigint, dst bigint, lines bigint").parquet(f"{output}/links")


def merged_link_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """Links between pages after ids that stand for the same page are merged, so that ranks aren't split."""
    return run_merged_link_graph_job(edges(spark, root), catalog(spark, root), scratch_path(spark, "merged-links"))


# -- what to fetch next --------------------------------------------------------

CRAWL_QUEUE_SQL = f"""
WITH due AS (
  SELECT e.dst AS id, t.url, count(DISTINCT lower(s.host)) AS linking_hosts, count(DISTINCT e.src) AS linking_pages
  FROM ({_EDGES}) e LEFT JOIN page_catalog t ON t.page_id = e.dst LEFT JOIN page_catalog s ON s.page_id = e.src
  WHERE e.src <> e.dst AND t.fetched_at IS NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY linking_hosts DESC, linking_pages DESC, id) AS position, id, url, linking_hosts, linking_pages
FROM due
"""


def crawl_queue(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Linked pages that were never fetched, with the numbers of hosts and pages that link to them.

    Links are counted per page and linking host first, so a page with very
    many links is spread over the hosts they come from.
    """
    fetched = pages.where(F.col("fetched_at").isNotNull()).select(F.col("page_id").alias("dst"))
    pairs = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().join(fetched, "dst", "left_anti")
    hosts = pages.select(F.col("page_id").alias("src"), F.lower("host").alias("host"))
    by_host = pairs.join(hosts, "src", "left").groupBy("dst", "host").agg(F.count(F.lit(1)).alias("n"))
    due = by_host.groupBy(F.col("dst").alias("id")).agg(
        F.count("host").alias("linking_hosts"), F.sum("n").alias("linking_pages")
    )
    urls = pages.select(F.col("page_id").alias("id"), "url")
    return due.join(urls, "id", "left").select("id", "url", "linking_hosts", "linking_pages")


def run_crawl_queue_job(links: DataFrame, pages: DataFrame, output: str) -> DataFrame:
    """Write the crawl queue to ``output`` in order of its ``position``, from 1."""
    order = [F.desc("linking_hosts"), F.desc("linking_pages"), F.col("id")]
    queue = numbered(crawl_queue(links, pages), order, "position")
    queue.select("position", "id", "url", "linking_hosts", "linking_pages").write.mode("errorifexists").parquet(output)
    schema = "position bigint, id bigint, url string, linking_hosts bigint, linking_pages bigint"
    return links.sparkSession.read.schema(schema).parquet(output)


def crawl_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Every linked page that was never fetched, pages linked from most hosts first."""
    return run_crawl_queue_job(edges(spark, root), catalog(spark, root), scratch_path(spark, "crawl-queue"))


# -- the damped rank job ------------------------------------------------------


def rank_steps_sql(steps: int, start: str = "SELECT id, 1.0::DOUBLE AS rank FROM v", normalize: bool = True) -> str:
    """DuckDB SQL for ``steps`` damped rank steps over the valid edges."""
    ctes = [
        f"e AS ({_EDGES})",
        f"v AS ({_VERTICES})",
        "n AS (SELECT count(*)::DOUBLE AS n FROM v)",
        "deg AS (SELECT src, count(*) AS deg FROM e GROUP BY src)",
        "w AS (SELECT l.src, l.dst, 0.85 / deg.deg AS coef FROM (SELECT DISTINCT src, dst FROM e) l JOIN deg USING (src))",
        f"r0 AS ({start})",
    ]
    for k in range(1, steps + 1):
        p = f"r{k - 1}"
        ctes.append(
            f"r{k} AS (SELECT v.id, 0.15 / n.n * (SELECT coalesce(sum(rank), 0) FROM {p} WHERE id IN (SELECT src FROM deg))"
            f" + coalesce(c.s, 0) AS rank FROM v CROSS JOIN n LEFT JOIN"
            f" (SELECT w.dst, sum(w.coef * {p}.rank) AS s FROM w JOIN {p} ON w.src = {p}.id GROUP BY w.dst) c"
            f" ON c.dst = v.id)"
        )
    last = f"r{steps}"
    body = "WITH " + ",\n".join(ctes)
    if normalize:
        return body + f"\nSELECT id, CASE WHEN t.s <> 0 THEN rank / t.s END AS rank FROM {last}, (SELECT sum(rank) AS s FROM {last}) t"
    return body + f"\nSELECT id, rank FROM {last}"


_START_VECTOR = f"""SELECT v.id, coalesce(u.rank, 1.0) AS rank FROM v LEFT JOIN (
        SELECT id, min(rank) AS rank FROM ({_START_RANKS}) GROUP BY id HAVING count(*) = 1 AND min(rank) >= 0) u
        ON u.id = v.id"""
PAGERANK_SQL = rank_steps_sql(3)
PAGERANK_UNNORMALIZED_SQL = rank_steps_sql(3, normalize=False)
SINGLE_RANK_STEP_SQL = rank_steps_sql(1, normalize=False)
PAGERANK_FROM_START_SQL = rank_steps_sql(3, start=_START_VECTOR)


def graph_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Valid edges (``src, dst``) and V, checkpointed.

    The iterative jobs read the edge list many times; parsing the text lines
    once and keeping 16 bytes per edge avoids re-reading and re-parsing the
    input on every pass.
    """
    e = cut_lineage(edges(spark, root).select("src", "dst"))
    return e, cut_lineage(vertices(spark, root, e))


def rank_job(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    e, v = graph_inputs(spark, root)
    return graph.damped_rank(e, v, **kwargs)


def run_pagerank_job(
    spark: SparkSession, root: str, output: str, quarantine: str, from_start_ranks: bool = False, **kwargs
) -> DataFrame:
    """The rank job, file to file.

    Invalid edge lines go to ``quarantine/edges`` (parquet).  With
    ``from_start_ranks`` the usable start-rank lines give the first vector and
    the others go to ``quarantine/start_ranks``.  Ranks are written as
    ``id<TAB>rank`` lines with six decimals to ``output``, replacing the
    output of an earlier run (in a new folder below it).
    """
    edge_rejects(edge_lines(spark, root)).write.mode("errorifexists").parquet(f"{quarantine}/edges")
    if from_start_ranks:
        start_rank_rejects(spark, root).write.mode("errorifexists").parquet(f"{quarantine}/start_ranks")
        kwargs["ranks"] = usable_start_ranks(load_table(spark, root, RANKS))
    ranks = rank_job(spark, root, **kwargs)
    ReplacingOutput(spark, output).write(lambda folder: write_ranks(ranks, folder))
    return ranks


def read_rank_output(spark: SparkSession, folder: str) -> DataFrame:
    return read_pairs(spark, folder, ("id", "rank"), ("bigint", "double"))


def pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised ranks after three damped steps (unrounded doubles).

    Also writes them as text, replacing the last run's, and quarantines
    invalid edge lines, both in the shared folder.
    """
    return run_pagerank_job(spark, root, f"{stable_dir(spark)}/pagerank/ranks", scratch_path(spark, "pagerank-rejects"))


def pagerank_unnormalized(spark: SparkSession, root: str) -> DataFrame:
    """The three damped steps without the final division by the total."""
    return rank_job(spark, root, normalize=False)


def single_rank_step(spark: SparkSession, root: str) -> DataFrame:
    """One damped step from 1.0 per page, unrounded and unnormalised."""
    return rank_job(spark, root, iterations=1, normalize=False)


def pagerank_from_start_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The rank job started from the usable start-rank lines (1.0 elsewhere).

    Writes and quarantines as :func:`pagerank_job` does, start-rank lines included.
    """
    output = f"{stable_dir(spark)}/pagerank/ranks-from-start"
    return run_pagerank_job(spark, root, output, scratch_path(spark, "pagerank-rejects"), from_start_ranks=True)


def pagerank_restart(spark: SparkSession, root: str) -> DataFrame:
    """The resumable rank job, keeping its step vectors below the checkpoint folder.

    The state folder is named after the graph's content and the rank
    parameters, so a stopped run of the same input resumes where it left off,
    in a new session too, a finished one is read back, and changed input
    starts afresh.
    """
    e, v = graph_inputs(spark, root)
    content = f"{graph.content_digest(v)}|{graph.content_digest(e)}|{graph.DAMPING}|{graph.ITERATIONS}"
    key = hashlib.sha1(content.encode()).hexdigest()[:16]
    state = f"{stable_dir(spark)}/tessera-pagerank-state-{key}"
    return graph.damped_rank(e, v, store_path=state)


def pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    """Textbook PageRank to convergence (distinct non-loop links, dangling rank spread)."""
    e, v = graph_inputs(spark, root)
    return graph.pagerank(e, v)


TOP_RANKED_SQL = f"""
WITH r AS ({PAGERANK_SQL.replace('SELECT id, CASE', 'SELECT id AS rid, CASE', 1)})
SELECT CAST(row_number() OVER (ORDER BY rank DESC, rid) AS INTEGER) AS position, rid AS id, rank, c.url
FROM r LEFT JOIN page_catalog c ON c.page_id = r.rid ORDER BY position LIMIT 100
"""


def top_ranked_pages(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-ranked pages with their URLs."""
    ranks = rank_job(spark, root)
    best = top_n(ranks, [F.col("rank").desc(), F.col("id").asc()], n, "position")
    # The catalog meets the n ids first, so only their rows move.
    urls = catalog(spark, root).select(F.col("page_id").alias("id"), "url")
    urls = urls.join(F.broadcast(best.select("id")), "id", "left_semi")
    return best.join(urls, "id", "left").select("position", "id", "rank", "url")


HOST_RANK_SQL = f"""
WITH r AS ({PAGERANK_SQL.replace('SELECT id, CASE', 'SELECT id AS rid, CASE', 1)})
SELECT lower(c.host) AS host, CAST(count(*) AS BIGINT) AS pages, sum(rank) AS rank_total
FROM r LEFT JOIN page_catalog c ON c.page_id = r.rid GROUP BY 1
"""


def host_rank_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of normalised ranks and page count per lower-cased host."""
    ranks = rank_job(spark, root)
    hosts = catalog(spark, root).select(F.col("page_id").alias("id"), F.lower("host").alias("host"))
    j = ranks.join(hosts, "id", "left")
    return j.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total"))


LINK_WEIGHTS_SQL = f"""
WITH e AS ({_EDGES}), v AS ({_VERTICES}), n AS (SELECT count(*)::DOUBLE AS n FROM v),
deg AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT l.src AS i, l.dst AS j, 0.15 / n.n + 0.85 / deg.deg AS weight, 0.15 / n.n AS teleport
FROM (SELECT DISTINCT src, dst FROM e) l JOIN deg USING (src) CROSS JOIN n
"""


def link_transition_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sparse cells of the damped matrix: explicit link weight plus teleport share."""
    e, v = graph_inputs(spark, root)
    return graph.transition_weights(e, v.count())


LINK_PRODUCT_SQL = f"SELECT id, rank AS product FROM ({rank_steps_sql(1, start=_START_VECTOR, normalize=False)})"


def link_matrix_product(spark: SparkSession, root: str) -> DataFrame:
    """The transposed damped link matrix times the start ranks (1.0 where a page has none).

    The link weights are written in blocks and read back.  The teleport share,
    equal in all cells of a row, is added as one number.
    """
    e, v = graph_inputs(spark, root)
    path = scratch_path(spark, "link-matrix")
    BlockMatrix.of_cells(cut_lineage(graph.link_shares(e)), v).write(path)
    given = usable_start_ranks(load_table(spark, root, RANKS)).select("id", "rank")
    start = v.join(given, "id", "left").select("id", F.coalesce("rank", F.lit(1.0)).alias("value"))
    live = start.join(e.select(F.col("src").alias("id")), "id", "left_semi").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("live"))
    linked = BlockMatrix.read(spark, path).transpose().times(start)
    teleport = F.lit((1 - graph.DAMPING) / max(1, v.count()))
    return linked.crossJoin(F.broadcast(live)).select("id", (teleport * F.col("live") + F.col("value")).alias("product"))


def dense_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """The damped matrix written as N-weight text rows and read back into cells.

    Returns ``i, j, weight`` for every cell of every row with out-links.  The
    text form has one line of N numbers per source page, so it is quadratic
    in the number of pages by nature.
    """
    e, v = graph_inputs(spark, root)
    out = scratch_path(spark, "dense-matrix")
    write_lines(graph.dense_matrix_lines(e, v).orderBy("i"), out, F.col("value"))
    cells = parse_matrix(read_lines(spark, out))
    return graph.matrix_cells_to_ids(cells, v)


def dense_rank_step(spark: SparkSession, root: str) -> DataFrame:
    """One rank step as a dense matrix-vector product, from 1.0 per page.

    Multiplies the transposed dense damped matrix by the vector, row by row;
    equals the sparse ``single_rank_step`` for every vertex, at a cost
    quadratic in the number of pages.
    """
    e, v = graph_inputs(spark, root)
    rows = graph.dense_matrix_arrays(e, v)
    ones = v.select("id", F.lit(1.0).alias("rank"))
    return graph.dense_transposed_product(rows, ones, v)


# -- other graph algorithms --------------------------------------------------


def weakly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Component (smallest id) of every page, link direction ignored."""
    e, v = graph_inputs(spark, root)
    return graph.connected_components(e, v)


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of pages that reach each other along links, and whether links leave them."""
    e, v = graph_inputs(spark, root)
    return graph.strongly_connected_components(e, v)


def hop_distance_from_hub(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Fewest directed hops from page ``start`` to every page it reaches."""
    return graph.hop_distance(spark, edges(spark, root), start).select("id", F.col("hops").cast("int"))


def hits_scores(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Hub and authority scores after ``rounds`` normalised updates."""
    e, v = graph_inputs(spark, root)
    return graph.hits(e, v, rounds).select("id", "hub", "authority")


def personalised_pagerank(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Pages most closely tied to page ``start``, by ranks whose jumps all return to it."""
    return neighbourhoods.personalised_rank(spark, edges(spark, root), start)


_NEIGHBOURS = f"SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({_EDGES}) WHERE src <> dst"
PAGE_CLUSTERING_SQL = f"""
WITH p AS ({_NEIGHBOURS}), v AS ({_VERTICES}),
n AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id),
t AS (SELECT x.a, x.b, y.b AS c FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b),
k AS (SELECT id, count(*) AS t FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN k USING (id)
"""


def page_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every page, link direction ignored."""
    e, v = graph_inputs(spark, root)
    return neighbourhoods.clustering(e, v)


def page_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """How deep each page lies in the dense core of the link graph."""
    e, v = graph_inputs(spark, root)
    return neighbourhoods.core_numbers(e, v)


ORACLES = {
    "merged_link_graph_job": (merged_link_graph_job, MERGED_LINKS_SQL),
    "crawl_queue_job": (crawl_queue_job, CRAWL_QUEUE_SQL),
    "edge_list_parse": (edge_list_parse, EDGE_LIST_SQL),
    "edge_line_rejects": (edge_line_rejects, EDGE_REJECTS_SQL),
    "start_rank_parse": (start_rank_parse, START_RANK_PARSE_SQL),
    "start_rank_rejects": (start_rank_rejects, START_RANK_REJECTS_SQL),
    "tagged_graph_lines": (tagged_graph_lines, TAGGED_SQL),
    "out_degree": (out_degree, OUT_DEGREE_SQL),
    "adjacency_edges": (adjacency_edges, ADJACENCY_SQL),
    "in_degree": (in_degree, IN_DEGREE_SQL),
    "dangling_pages": (dangling_pages, DANGLING_SQL),
    "link_graph_stats": (link_graph_stats, GRAPH_STATS_SQL),
    "url_aliases": (url_aliases, URL_ALIASES_SQL),
    "reciprocal_links": (reciprocal_links, RECIPROCAL_SQL),
    "host_link_graph": (host_link_graph, HOST_LINKS_SQL),
    "broken_link_report": (broken_link_report, BROKEN_LINKS_SQL),
    "pagerank_job": (pagerank_job, PAGERANK_SQL),
    "pagerank_unnormalized": (pagerank_unnormalized, PAGERANK_UNNORMALIZED_SQL),
    "single_rank_step": (single_rank_step, SINGLE_RANK_STEP_SQL),
    "pagerank_from_start_ranks": (pagerank_from_start_ranks, PAGERANK_FROM_START_SQL),
    "pagerank_restart": (pagerank_restart, PAGERANK_SQL),
    "top_ranked_pages": (top_ranked_pages, TOP_RANKED_SQL),
    "host_rank_totals": (host_rank_totals, HOST_RANK_SQL),
    "link_transition_weights": (link_transition_weights, LINK_WEIGHTS_SQL),
    "link_matrix_product": (link_matrix_product, LINK_PRODUCT_SQL),
    "page_clustering": (page_clustering, PAGE_CLUSTERING_SQL),
    "dense_rank_step": (dense_rank_step, SINGLE_RANK_STEP_SQL),
}
