"""Exact search for the vectors with the largest inner products, through the pages of an M-tree.

Each page holds vectors that lie close together, below nodes with a centre, a covering radius and
their distance from the page's centre. As |x - q|^2 = |x|^2 + |q|^2 - 2xq, a score that has to be beaten
limits how far away x may be. The triangle inequality then rules out pages, nodes and vectors by
stored distances alone. Queries go in blocks of neighbours. Each block meets the pages best first,
that is in the order of their least possible distance from it, and each meeting narrows the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import stored, table
from freshet.llm.vectors import dots, integers, lists, rows_of, squared_distances, whole_vectors

#: Results of a query, and steps to the unit of a component.
RESULTS, SCALE = 20, 64

#: Vectors in a page and in a node, about; queries in a block; pages that a block meets in one task.
PAGE, NODE, BLOCK, TASK_PAGES = 1024, 64, 512, 512

#: Pages at most; beyond that number they grow, so that the list of their centres doesn't.
MOST_PAGES = 1 << 14

#: Vectors that the first bounds and the regions come from, and regions at most; they decide an order, never a result.
SAMPLE, REGIONS = 2048, 256

#: Less than any score.
NO_SCORE = -(1 << 62)

PLACED = "vec_id long, is_query boolean, region int, component array<int>"
PAGES = "page long, centre array<int>, radius double, largest double, ids array<long>, component array<int>, away array<double>, node_ends array<int>, node_centre array<int>, node_away array<double>, node_largest array<double>"
VISITS = "block long, task int, nearness double, page long, ids array<long>, component array<int>, least array<long>"


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.to_numpy().astype(np.int64).reshape(-1, width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(a, b))


def _reach(norms: np.ndarray, largest: np.ndarray | float, least: np.ndarray) -> np.ndarray:
    """How far from a query a vector of at most the squared length `largest` can be and still score `least`; a little more for rounding."""
    total = norms.astype(np.float64) + largest
    return np.sqrt(np.maximum(0.0, total - 2.0 * least) + 1e-14 * (total + 2.0 * np.abs(least))) * (1 + 1e-9) + 1e-3


def regions(sample: np.ndarray) -> np.ndarray:
    """Different vectors of a sample to gather others around, each followed by the nearest one left."""
    centres = np.unique(sample, axis=0)
    left = np.random.default_rng(0).permutation(len(centres))[:REGIONS].tolist()
    chain = left[:1]
    while len(left) > 1:
        left.remove(chain[-1])
        chain.append(left[int(squared_distances(centres[chain[-1:]], centres[left]).argmin())])
    return centres[chain]


def placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """PLACED: the vectors as whole numbers, with the region whose centre is nearest."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = integers(batch.column("embedding"), centres.shape[1], SCALE)
                region = squared_distances(rows, centres).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("is_query"), pa.array(region.astype(np.int32)), lists(rows.astype(np.int32))], [x.split()[0] for x in PLACED.split(", ")])

    return vectors.select(F.col("vec_id").cast("long"), "is_query", "embedding").mapInArrow(place, PLACED)


def _dealt(rows: DataFrame, size: int) -> Column:
    """Groups of about `size` rows of the same or neighbouring regions, however many rows a region has."""
    counts = {x["region"]: x["count"] for x in rows.groupBy("region").count().collect()}
    sizes = np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)], np.int64)
    starts = F.get(F.lit(np.cumsum(sizes) - sizes), F.col("region"))
    return F.floor((starts + F.pmod(F.xxhash64("vec_id"), F.get(F.lit(np.maximum(1, sizes)), F.col("region")))) / size)


def pages(rows: DataFrame, size: int, width: int) -> DataFrame:
    """PAGES: the vectors by node, within a node by `away`, their distance from its centre."""

    def build(group: pa.Table) -> pa.Table:
        vectors, ids = _matrix(group["component"].combine_chunks().flatten(), width), group["vec_id"].to_numpy()
        middle = np.rint(vectors.mean(axis=0)).astype(np.int64)
        centre = vectors[squared_distances(vectors, middle[None]).argmin()][None]
        outwards = np.argsort(squared_distances(centre, vectors)[0], kind="stable")
        node_centres = np.unique(vectors[outwards[:: max(NODE, len(outwards) // PAGE)]], axis=0)
        away = _distances(vectors, node_centres)
        node = away.argmin(axis=1)
        away = away[np.arange(len(node)), node]
        order = np.lexsort((away, node))
        ends = np.searchsorted(node[order], np.arange(len(node_centres)), "right")
        norms = (vectors * vectors).sum(axis=1)
        largest = np.maximum.reduceat(norms[order], np.append(0, ends[:-1]))
        head = (group["page"][0].as_py(), centre[0], _distances(centre, vectors).max(), float(norms.max()))
        return rows_of(PAGES, [(*head, ids[order], vectors[order].ravel(), away[order], ends, node_centres.ravel(), _distances(centre, node_centres)[0], largest.astype(np.float64))])

    return rows.withColumn("page", _dealt(rows, size)).groupBy("page").applyInArrow(build, PAGES)


class _Block:
    """A block of queries with the best results so far, and the score that each query's next one needs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, results: int):
        self.ids, self.vectors, self.least, self.results = ids, vectors, least.copy(), results
        self.norms = (vectors * vectors).sum(axis=1)
        self.found = [np.empty((3, 0), np.int64)]

    def compare(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = dots(self.vectors[queries], vectors)
        hits = (scores >= self.least[queries, None]) & (ids != self.ids[queries, None])
        query, other = np.nonzero(hits)
        self.found.append(np.array([queries[query], scores[hits], ids[other]]))

    def settle(self) -> np.ndarray:
        """Keep the best results: query, score and id of each."""
        query, score, other = np.concatenate(self.found, axis=1)
        order = np.lexsort((other, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.results - 1
        self.least[query[last]] = score[order][last]
        self.found = [np.array([query, score[order], other[order]])[:, rank < self.results]]
        return self.found[0]

    def rows(self) -> pa.RecordBatch:
        query, score, other = self.settle()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[query], other, score)], ["query_id", "vec_id", "score"])

    def meet(self, page: dict[str, pa.Scalar]) -> None:
        """Compare the block with what a page may hold for it, nearest nodes first."""
        width = self.vectors.shape[1]
        to_page = _distances(self.vectors, _matrix(page["centre"].values, width))
        if (to_page[:, 0] - page["radius"].as_py() > _reach(self.norms, page["largest"].as_py(), self.least)).all():
            return
        ids, away, ends, node_away, largest = (page[x].values.to_numpy() for x in ("ids", "away", "node_ends", "node_away", "node_largest"))
        vectors, starts, radius = _matrix(page["component"].values, width), np.append(0, ends[:-1]), away[ends - 1]
        # By the stored distances of the nodes from the page's centre, before any distance is computed.
        open_nodes = np.abs(to_page - node_away) - radius <= _reach(self.norms[:, None], largest, self.least[:, None])
        nodes = np.flatnonzero(open_nodes.any(axis=0))
        to_node = _distances(self.vectors, _matrix(page["node_centre"].values, width)[nodes])
        gap = to_node - radius[nodes]
        for at in np.argsort(gap.min(axis=0), kind="stable").tolist():
            a, b = starts[nodes[at]], ends[nodes[at]]
            reach = _reach(self.norms, largest[nodes[at]], self.least)
            queries = np.flatnonzero(gap[:, at] <= reach)
            if len(queries):
                # A vector's stored distance from the centre differs by at most the reach from the query's.
                nearest, farthest = (to_node[queries, at] - reach[queries]).min(), (to_node[queries, at] + reach[queries]).max()
                a, b = a + np.searchsorted(away[a:b], nearest), a + np.searchsorted(away[a:b], farthest, "right")
                self.compare(queries, ids[a:b], vectors[a:b])
        self.settle()


def visits(queries: DataFrame, directory: pa.Table, sample: tuple[np.ndarray, np.ndarray], results: int) -> DataFrame:
    """VISITS: for each block of queries, the pages that may hold results; and the queries themselves, in a row without a page.

    The sample's best scores are the first bounds.
    """
    sample_ids, sample_vectors = sample
    width = sample_vectors.shape[1]
    centres, (page, radius, largest) = _matrix(directory["centre"].combine_chunks().flatten(), width), (directory[x].to_numpy() for x in ("page", "radius", "largest"))

    def plan(group: pa.Table) -> pa.Table:
        ids, vectors, block = group["vec_id"].to_numpy(), _matrix(group["component"].combine_chunks().flatten(), width), group["block"][0].as_py()
        scores = np.where(ids[:, None] == sample_ids, NO_SCORE, dots(vectors, sample_vectors))
        least = np.partition(scores, -results, axis=1)[:, -results] if len(sample_ids) >= results else np.full(len(ids), NO_SCORE)
        gap = _distances(vectors, centres) - radius
        chosen = np.flatnonzero((gap <= _reach((vectors * vectors).sum(axis=1)[:, None], largest, least[:, None])).any(axis=0))
        gap = gap.min(axis=0)[chosen]
        tasks = -(-len(chosen) // TASK_PAGES)
        rows = [(block, i % tasks, gap[k], page[chosen[k]], None, None, None) for i, k in enumerate(np.argsort(gap, kind="stable").tolist())]
        return rows_of(VISITS, rows + [(block, i, -np.inf, None, ids, vectors.ravel(), least) for i in range(tasks)])

    return queries.withColumn("block", _dealt(queries, BLOCK)).groupBy("block").applyInArrow(plan, VISITS)


def search(embeddings: DataFrame, is_query: Column, results: int = RESULTS) -> DataFrame:
    """Per query its best results: query_id, rank (from 1), vec_id and score, the inner product of floor(SCALE * x).

    Queries are the rows for which `is_query` holds; each is compared with every row of another
    vec_id. Ties go to the smaller vec_id. A query with fewer others gets them all. Rows without a
    vec_id, and those whose embedding is null or holds null or non-finite components, take no part.
    Of rows that repeat a query's vec_id, the one with the smallest vector is the query. Shorter
    vectors end in zeros.
    """
    vectors, width = whole_vectors(embeddings.where("vec_id is not null"))
    first = vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(SAMPLE).select(F.col("vec_id").cast("long"), "embedding").toArrow()
    sample = first["vec_id"].to_numpy(), integers(first["embedding"].combine_chunks(), width, SCALE)
    rows = stored(placed(vectors.withColumn("is_query", is_query), regions(sample[1]) if len(first) else sample[1]), "placed-vectors")
    tree = stored(pages(rows, max(PAGE, rows.count() // MOST_PAGES), width), "vector-pages")

    queries = rows.where("is_query").groupBy("vec_id").agg(F.min(F.struct("component", "region")).alias("row")).select("vec_id", "row.*")
    planned = stored(visits(queries, tree.select("page", "centre", "radius", "largest").toArrow(), sample, results), "page-visits")
    met = planned.where("page is not null").select("block", "task", "nearness", "page").join(tree, "page")
    met = met.unionByName(planned.where("page is null"), allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for row in range(len(batch)):
                page = {name: batch.column(name)[row] for name in batch.schema.names}
                if page["page"].is_valid:
                    block.meet(page)
                    continue
                if block:
                    yield block.rows()
                block = _Block(page["ids"].values.to_numpy(), _matrix(page["component"].values, width), page["least"].values.to_numpy(), results)
        if block:
            yield block.rows()

    # A block's own row comes before those of its pages.
    found = met.repartition("block", "task").sortWithinPartitions("block", "task", "nearness").mapInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= results)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The best results for every embedding whose id is divisible by 20, among all others."""
    return search(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
