"""Exact nearest rows within a table, searched in cells around pivot rows.

A sample of rows serves as pivots, and every row belongs to the cell of its nearest
pivot.  The distances to the pivots bound how near any row of another cell can be,
so after a look into its own cell, a row visits only the cells that could still
hold a nearer one.  Cells hold about equally many rows at any table size, so the
rows compared with each row stay level while the table grows.

Equal rows are searched for once, and only their first few can be neighbours of
others, so many copies of one row don't fill a cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.joins import attach
from churnscope.session import checkpoint_root

CELL_ROWS = 128
MOST_PIVOTS = 4096  # the pivots are held by every task; beyond MOST_PIVOTS * CELL_ROWS rows, cells grow
_AT_ONCE = 1024
_PAIRS_AT_ONCE = 1 << 19
_CELLS_IN_TASK = 8


def _distances(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, float]:
    """Distances of rows to pivots, and by how much rounding can have changed them."""
    squares, pivot_squares = (x ** 2).sum(axis=1), (pivots ** 2).sum(axis=1)
    found = np.maximum(squares[:, None] - 2 * x @ pivots.T + pivot_squares, 0)
    return np.sqrt(found), 1e-7 * float(np.sqrt(squares.max(initial=0) + pivot_squares.max(initial=0)))


def _nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query's _id, the ids and squared distances of its ``k`` nearest rows, ties by id.

    One product of matrices finds the rows that can be among the nearest of many queries,
    up to its rounding; only their distances are then worked out exactly.
    """
    ids, x = rows["_id"].to_numpy(), np.stack(rows["_x"].to_numpy())
    squares, k = (x ** 2).sum(axis=1), min(k, len(x))
    step = max(1, _PAIRS_AT_ONCE // len(x))
    for at in range(0, len(queries), step):
        part = queries.iloc[at:at + step]
        points = np.stack(part["_x"].to_numpy())
        own = (points ** 2).sum(axis=1)
        about = squares - 2 * points @ x.T + own[:, None]
        limits = np.partition(about, k - 1, axis=1)[:, k - 1] + 1e-12 * (squares.max() + own)
        query, row = np.nonzero(~(about > limits[:, None]))
        difference = x[row] - points[query]
        squared = np.einsum("ij,ij->i", difference, difference)
        order = np.lexsort((ids[row], squared, query))
        starts = np.searchsorted(query, np.arange(len(part)))
        best = order[starts[:, None] + np.arange(k)]
        yield from zip(part["_id"], ids[row[best]], squared[best], strict=True)


def _with_cells(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), _AT_ONCE):
                part = rows.iloc[at:at + _AT_ONCE]
                distances, slack = _distances(np.stack(part["_x"].to_numpy()), pivots)
                cells = distances.argmin(axis=1)
                yield part.assign(_cell=cells, _reach=distances[np.arange(len(part)), cells] + slack)
    return run


def _bounded_by_own_cell(k: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        queries = cell[cell["_copy"] == 1]
        limits = [distances[-1] if len(distances) == k else np.inf for _, _, distances in _nearest(cell, queries, k)]
        return queries[["_id", "_x"]].assign(_limit=np.sqrt(limits))
    return run


def _visited_cells(pivots: np.ndarray, radii: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), _AT_ONCE):
                part = rows.iloc[at:at + _AT_ONCE]
                distances, slack = _distances(np.stack(part["_x"].to_numpy()), pivots)
                # A row of another cell is nearer to that cell's pivot than to this row's own one.
                least = np.maximum(distances - radii, (distances - distances.min(axis=1, keepdims=True)) / 2) - 2 * slack
                query, cell = np.nonzero((least <= part["_limit"].to_numpy()[:, None] * (1 + 1e-9)) & (radii >= 0))
                yield part[["_id", "_x"]].iloc[query].assign(_cell=cell)
    return run


def _searched(k: int):
    def run(cell: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [(query, ids, distances) for query, ids, distances in _nearest(cell, queries, k)] if len(cell) else []
        return pd.DataFrame(found, columns=["_id", "ids", "distances"])
    return run


def cells_and_visits(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The rows that can be neighbours, by cell, and the cells that each distinct row has to visit."""
    copy = Window.partitionBy("_x").orderBy("_id")
    rows = rows.withColumn("_copy", F.row_number().over(copy)).where(F.col("_copy") <= k).checkpoint(eager=True)
    distinct = rows.where("_copy = 1")
    wanted = min(MOST_PIVOTS, -(-distinct.count() // CELL_ROWS))
    # At most MOST_PIVOTS rows.
    pivots = np.array([r["_x"] for r in distinct.orderBy(F.xxhash64("_x", F.lit(5)), "_x").limit(wanted).select("_x").collect()])
    schema = "_id long, _x array<double>, _copy int"
    # Comparing rows takes long for their few bytes, so the number of tasks follows the cells.
    tasks = max(1, min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), wanted // _CELLS_IN_TASK))
    dealt = rows.repartition(tasks, "_id").mapInPandas(_with_cells(pivots), f"{schema}, _cell int, _reach double")
    cells = dealt.repartition(tasks, "_cell").checkpoint(eager=True)
    radii = np.full(len(pivots), -1.0)
    for r in cells.groupBy("_cell").agg(F.max("_reach").alias("reach")).collect():
        radii[r["_cell"]] = r["reach"]
    limits = cells.groupBy("_cell").applyInPandas(_bounded_by_own_cell(k), "_id long, _x array<double>, _limit double")
    visits = limits.mapInPandas(_visited_cells(pivots, radii), "_id long, _x array<double>, _cell int")
    return cells, visits


def neighbour_lists(rows: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """The ids of each row's ``k`` nearest other rows: (_id, _x, _neighbours), nearest first, ties to the smaller id.

    ``rows`` has a unique ``_id``; distances are Euclidean over ``features``, which
    come back as the array ``_x``.  A table with fewer rows gives shorter lists.
    """
    checkpoint_root(rows.sparkSession)
    # Adding zero turns -0.0 into 0.0, so equal rows have equal arrays.
    points = rows.select("_id", F.array(*[F.col(c).cast("double") + F.lit(0.0) for c in features]).alias("_x")).checkpoint(eager=True)
    if points.isEmpty():
        return points.withColumn("_neighbours", F.array().cast("array<long>"))
    # A row is its own nearest one, so one more is searched for.
    cells, visits = cells_and_visits(points, k + 1)
    parts = visits.groupBy("_cell").cogroup(cells.groupBy("_cell")).applyInPandas(
        lambda queries, cell: _searched(k + 1)(cell, queries), "_id long, ids array<long>, distances array<double>")
    pair = F.explode(F.arrays_zip("distances", "ids"))
    best = (parts.select("_id", pair.alias("pair")).groupBy("_id")
            .agg(F.slice(F.sort_array(F.collect_list("pair")), 1, k + 1)["ids"].alias("_nearest")))
    lists = cells.where("_copy = 1").select("_id", "_x").join(best, "_id").select("_x", "_nearest")
    others = F.slice(F.filter("_nearest", lambda other: other != F.col("_id")), 1, k)
    return attach(points, lists, ["_x"], how="inner").select("_id", "_x", others.alias("_neighbours"))


def nearest_neighbours(rows: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """One row for each neighbour in ``neighbour_lists``: (_id, _nbr, _pos) with _pos from 0."""
    return neighbour_lists(rows, features, k).select("_id", F.posexplode("_neighbours").alias("_pos", "_nbr")).select("_id", "_nbr", "_pos")
