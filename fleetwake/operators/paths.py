"""Shortest paths over links between neighbouring map cells.

Relaxing one link per Spark job would take as many jobs as the longest path has cells. Instead the
map is partitioned into square tiles, a task solves a whole tile at once, and another iteration is
needed only when a path crosses a tile boundary. A tile holds at most eight links per cell.
"""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.workspace import checkpoint_dataframe, written

# About 9 by 6 km in central Europe, so one city is spread across a dozen tasks.
TILE_CELLS = 16

_TILE_KEY = ["tile_y", "tile_x"]
_REACHED_SCHEMA = "cell_y bigint, cell_x bigint, cost double, pending boolean"


def compute_shortest_paths(
    links: DataFrame, sources: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return ``cell_y``, ``cell_x`` and minimum total ``cost`` per cell reachable from ``sources``.

    A link is a directed edge from ``cell_y``, ``cell_x`` to ``next_y``, ``next_x`` with a
    non-negative ``cost``.
    """
    tile_columns = {
        f"tile_{axis}": F.floor(F.col(f"cell_{axis}") / tile_cells) for axis in "yx"
    }
    same_tile = [
        F.floor(F.col(f"next_{axis}") / tile_cells) == tile_columns[f"tile_{axis}"]
        for axis in "yx"
    ]
    tiled_links = written(
        links.withColumns(
            {**tile_columns, "leaves_tile": ~(same_tile[0] & same_tile[1])}
        )
    )

    # A cell is pending until its outgoing links have been relaxed at its current cost.
    reached = checkpoint_dataframe(
        sources.withColumns({"cost": F.lit(0.0), "pending": F.lit(True)})
    )
    while not reached.where("pending").isEmpty():
        known = reached.withColumns(tile_columns)
        active_tiles = known.where("pending").select(_TILE_KEY).distinct()
        cost_updates = (
            known.join(active_tiles, _TILE_KEY, "left_semi")
            .groupBy(_TILE_KEY)
            .cogroup(
                tiled_links.join(active_tiles, _TILE_KEY, "left_semi").groupBy(
                    _TILE_KEY
                )
            )
            .applyInPandas(_run_tile_dijkstra, _REACHED_SCHEMA)
        )
        reached = written(
            reached.withColumn("pending", F.lit(False))
            .unionByName(cost_updates)
            .groupBy("cell_y", "cell_x")
            .agg(F.min(F.struct("cost", "pending")).alias("best"))
            .select("cell_y", "cell_x", "best.*")
        )
    return reached.drop("pending")


def _run_tile_dijkstra(known: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm from a tile's pending cells and return cells whose cost improved."""
    outgoing_links = defaultdict(list)
    for link in links.itertuples():
        outgoing_links[link.cell_y, link.cell_x].append(link)
    best_costs = {(row.cell_y, row.cell_x): row.cost for row in known.itertuples()}
    pending = known[known["pending"]].itertuples()
    queue = sorted((row.cost, (row.cell_y, row.cell_x)) for row in pending)
    improved = {}
    while queue:
        cost, cell = heapq.heappop(queue)
        if cost > best_costs[cell]:
            continue
        for link in outgoing_links[cell]:
            target = (link.next_y, link.next_x)
            new_cost = cost + link.cost
            if new_cost < best_costs.get(target, math.inf):
                best_costs[target] = new_cost
                improved[target] = (*target, new_cost, link.leaves_tile)
                heapq.heappush(queue, (new_cost, target))
    return pd.DataFrame(
        improved.values(), columns=["cell_y", "cell_x", "cost", "pending"]
    )
