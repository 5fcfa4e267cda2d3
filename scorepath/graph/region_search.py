"""Shortest-path search within a single region, run by each task in :mod:`scorepath.graph.lanes`."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LANES_PER_BAND = 16
LANE_COLUMNS = [f"lane_{index}" for index in range(LANES_PER_BAND)]
_UNREACHED = 2**62

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def border_costs(links: pa.Table, entries: pa.Table) -> pa.Table:
    """Compute the per-lane cost from ``entries`` to each reachable ``id`` on the region's border, for each ``band``."""
    region = _Region(links)
    border_vertices = np.unique(region.src[links["border"].to_numpy()])
    results = [np.empty((2 + LANES_PER_BAND, 0), np.int64)]
    for band, costs in region.search(entries):
        reached = border_vertices[costs[:, border_vertices].min(axis=0) < _UNREACHED]
        results.append(
            np.vstack(
                [region.ids[reached], np.full(len(reached), band), costs[:, reached]]
            )
        )
    return pa.table(
        [pa.array(row, mask=row == _UNREACHED) for row in np.hstack(results)],
        ["id", "band", *LANE_COLUMNS],
    )


def find_next_hops(links: pa.Table, entries: pa.Table, num_bands: int) -> pa.Table:
    """Return the links that start a shortest path, with bitmasks of their lanes. ``entries`` must hold final costs."""
    region = _Region(links)
    lane_masks = np.zeros((len(links), num_bands), np.int32)
    for band, costs in region.search(entries):
        for index, lane_costs in enumerate(costs):
            lane_masks[
                lane_costs[region.src] == lane_costs[region.dst] + region.cost, band
            ] |= (1 << index)
    lanes = pa.FixedSizeListArray.from_arrays(lane_masks.ravel(), num_bands).cast(
        pa.list_(pa.int32())
    )
    return (
        links.select(["src", "dst", "cost"])
        .append_column("lanes", lanes)
        .filter(lane_masks.any(axis=1))
    )


class _Region:
    """An in-memory subgraph of symmetric links, with endpoints stored as indices into ``ids``."""

    def __init__(self, links: pa.Table):
        self.ids, self.src, self.degrees = np.unique(
            links["src"].to_numpy(), return_inverse=True, return_counts=True
        )
        self.dst = np.searchsorted(self.ids, links["dst"].to_numpy())
        self.cost = links["cost"].to_numpy()

    def search(self, entries: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each band with its minimum costs by lane and vertex. Only newly improved costs are propagated."""
        order = np.argsort(self.src)
        end_offsets = np.cumsum(self.degrees)
        dst, cost = self.dst[order], self.cost[order]
        bands = entries["band"].to_numpy()
        entry_indices = np.searchsorted(self.ids, entries["id"].to_numpy())
        entry_costs = np.array(
            [entries[lane].fill_null(_UNREACHED).to_numpy() for lane in LANE_COLUMNS]
        )
        for band in np.unique(bands):
            costs = np.full((LANES_PER_BAND, len(self.ids)), _UNREACHED)
            costs[:, entry_indices[bands == band]] = entry_costs[:, bands == band]
            flat_costs = costs.ravel()
            improved = flat_costs < _UNREACHED
            while len(frontier := np.flatnonzero(improved)):
                vertices = frontier % len(self.ids)
                degrees = self.degrees[vertices]
                link_indices = np.arange(degrees.sum()) + np.repeat(
                    end_offsets[vertices] - np.cumsum(degrees), degrees
                )
                targets = np.repeat(frontier - vertices, degrees) + dst[link_indices]
                new_costs = (
                    np.repeat(flat_costs[frontier], degrees) + cost[link_indices]
                )
                update_indices = np.flatnonzero(new_costs < flat_costs[targets])
                np.minimum.at(
                    flat_costs, targets[update_indices], new_costs[update_indices]
                )
                improved[frontier] = False
                improved[targets[update_indices]] = True
            yield band, costs
