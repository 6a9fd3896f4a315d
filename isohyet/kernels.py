"""NumPy kernels that run inside Spark tasks on groups of bounded size.

This module is pickled by value, so executors need NumPy and pandas but not this package. For
that reason it must not import anything from the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of (node, block) pairs held in memory at once.
_PAIRS_AT_ONCE = 200_000


def clip_histograms(
    values: pd.Series, counts: pd.Series, sigmas: float, tolerance: float
) -> pd.DataFrame:
    """Sigma-clip a batch of histograms, iterating until no outliers remain."""
    n_kept, mean, stddev = np.zeros((3, len(values)))
    hist_idx = np.repeat(np.arange(len(values)), values.map(len))
    value = np.concatenate(values.to_numpy())
    count = np.concatenate(counts.to_numpy())
    while len(hist_idx):
        active, starts = np.unique(hist_idx, return_index=True)
        n_kept[active] = np.add.reduceat(count, starts)
        mean[active] = np.add.reduceat(count * value, starts) / n_kept[active]
        deviation = np.abs(value - mean[hist_idx])
        sum_squares = np.add.reduceat(count * deviation**2, starts)
        stddev[active] = np.sqrt(sum_squares / np.maximum(n_kept[active] - 1, 1))
        is_outlier = deviation > sigmas * stddev[hist_idx] + tolerance
        remaining = ~is_outlier & np.isin(hist_idx, hist_idx[is_outlier])
        hist_idx = hist_idx[remaining]
        value = value[remaining]
        count = count[remaining]
    return pd.DataFrame(
        {"n_kept": n_kept.astype("int64"), "mean_value": mean, "spread": stddev}
    )


def merge_linked(links: pd.DataFrame) -> pd.DataFrame:
    """Map each non-root ``node`` of the ``node_a``-``node_b`` edges to its component's minimum."""
    endpoints, nodes = pd.factorize(
        pd.concat([links["node_a"], links["node_b"]]), sort=True
    )
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        min_root, max_root = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root[root] != root).any():
            root = root[root]
    is_merged = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[is_merged], "root": nodes[root[is_merged]]})


def thin_tile_sites(tile: pd.DataFrame, chord_m: float) -> pd.DataFrame:
    """Return the sites in a tile that are guaranteed to be kept by thinning in ``turn`` order.

    A site on the tile boundary has neighbours outside the tile. Unless a kept site covers it, it
    stays undecided, as does every later site that it could displace.
    """
    tile = tile.sort_values("turn")
    points = tile[["x", "y", "z"]].to_numpy()
    is_undecided = tile["on_rim"].to_numpy(copy=True)
    is_covered = np.zeros(len(tile), dtype=bool)
    is_kept = np.zeros(len(tile), dtype=bool)
    for site_idx, point in enumerate(points):
        if is_covered[site_idx]:
            continue
        in_range = np.linalg.norm(points[site_idx:] - point, axis=1) < chord_m
        if is_undecided[site_idx]:
            is_undecided[site_idx:] |= in_range
        else:
            is_kept[site_idx] = True
            is_covered[site_idx:] |= in_range
    return tile.loc[is_kept, ["station_id", "latitude", "longitude", "record_years"]]


def krige_areas(
    areas: pd.DataFrame,
    *,
    radius_m: float,
    cube_per_distance: float,
    leave_out: bool,
    earth_radius_m: float,
    **variogram: float,
) -> Iterator[pd.DataFrame]:
    """Krige each area's ``nodes`` from the area's ``blocks`` within ``radius_m`` of each node.

    Nodes are flattened (latitude, longitude) pairs, and blocks are flattened (latitude, longitude,
    gauge count, value, side length) tuples. Each node with a block in range produces one row,
    which includes its area's other columns.
    """
    nodes = np.concatenate(areas["nodes"].to_numpy()).reshape(-1, 2)
    blocks = np.concatenate(areas["blocks"].to_numpy()).reshape(-1, 5)
    node_points = _unit_vectors(*nodes.T)
    block_points = _unit_vectors(*blocks.T[:2])
    area_idx = np.repeat(np.arange(len(areas)), areas["nodes"].map(len) // 2)
    area_attrs = areas.drop(columns=["nodes", "blocks"])
    for node, block in _iter_node_block_pairs(
        area_idx, areas["blocks"].map(len).to_numpy() // 5
    ):
        chord = np.linalg.norm(node_points[node] - block_points[block], axis=1)
        distance = 2 * earth_radius_m * np.arcsin((chord / 2).clip(max=1))
        nearby = np.flatnonzero(
            np.floor(distance * 1000 + 0.5) <= np.floor(radius_m * 1000 + 0.5)
        )
        if leave_out:
            nearby = nearby[
                (nodes[node[nearby]] != blocks[block[nearby], :2]).any(axis=1)
            ]
        if not len(nearby):
            continue
        node = node[nearby]
        block = block[nearby]
        distance = distance[nearby]
        n_gauges, value, side = blocks[block, 2:].T
        side = side * 2 ** np.floor(
            np.log2((distance * cube_per_distance / side).clip(min=1))
        )
        cube = np.floor((block_points[block] + 1) * earth_radius_m / side[:, None])
        keys = np.column_stack([node, side, cube])
        block_nodes, merged_blocks = _merge_blocks(
            keys, block_points[block], n_gauges, value
        )
        matched_nodes, starts = np.unique(block_nodes, return_index=True)
        result = area_attrs.iloc[area_idx[matched_nodes]].reset_index(drop=True)
        result[["latitude", "longitude"]] = nodes[matched_nodes]
        result["n_stations"] = np.add.reduceat(merged_blocks[:, 2], starts).astype(
            "int64"
        )
        systems = pd.Series(np.split(merged_blocks.ravel(), 4 * starts[1:]))
        coords = result["latitude"], result["longitude"]
        solution = solve_kriging(
            *coords, systems, earth_radius_m=earth_radius_m, **variogram
        )
        yield result.join(solution)


def solve_kriging(
    latitude: pd.Series,
    longitude: pd.Series,
    blocks: pd.Series,
    *,
    nugget: float,
    sill: float,
    range_m: float,
    slope: float,
    earth_radius_m: float,
) -> pd.DataFrame:
    """Compute the ordinary kriging ``estimate`` and ``variance`` for a batch of nodes.

    Each node's ``blocks`` are flattened (latitude, longitude, gauge count, value) tuples. Nodes
    with the same number of blocks are solved together.
    """
    scale = (nugget + sill + slope * earth_radius_m) or 1.0
    nodes = _unit_vectors(latitude.to_numpy(), longitude.to_numpy())
    sizes = blocks.map(len).to_numpy() // 4
    estimate, variance = np.empty((2, len(blocks)))

    def covariance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chord = np.sqrt((2 - 2 * left @ right.mT).clip(min=0)) * earth_radius_m
        return (sill * np.exp(-chord / range_m) - slope * chord) / scale

    for size in np.unique(sizes):
        mask = sizes == size
        lat, lon, n_gauges, value = np.moveaxis(
            np.stack(blocks[mask]).reshape(-1, size, 4), -1, 0
        )
        points = _unit_vectors(lat, lon)
        # The last row and column constrain the weights to sum to one.
        system = np.ones((len(points), size + 1, size + 1))
        system[:, :-1, :-1] = covariance(points, points)
        system[:, range(size), range(size)] = (sill + nugget / n_gauges) / scale + 1e-9
        system[:, -1, -1] = 0
        rhs = np.ones((len(points), size + 1))
        rhs[:, :-1] = covariance(points, nodes[mask, None])[..., 0]
        solution = np.linalg.solve(system, rhs[..., None])[..., 0]
        estimate[mask] = (solution[:, :-1] * value).sum(axis=1)
        variance[mask] = nugget + sill - scale * (solution * rhs).sum(axis=1)
    return pd.DataFrame({"estimate": estimate, "variance": variance.clip(min=0)})


def _iter_node_block_pairs(
    area_idx: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (node, block) indices pairing each node with every block in its area."""
    n_blocks = sizes[area_idx]
    first_block = (sizes.cumsum() - sizes)[area_idx]
    split_points = np.flatnonzero(np.diff(n_blocks.cumsum() // _PAIRS_AT_ONCE)) + 1
    for nodes in np.split(np.arange(len(area_idx)), split_points):
        counts = n_blocks[nodes]
        offsets = np.repeat(first_block[nodes] - (counts.cumsum() - counts), counts)
        yield np.repeat(nodes, counts), offsets + np.arange(counts.sum())


def _merge_blocks(
    keys: np.ndarray, points: np.ndarray, n_gauges: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate blocks by ``keys``, whose first column is the node index, sorted by node.

    Returns each group's node index, and its latitude, longitude, gauge count and mean value.
    """
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    terms = np.column_stack([points, n_gauges, n_gauges * value])[order]
    x, y, z, n, total = np.add.reduceat(terms, starts).T
    centroid = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return keys[starts, 0].astype(int), np.column_stack([*centroid, n, total / n])


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )
