"""Tests for kriging all nodes in an area from a shared list of gauge blocks."""

import numpy as np
import pandas as pd

from isohyet import kernels
from isohyet.models import kriging
from tests.builders import make_df
from tests.test_kriging import (
    BLOCK_M,
    GAUGE_SCHEMA,
    NODE_SCHEMA,
    RADIUS_M,
    TRUE_VARIOGRAM,
)


def test_shuffles_do_not_partition_by_node(spark, capsys):
    blocks = kriging.aggregate_gauge_blocks(
        make_df(spark, [(2017, 1, 0.0, 0.0, 5.0)], GAUGE_SCHEMA), BLOCK_M
    )
    kriging.krige(
        blocks, make_df(spark, [(1.0, 1.0)], NODE_SCHEMA), TRUE_VARIOGRAM, RADIUS_M
    ).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("latitude" in line for line in shuffles)


def test_leave_one_out_matches_explicit_block_removal_regardless_of_batching(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    positions = rng.uniform((40, 0), (44, 5), (60, 2))
    blocks = np.column_stack(
        [positions, rng.integers(1, 9, (60, 2)), np.full(60, BLOCK_M)]
    )
    model_params = {
        "radius_m": RADIUS_M,
        "cube_per_distance": 0.5,
        "earth_radius_m": 6_371_000.0,
    }

    def run_kriging(areas, leave_out):
        areas = pd.DataFrame(areas, columns=["nodes", "blocks"])
        batches = kernels.krige_areas(
            areas, leave_out=leave_out, **model_params, **vars(TRUE_VARIOGRAM)
        )
        return pd.concat(batches, ignore_index=True)

    expected = run_kriging(
        [(positions[n], np.delete(blocks, n, 0).ravel()) for n in range(60)], False
    )
    monkeypatch.setattr(kernels, "_PAIRS_AT_ONCE", 200)
    pd.testing.assert_frame_equal(
        run_kriging([(positions.ravel(), blocks.ravel())], True), expected
    )
