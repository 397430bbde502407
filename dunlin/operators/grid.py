"""Connected-component labelling of grid cells."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.session import register_pickle_by_value
from dunlin.sources.storage import pin

register_pickle_by_value(__name__)

# Cell coordinates are packed into a single integer that sorts in row-major order.
ROW_STRIDE = 1 << 32
FORWARD_NEIGHBOURS = (1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)
TILE_BITS = (8, 12, 15)


def label_connected_regions(
    cells_df: DataFrame, y: Column, x: Column, tile_bits: Sequence[int] = TILE_BITS
) -> DataFrame:
    """Add `region_y` and `region_x`: the first cell, in row-major order, of each cell's connected component.

    Uses 8-connectivity. Cells must be distinct, with coordinates in [0, 2 ** tile_bits[-1]). Components are
    first labelled within small square tiles, then merged at each larger tile size using only the boundary
    cells of the previous tiles. The number of passes is therefore independent of component shape, and with
    the default tile sizes no task processes more than about a million cells.
    """
    coords_df = cells_df.withColumns({"_y": y.cast("bigint"), "_x": x.cast("bigint")})
    labelled_df = coords_df.withColumn("_region", _pack_coordinates())
    for prev_bits, bits in zip((0, *tile_bits), tile_bits):
        labelled_df = pin(labelled_df)
        mask = (1 << prev_bits) - 1
        boundary_df = labelled_df.where(
            F.col("_y").bitwiseAND(mask).isin(0, mask)
            | F.col("_x").bitwiseAND(mask).isin(0, mask)
        )
        tile = F.shiftright("_y", bits) * ROW_STRIDE + F.shiftright("_x", bits)
        label_mapping_df = (
            boundary_df.select(
                tile.alias("tile"), _pack_coordinates().alias("cell"), "_region"
            )
            .groupBy("tile")
            .applyInPandas(_merge_adjacent_regions, "_region bigint, _merged bigint")
        )
        joined_df = labelled_df.join(label_mapping_df, "_region", "left")
        labelled_df = joined_df.withColumn(
            "_region", F.coalesce("_merged", "_region")
        ).drop("_merged")
    region = F.col("_region")
    return labelled_df.select(
        *cells_df.columns,
        F.shiftright(region, 32).alias("region_y"),
        (region % ROW_STRIDE).alias("region_x")
    )


def _pack_coordinates() -> Column:
    return F.col("_y") * ROW_STRIDE + F.col("_x")


def _merge_adjacent_regions(tile: pd.DataFrame) -> pd.DataFrame:
    """Map each region in a tile to its smallest connected label using union-find, omitting unchanged labels."""
    regions, region_idx = np.unique(tile["_region"].to_numpy(), return_inverse=True)
    cells = pd.Index(tile["cell"])
    neighbour_idx = np.concatenate(
        [cells.get_indexer(cells + offset) for offset in FORWARD_NEIGHBOURS]
    )
    has_neighbour = neighbour_idx >= 0
    src = np.tile(region_idx, len(FORWARD_NEIGHBOURS))[has_neighbour]
    dst = region_idx[neighbour_idx[has_neighbour]]

    root = np.arange(len(regions))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_relabelled = root != np.arange(len(regions))
    return pd.DataFrame(
        {"_region": regions[is_relabelled], "_merged": regions[root[is_relabelled]]}
    )
