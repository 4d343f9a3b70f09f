"""Run pairwise comparisons within buckets, using tiles of bounded size to handle arbitrarily large buckets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TILE_SIDE = 1024


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Compare each ``is_row`` member with every member of its bucket exactly once.

    ``compare(tile, rows, columns)`` receives one tile's members and the indices of its row and column members.

    ``members`` must also have a ``bucket``, a ``node`` that is unique within the bucket, and the bucket's ``n_rows``
    and ``n_members``. Both axes are hash-partitioned by node into groups of about ``tile_size`` members.
    """
    assigned_df = members.selectExpr(
        "*",
        f"ceil(n_rows / {tile_size}) AS height",
        f"ceil(n_members / {tile_size}) AS width",
        "pmod(xxhash64(node), height) AS own_row",
        "pmod(xxhash64(node), width) AS own_column",
    )
    tiled_df = assigned_df.selectExpr(
        "*",
        """explode(array_union(
            sequence(own_column, height * width - 1, width),
            IF(is_row, sequence(own_row * width, (own_row + 1) * width - 1), array())
        )) AS tile""",
    ).selectExpr(
        *members.drop("is_row", "n_rows", "n_members").columns,
        "tile",
        "is_row AND tile DIV width = own_row AS in_rows",
        "tile % width = own_column AS in_columns",
    )
    return tiled_df.groupBy("bucket", "tile").applyInArrow(
        lambda tile: compare(
            tile, *(np.flatnonzero(tile[name]) for name in ("in_rows", "in_columns"))
        ),
        schema,
    )
