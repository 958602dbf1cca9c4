"""Extract vertices from WKB geometries. All other modules treat geometry as opaque bytes."""

from __future__ import annotations

import io
import struct

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import udf

_POLYGON, _MULTIPOLYGON = 3, 6
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_POINT_BYTES = 16


def wkb_vertices(geometry: Column | str) -> Column:
    """Return the ``[x, y]`` vertices of a 2D polygon or multipolygon; null if unparseable."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def read_geometry(
        stream: io.BytesIO, allowed_types: tuple[int, ...]
    ) -> list[list[float]]:
        byte_order = _BYTE_ORDERS[stream.read(1)]
        geometry_type, n_parts = struct.unpack(f"{byte_order}II", stream.read(8))
        if geometry_type not in allowed_types:
            raise ValueError(f"unexpected geometry type {geometry_type}")
        points = []
        for _ in range(n_parts):
            if geometry_type == _MULTIPOLYGON:
                points += read_geometry(stream, (_POLYGON,))
            else:
                (n_points,) = struct.unpack(f"{byte_order}I", stream.read(4))
                ring = np.frombuffer(
                    stream.read(n_points * _POINT_BYTES), f"{byte_order}f8"
                )
                ring = ring.reshape(n_points, 2)
                points += ring[~np.isnan(ring).any(axis=1)].tolist()
        return points

    @udf("array<array<double>>", useArrow=True)
    def vertices(wkb: bytes | None) -> list[list[float]] | None:
        try:
            return read_geometry(io.BytesIO(wkb or b""), (_POLYGON, _MULTIPOLYGON))
        except (KeyError, ValueError, struct.error):
            return None

    return vertices(geometry)
