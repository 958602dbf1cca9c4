"""Tests for hotspot detection on a synthetic map of unit squares."""

from __future__ import annotations

from tests.builders import make_wkb_multipolygon, notice, make_wkb_square, write_tables
from tests.comparison import assert_same_rows
from vinculo.jobs import figures


def test_hotspot_regions_are_connected_components_of_adjacent_hotspots(
    as_if_large, tmp_path
):
    municipalities = {
        1: (make_wkb_square(-1, 0), 4),
        2: (make_wkb_square(-0.0, 0, ">"), 5),
        3: (make_wkb_multipolygon(make_wkb_square(1, 1), make_wkb_square(50, 50)), 4),
        4: (make_wkb_square(51, 50), 4),
        5: (make_wkb_square(2, 1), 3),
        6: (make_wkb_square(3, 1), 4),
        7: (make_wkb_square(4 + 1e-9, 1), 4),
        8: (None, 4),
        9: (b"unreadable", 4),
        10: (b"unreadable", 4),
        **dict.fromkeys(range(11, 21), (make_wkb_square(0, 0), 0)),
    }
    codes = [
        str(code)
        for code, (_, notice_count) in municipalities.items()
        for _ in range(notice_count)
    ]
    data_dir = write_tables(
        tmp_path,
        infractions=[
            notice("1", codigo_municipio=code) for code in [*codes, "05", "99", None]
        ],
        municipalities=[
            {"code_muni": code, "geom": geometry}
            for code, (geometry, _) in municipalities.items()
        ],
    )
    assert_same_rows(
        figures.hotspot_regions(as_if_large, data_dir).collect(),
        [(code, municipalities[code][1], 1, 4, 17) for code in (1, 2, 3, 4)]
        + [(code, 4, code, 1, 4) for code in (6, 7, 8, 9, 10)],
    )
