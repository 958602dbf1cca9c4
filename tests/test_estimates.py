"""Tests that sketch-based approximate aggregations stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import run_query
from vinculo.jobs import analysis
from vinculo.jobs.sql import load_sql

NOTICES_SUBQUERY = f"({load_sql('prepare_infractions')})"


@pytest.fixture(params=["odd", "supplied"])
def data_dir(request, odd_dir) -> str:
    return (
        odd_dir
        if request.param == "odd"
        else str(request.getfixturevalue("supplied") / "sf0.1")
    )


def test_approx_distinct_companies_is_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT ['year_state', 'year', 'state', 'total'][grouping(ano, uf) + 1], ano, uf, count(*),
            count(DISTINCT cnpj_pad)
        FROM {NOTICES_SUBQUERY} GROUP BY CUBE (ano, uf)
    """
    expected = {row[:4]: row[4] for row in run_query(data_dir, exact_counts_sql)}
    estimated = analysis.approx_distinct_companies(spark, data_dir).collect()
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts_sql = f"""
        SELECT moeda, tipo_infracao, list(valor_auto) FROM {NOTICES_SUBQUERY}
        WHERE isfinite(valor_auto) GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: np.array(row[2]) for row in run_query(data_dir, amounts_sql)
    }
    for row in analysis.approx_fine_quantiles(spark, data_dir).collect():
        values = amounts_by_group.pop(row[:2])
        assert row.n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005
    assert not amounts_by_group
