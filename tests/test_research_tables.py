"""Tests for citations, episodes, nowcasts and repeat-offender fines. All notices are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.builders import make_company, make_df, notice, write_tables
from tests.comparison import assert_same_rows, run_query
from vinculo.jobs import analysis, models
from vinculo.jobs.sql import load_sql
from vinculo.operators.fixed_effects import fit_within_estimator


def test_cited_provisions_are_deduplicated_per_record(spark, tmp_path):
    first = "Art. 1, § 2º, da Norma 3-A"
    second = "Art. 9, § 1º, da Norma B"
    texts_by_id = {
        "1": [
            f"{first}; art.  01, § 2º, da norma 3-a, caput",
            f"{second};{first}",
            None,
            " ; ",
        ],
        "2": [first, f"see {first}"],
    }
    data_dir = write_tables(
        tmp_path,
        infractions=[
            notice(key, enquadramento_legal=text)
            for key in texts_by_id
            for text in texts_by_id[key]
        ],
        registry=[make_company("1", "1")],
        cnae_dictionary=[{"cod_cnae": "1", "cod_secao": "A"}],
    )
    assert_same_rows(
        analysis.cited_legal_provisions(spark, data_dir).collect(),
        [
            ("3-A", 1, 2, "A", 2, 1.0, 4 / 3),
            ("B", 9, 1, "A", 1, 0.5, 2.0),
            ("3-A", 1, 2, None, 1, 0.5, 2 / 3),
            (None, None, None, None, 1, 0.5, 2.0),
        ],
    )


def test_episode_groups_notices_at_most_45_days_apart(spark, tmp_path):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in (0, 0, 45, 90, 136)]
    rows = [
        notice(
            key,
            data_auto=day,
            codigo_municipio=missing_value,
            tipo_infracao=missing_value,
        )
        for key, day, missing_value in zip(["7", "0.07"] * 3, days, [None, ""] * 3)
    ]
    data_dir = write_tables(tmp_path, infractions=[*rows, notice("000")])
    site_key = ("7".zfill(14), None)
    assert_same_rows(
        analysis.enforcement_episodes(spark, data_dir).collect(),
        [
            (*site_key, 1, days[0], days[3], 4, 3, 0, 1),
            (*site_key, 2, days[4], days[4], 1, 1, 0, 5),
        ],
    )


def test_nowcast_recovers_constant_annual_counts(spark, tmp_path):
    rng, rows = random.Random(21), []
    for number in range(20_000):
        issued_at = datetime(2016 + number % 10, 1, 1) + timedelta(rng.randrange(365))
        reported_at = issued_at + timedelta(rng.choice([0, rng.randrange(1_000)]))
        if reported_at < datetime(2026, 1, 1):
            date_fields = {
                "data_auto": issued_at.date(),
                "ultima_atualizacao_relatorio": reported_at,
            }
            rows += [notice("1", num_ai=str(number), **date_fields)] * rng.choice(
                [1, 2]
            )
    result = models.late_report_nowcast(
        spark, write_tables(tmp_path, infractions=rows)
    ).collect()
    assert min(row.n_reported for row in result) < 1_300
    assert [row.n_expected for row in result] == pytest.approx([2_000] * 10, rel=0.05)


def fit_dummy_variable_ols(rows: list[tuple]) -> dict:
    """Fit OLS per group with fixed-effect dummies, given (group, x, y, unit, *factors) rows."""
    groups, estimates = defaultdict(list), {}
    for group, *rest in rows:
        groups[group].append(rest)
    for group, group_rows in groups.items():
        x, y, *factors = zip(*group_rows)
        dummies = [
            np.array([[v == level for level in {*factor}] for v in factor], float)
            for factor in factors
        ]
        left_vectors, singular_values, _ = np.linalg.svd(
            np.hstack(dummies), full_matrices=False
        )
        basis = left_vectors[:, singular_values > 1e-8]
        x_resid, y_resid = (
            np.array(column) - basis @ (basis.T @ column) for column in (x, y)
        )
        effect = std_error = None
        if x_resid @ x_resid >= 1e-6:
            effect = x_resid @ y_resid / (x_resid @ x_resid)
            std_error = np.linalg.norm(
                (x_resid * (y_resid - effect * x_resid)) @ dummies[0]
            ) / (x_resid @ x_resid)
        estimates[group] = pytest.approx(
            (len(x), dummies[0].shape[1], effect, std_error), abs=1e-6
        )
    return estimates


@pytest.mark.parametrize("widest_product", [9, 512])
def test_within_estimator_matches_dummy_variable_ols(as_if_large, widest_product):
    rng = random.Random(22)
    rows = [("alone", 1.0, 2.0, 1, 1, 1)]
    for _ in range(1_500):
        unit = rng.choice([None, rng.randrange(80)])
        x = float(rng.randrange(2))
        levels = rng.choice([None, rng.randrange(150)]), rng.randrange(3)
        rows.append(
            (
                rng.choice([None, "a"]),
                x,
                0.4 * x + rng.gauss(unit or 0, 1),
                unit,
                *levels,
            )
        )
        rows.append(("explained", float(levels[1] == 0), rng.random(), unit, *levels))
    # Each unit shares a factor level only with the next, the worst case for solver convergence.
    rows += [
        ("chain", rng.random(), rng.random(), n // 4, (n + 2) // 4, 0)
        for n in range(400)
    ]
    df = make_df(
        as_if_large, rows, "section string, x double, y double, id int, f int, g int"
    )
    result = fit_within_estimator(
        df, "section", "id", ["f", "g"], widest_product=widest_product
    )
    assert {row[0]: row[1:] for row in result.collect()} == fit_dummy_variable_ols(rows)


@pytest.mark.parametrize("tables", ["supplied", "odd_dir", "empty_dir"])
def test_repeat_offender_fine_effect_matches_dummy_variable_ols(request, spark, tables):
    data_dir = f"{request.getfixturevalue(tables)}{'/sf0.001' * (tables == 'supplied')}"
    fines_sql = f"""
        SELECT cod_secao, sign(n_prior_5y), valor_auto, n.cnpj_pad, (ano, moeda), tipo_infracao,
            tipo_auto
        FROM ({load_sql("classified_notices")}) n
        JOIN ({load_sql("repeat_offence_history")}) USING (src_order)
        WHERE isfinite(valor_auto) AND valor_auto > 0
    """
    rows = [
        (group, x, math.log(fine), *rest)
        for group, x, fine, *rest in run_query(data_dir, fines_sql)
    ]
    result = models.repeat_offender_fine_effect(spark, data_dir)
    assert {row[0]: row[1:] for row in result.collect()} == fit_dummy_variable_ols(rows)
