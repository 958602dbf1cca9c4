"""Tests for fitted models: held-out accuracy and valid output on edge-case and empty tables."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_company, notice, make_valid_cnpj, write_tables
from tests.comparison import assert_same_rows, run_query
from vinculo.jobs import models
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.sql import has_sql, load_sql


def split(scored_pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        scored_pdf[scored_pdf.split == "train"],
        scored_pdf[scored_pdf.split == "test"],
    )


@pytest.mark.parametrize("job", [job for job in JOBS if not has_sql(job)])
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, job):
    assert len(JOBS[job](spark, empty_dir).collect()) == (
        26 if job == "data_dictionary" else 0
    )


def test_raking_reproduces_marginal_totals_of_all_notices(as_if_large, odd_dir):
    weights_df = models.linkage_raking_weights(as_if_large, odd_dir)
    cells_sql = f"""
        SELECT ano, uf, tipo_infracao, count(*), count(code) FROM ({load_sql("linked_notices")})
        GROUP BY ALL HAVING count(code) > 0
    """
    assert_same_rows(weights_df.drop("weight").collect(), run_query(odd_dir, cells_sql))
    weights_pdf = weights_df.toPandas().assign(
        reached=lambda pdf: pdf.weight * pdf.n_coded
    )
    for margin in ("ano", "uf", "tipo_infracao"):
        totals = weights_pdf.groupby(margin, dropna=False)[["reached", "n"]].sum()
        assert np.allclose(totals.reached, totals.n, rtol=1e-8)


def test_propensity_beats_base_rate_on_held_out_notices(spark, supplied):
    train, test = split(
        models.link_propensity_model(spark, str(supplied / "sf0.01")).toPandas()
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(test.has_primary_cnae, probability, 1 - probability)
        ).mean()

    assert log_loss(test.propensity) < 0.98 * log_loss(train.has_primary_cnae.mean())


def test_propensity_scores_every_edge_case_notice_using_only_its_features(
    as_if_large, odd_dir
):
    rows = models.link_propensity_model(as_if_large, odd_dir).collect()
    rows_by_src_order = {row.src_order: row for row in rows}
    notices_sql = f"SELECT src_order, coded, ano, uf, tipo_infracao FROM ({load_sql('linked_notices')})"
    score_by_features = {}
    for src_order, is_coded, *features in run_query(odd_dir, notices_sql):
        row = rows_by_src_order.pop(src_order)
        assert (row.has_primary_cnae, row.split == "test") == (
            is_coded,
            src_order % 5 == 0,
        )
        assert (
            0
            < row.propensity
            == score_by_features.setdefault(tuple(features), row.propensity)
            < 1
        )
    assert not rows_by_src_order


def test_held_out_notices_do_not_leak_into_training(spark, tmp_path):
    train_rows = [notice("191", uf="PA", valor_auto=50.0)] * 4
    held_out_row = notice("404", uf="unseen", valor_auto=50_000.0)
    registry = [make_company("191", "1")]
    data_dir = write_tables(
        tmp_path, infractions=[*train_rows, held_out_row], registry=registry
    )

    scored_rows = models.link_propensity_model(spark, data_dir).collect()
    (propensity,) = {row.propensity for row in scored_rows}
    assert 0.5 < propensity < 1
    amounts_df = models.fine_amount_outliers(spark, data_dir)[
        "expected_log_amount", "is_outlier"
    ]
    assert_same_rows(
        amounts_df.collect(), [(math.log(50), False)] * 4 + [(math.log(50), True)]
    )


@pytest.mark.parametrize("states", [["PA"], ["PA", "CE"]])
def test_models_handle_constant_features(spark, tmp_path, states):
    """In PA, 75% of notices are coded and all fines are 10; in CE, 25% and 1000."""
    ids = {"PA": ["191", "191", "191", "404"], "CE": ["191", "404", "404", "404"]}
    amounts = {"PA": 10.0, "CE": 1_000.0}
    rows = [
        notice(cnpj, uf=uf, valor_auto=amounts[uf])
        for uf in states
        for cnpj in ids[uf] * 100
    ]
    data_dir = write_tables(
        tmp_path, infractions=rows, registry=[make_company("191", "1")]
    )

    propensities = {
        row.propensity
        for row in models.link_propensity_model(spark, data_dir).collect()
    }
    assert sorted(propensities, reverse=True) == pytest.approx(
        [0.75, 0.25][: len(states)], abs=0.01
    )
    predictions = {
        row[3] for row in models.fine_amount_outliers(spark, data_dir).collect()
    }
    assert sorted(predictions) == pytest.approx(
        [math.log(amounts[uf]) for uf in states], abs=0.01
    )
    weights = [
        row.weight for row in models.linkage_raking_weights(spark, data_dir).collect()
    ]
    assert sorted(weights) == pytest.approx([4 / 3, 4][: len(states)])


def test_amount_model_fits_rarest_level_of_high_cardinality_feature(spark, tmp_path):
    common = [
        notice("1", tipo_infracao=str(n % 4_999), valor_auto=100.0)
        for n in range(65_000)
    ]
    rare = [notice("1", tipo_infracao="rare", valor_auto=1e6)] * 10
    scored_df = models.fine_amount_outliers(
        spark, write_tables(tmp_path, infractions=common + rare)
    )
    assert scored_df.where(
        "is_outlier OR abs(log_amount - expected_log_amount) > 0.5"
    ).isEmpty()


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, infractions=[notice("191", valor_auto=1.0, src_order=5)]
    )
    outliers_df = models.fine_amount_outliers(spark, data_dir)
    assert_same_rows(outliers_df.collect(), [(5, "test", 0.0, None, None)])
    sections_df = models.impute_cnae_section(spark, data_dir)
    assert_same_rows(
        sections_df.collect(), [("00000000000191", "unlabelled", None, None, None)]
    )


def test_amount_model_beats_mean_baseline_on_held_out_notices(spark, supplied):
    train, test = split(
        models.fine_amount_outliers(spark, str(supplied / "sf0.01")).toPandas()
    )

    def rmse(predicted) -> float:
        return math.sqrt(((test.log_amount - predicted) ** 2).mean())

    assert rmse(test.expected_log_amount) < 0.75 * rmse(train.log_amount.mean())


def test_only_finite_positive_amounts_are_scored(as_if_large, odd_dir):
    scored_df = models.fine_amount_outliers(as_if_large, odd_dir)
    expected_sql = f"""
        SELECT src_order, ln(valor_auto) FROM ({load_sql("prepare_infractions")})
        WHERE valor_auto > 0 AND isfinite(valor_auto)
    """
    assert_same_rows(
        scored_df.select("src_order", "log_amount").collect(),
        run_query(odd_dir, expected_sql),
    )
    for row in scored_df.collect():
        assert row.is_outlier == (
            abs(row.log_amount - row.expected_log_amount) > math.log(100)
        )


def test_section_classifier_beats_majority_class_on_held_out_companies(spark, supplied):
    train, test = split(
        models.impute_cnae_section(spark, str(supplied / "sf0.01")).toPandas()
    )
    baseline_accuracy = (test.known_section == train.known_section.mode()[0]).mean()
    assert (
        test.known_section == test.predicted_section
    ).mean() > baseline_accuracy + 0.15


def test_every_edge_case_company_gets_a_section_seen_in_training(as_if_large, odd_dir):
    predictions = models.impute_cnae_section(as_if_large, odd_dir).collect()
    companies_sql = f"""
        SELECT DISTINCT cnpj_pad,
            if(cod_secao IS NULL, 'unlabelled', if(cnpj_pad[8] IN ('0', '5'), 'test', 'train')),
            cod_secao
        FROM ({load_sql("classified_notices")}) WHERE regexp_matches(cnpj_pad, '[1-9]')
    """
    assert_same_rows(
        [row[:3] for row in predictions], run_query(odd_dir, companies_sql)
    )
    train_sections = {row.known_section for row in predictions if row.split == "train"}
    assert all(
        row.predicted_section in train_sections and 0 < row.confidence <= 1
        for row in predictions
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    clusters_pdf = models.municipality_sector_clusters(spark, data_dir).toPandas()
    sections_sql = f"""
        SELECT code_muni, cod_secao FROM ({load_sql("classified_notices")})
        JOIN municipalities ON codigo_municipio = code_muni::VARCHAR WHERE cod_secao IS NOT NULL
    """
    counts = pd.crosstab(
        *map(pd.Series, zip(*run_query(data_dir, sections_sql), strict=True))
    )
    assert dict(clusters_pdf.set_index("code_muni").n_records) == dict(
        counts.sum(axis=1)
    )

    profiles = (
        counts.loc[clusters_pdf.code_muni].to_numpy()
        / clusters_pdf.n_records.to_numpy()[:, None]
    )
    assert set(clusters_pdf.cluster) == set(range(6))
    centroids = np.array(
        [profiles[clusters_pdf.cluster == n].mean(axis=0) for n in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[clusters_pdf.index, clusters_pdf.cluster], clusters_pdf.distance
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() > 0.95
    assert (clusters_pdf.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_profiles", [1, 6, 7])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, tmp_path, n_profiles):
    sections = [*range(n_profiles), *[0] * 50]
    data_dir = write_tables(
        tmp_path,
        infractions=[
            notice(
                make_valid_cnpj(section + 1),
                codigo_municipio=str(code_muni),
                data_auto=date(2001, 1, 1),
            )
            for code_muni, section in enumerate(sections)
        ],
        registry=[
            make_company(make_valid_cnpj(n + 1), str(n)) for n in range(n_profiles)
        ],
        cnae_dictionary=[
            {"cod_cnae": str(n), "cod_secao": str(n)} for n in range(n_profiles)
        ],
        municipalities=[{"code_muni": code_muni} for code_muni in range(len(sections))],
    )
    clustered_rows = models.municipality_sector_clusters(spark, data_dir).collect()
    assert {row.cluster for row in clustered_rows} == set(range(min(n_profiles, 6)))
    assert (
        len({(sections[row.code_muni], row.cluster) for row in clustered_rows})
        == n_profiles
    )
