"""Tests for entity resolution of notices without a valid CNPJ. All companies are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, when

from tests.builders import make_company, notice, make_valid_cnpj, write_tables
from tests.comparison import assert_same_rows, run_query
from vinculo.jobs import linkage
from vinculo.jobs.sql import load_sql
from vinculo.jobs.workspace import Workspace
from vinculo.plans.notices import filter_identified_companies, prepare_notices
from vinculo.plans.registry import link_notices
from vinculo.plans.resolution import EntityResolver

OLD = make_valid_cnpj(1)
NEW = make_valid_cnpj(2)
BRANCH = make_valid_cnpj(1, 2)
SHOP = make_valid_cnpj(3)
SAWMILL_NAME = "SERRARIA AÇAÍ VERDE LTDA"


def make_named_notice(
    cnpj: str | None,
    name: str | None,
    municipality: str | None,
    uf: str | None,
    year: int,
):
    return notice(
        cnpj,
        nome_razao_social=name,
        codigo_municipio=municipality,
        uf=uf,
        data_auto=date(year, 1, 1),
    )


def test_resolves_by_location_year_and_name_variants(spark, tmp_path):
    labeled = [
        make_named_notice(OLD, SAWMILL_NAME, "10", "PA", 1990),
        make_named_notice(NEW, SAWMILL_NAME, "10", "PA", 2020),
    ]
    labeled += [make_named_notice(BRANCH, SAWMILL_NAME, "20", "CE", 2000)]
    distinct_notices = [
        {**row, "num_ai": str(number)} for number, row in enumerate(labeled * 10)
    ]
    cases = [
        (
            make_named_notice(None, "serraria acai verde", "10", "PA", 1990),
            "name_municipality_year",
            OLD,
        ),
        (
            make_named_notice("n/a", SAWMILL_NAME, "10", "PA", 2020),
            "name_municipality_year",
            NEW,
        ),
        (
            make_named_notice("123", SAWMILL_NAME, "20", "CE", 2015),
            "name_municipality",
            BRANCH,
        ),
        (make_named_notice("", SAWMILL_NAME, None, "ce", 2015), "name_state", BRANCH),
        (
            make_named_notice("0", "POSTO RIO CLARO S/A", "30", "MT", 2015),
            "extra_word_state",
            SHOP,
        ),
        (
            make_named_notice(None, "AÇAÍ VERDE", "21", "CE", 2015),
            "missing_word_state",
            BRANCH,
        ),
        (
            make_named_notice(None, "SERARIA AÇAÍ VERDE", "20", "CE", 2015),
            "changed_word_municipality",
            BRANCH,
        ),
        (make_named_notice(None, "NOBODY KNOWN", "10", "PA", 1990), None, None),
        (make_named_notice(None, None, "10", "PA", 1990), None, None),
    ]
    valid_but_unregistered = make_named_notice(
        make_valid_cnpj(9), SAWMILL_NAME, "10", "PA", 1990
    )
    shop_cnpj_parts = {"cnpj_basico": "3", "cnpj_ordem": "1", "cnpj_dv": SHOP[12:]}
    data_dir = write_tables(
        tmp_path,
        infractions=[
            *(row for row, _, _ in cases),
            *distinct_notices,
            valid_but_unregistered,
        ],
        registry=[make_company(cnpj, "1") for cnpj in (OLD, NEW, BRANCH, None, "0")],
        establishments=[{**shop_cnpj_parts, "nome_fantasia": "Rio Claro", "uf": "MT"}],
    )
    resolved_df = linkage.resolve_unidentified_companies(spark, data_dir)
    assert_same_rows(
        resolved_df.select("src_order", "rule", "resolved_cnpj").collect(),
        [(number, rule, cnpj) for number, (_, rule, cnpj) in enumerate(cases, 1)],
    )


def test_duplicates_of_held_out_notice_do_not_leak_labels(spark, tmp_path):
    ids = [make_valid_cnpj(root) for root in range(1, 50)]
    rows = [
        make_named_notice(cnpj, f"NAME{cnpj}", "10", "PA", 2000)
        for cnpj in ids
        for _ in range(5)
    ]
    data_dir = write_tables(
        tmp_path, infractions=rows, registry=[make_company(i, "1") for i in ids]
    )
    assert linkage.resolution_accuracy(spark, data_dir).where("n_right > 0").isEmpty()


def test_ambiguous_name_is_left_unresolved(spark, tmp_path):
    ids = [make_valid_cnpj(root) for root in range(1, 200)]
    rows = [
        make_named_notice(cnpj, "AUTO POSTO", "10", "PA", 2000)
        for cnpj in [*ids, *[None] * 100]
    ]
    data_dir = write_tables(
        tmp_path, infractions=rows, registry=[make_company(i, "1") for i in ids]
    )
    resolved_rows = linkage.resolve_unidentified_companies(spark, data_dir).collect()
    assert len(resolved_rows) == 100
    assert all(row.candidate and row.resolved_cnpj is None for row in resolved_rows)


def test_resolution_covers_exactly_the_missing_and_invalid_ids(as_if_large, odd_dir):
    resolved_df = linkage.resolve_unidentified_companies(as_if_large, odd_dir)
    expected_sql = f"""
        SELECT outcome, sum(n) FROM ({load_sql("link_failure_reasons")})
        WHERE outcome IN ('no_id', 'id_invalid') GROUP BY outcome
    """
    assert_same_rows(
        resolved_df.groupBy("problem").count().collect(),
        run_query(odd_dir, expected_sql),
    )


def test_confidence_is_calibrated_to_precision_on_masked_ids(spark, supplied):
    workspace = Workspace(spark, str(supplied / "sf0.01"))
    masked_id = when(col("src_order") % 11 != 0, col("cpf_cnpj"))
    masked_df = prepare_notices(
        workspace.table("infractions").withColumn("cpf_cnpj", masked_id)
    )
    resolver = EntityResolver(masked_df, workspace.companies, workspace.establishments)

    ground_truth_df = link_notices(
        filter_identified_companies(workspace.notices), workspace.companies
    ).where("match_base_full")
    predictions = (
        resolver.resolve()
        .join(ground_truth_df.select("src_order", "cnpj_pad"), "src_order")
        .toPandas()
    )
    resolved = predictions.dropna(subset="resolved_cnpj")
    precision = (resolved.resolved_cnpj == resolved.cnpj_pad).mean()
    assert len(resolved) > 0.85 * len(predictions) and precision > 0.95
    assert abs(resolved.confidence.mean() - precision) < 0.05

    accuracy = resolver.accuracy().toPandas()
    assert abs(accuracy.n_right.sum() / accuracy.n_decided.sum() - precision) < 0.03
