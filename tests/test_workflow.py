"""Tests for the resumable workflow and the CLI."""

from __future__ import annotations

from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_company,
    make_df,
    notice,
    write_table,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.shuffles import traffic
from vinculo import cli
from vinculo.jobs import publishing, workflow
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.sql import load_sql
from vinculo.operators.columns import MissingColumnsError
from vinculo.plans import reports
from vinculo.sources.outputs import Output

STAGE_NAMES = [stage.name for stage in workflow.STAGES]


def stop(*_: object) -> None:
    raise KeyboardInterrupt


def test_workflow_resumes_and_reruns_only_stale_stages(
    spark, tmp_path, monkeypatch, caplog
):
    caplog.set_level("INFO", "vinculo")
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    out_dir = f"{tmp_path}/out"

    def pop_executed_stages() -> list[str]:
        names = [
            line.split()[-1]
            for line in caplog.messages
            if line.startswith("running stage")
        ]
        caplog.clear()
        return names

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publishing, "coverage", stop)
        workflow.run_workflow(spark, data_dir, out_dir)
    interrupted_index = STAGE_NAMES.index("report_quality")
    assert pop_executed_stages() == STAGE_NAMES[: interrupted_index + 1]

    counts_df = workflow.run_workflow(spark, data_dir, out_dir)
    assert pop_executed_stages() == STAGE_NAMES[interrupted_index:]
    assert_matches_sql(counts_df, data_dir, load_sql("run_workflow"))

    cli.main(["workflow", data_dir, out_dir])
    assert pop_executed_stages() == []

    write_table(tmp_path / "data", "registry", [make_company(None, "111301")])
    workflow.run_workflow(spark, data_dir, out_dir)
    assert pop_executed_stages() == STAGE_NAMES[STAGE_NAMES.index("build_release") :]

    outputs_by_job = workflow.JOB_OUTPUTS | {
        "export_release_csv": publishing.RELEASE_CSV,
        "sink_report_csv": publishing.COVERAGE_BY_YEAR_STATE,
    }
    for job in outputs_by_job.keys() - {"coverage_by_year_state", "data_dictionary"}:
        output_df = Output(spark, f"{out_dir}/{outputs_by_job[job]}").read()
        assert_matches_sql(output_df, data_dir, load_sql(job))


def test_quality_reports_and_figures_share_one_scan_of_the_release(spark, tmp_path):
    notices = [notice(str(i)) for i in range(2_000)]
    data_dir = write_tables(tmp_path / "data", infractions=notices)
    context = workflow.Publication(spark, data_dir, f"{tmp_path}/out")
    stages = {stage.name: stage for stage in workflow.STAGES}
    stages["build_release"].run(context)
    with traffic(spark) as metrics:
        stages["report_quality"].run(context)
        stages["tabulate_figures"].run(context)
    assert len(notices) <= metrics["read_rows"] < 1.1 * len(notices)


@pytest.mark.parametrize("copies", [0, 2])
def test_rolled_up_counts_give_same_reports_for_null_empty_and_duplicate_rows(
    spark, copies
):
    # Synthetic IDs: valid, missing a leading zero, wrong check digit, and unusable values.
    ids = [
        "00.000.000/0001-91",
        "0000000000191",
        "00000000000192",
        "191",
        "x",
        "",
        None,
    ]
    rows = [
        *product(
            ids, [2000, 2001, None], ["PA", "", None], ["0111301", "0111302", "", None]
        )
    ]
    schema = "taxpayer_id string, ano int, state_abbr string, primary_cnae_code string"
    counts_df = reports.count_release_rows(make_df(spark, rows * copies, schema))
    states_df = make_df(
        spark, [("PA", None), ("AM", None)], "abbrev_state string, geom binary"
    )
    for report in (
        reports.id_validity,
        reports.coverage_overall,
        reports.coverage_by_year_state,
        reports.records_per_year,
        lambda df: reports.state_counts(df, states_df),
    ):
        assert_same_rows(
            report(reports.roll_up_counts(counts_df)).collect(),
            report(counts_df).collect(),
        )


def test_input_schemas_are_validated_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    pq.write_table(
        make_arrow_table("states", []).drop_columns("geom"),
        f"{data_dir}/states.parquet",
    )
    with pytest.raises(MissingColumnsError, match="geom"):
        workflow.run_workflow(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_cli_runs_job_with_options_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "prepare_infractions",
            odd_dir,
            str(tmp_path),
            "--option",
            "first_year=2000",
        ]
    )
    output_df = Output(spark, f"{tmp_path}/prepare_infractions").read()
    assert {row.ano for row in output_df.collect()} == {2000, 2025}


def test_cli_parses_list_and_boolean_options(spark, odd_dir, tmp_path):
    cli.main(
        ["run", "count_by", odd_dir, str(tmp_path), "--option", "columns=moeda,ano"]
    )
    assert Output(spark, f"{tmp_path}/count_by").read().columns == ["moeda", "ano", "n"]
    cli.main(
        [
            "run",
            "link_registry",
            odd_dir,
            str(tmp_path),
            "--option",
            "match_nulls=False",
        ]
    )
    linked_df = Output(spark, f"{tmp_path}/link_registry").read()
    assert linked_df.filter("cnpj_pad IS NULL AND match_base_full").isEmpty()


def test_cli_lists_and_describes_jobs(capsys):
    cli.main(["list"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
    cli.main(["describe", "audit_sample"])
    assert "--option size=" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["prepare_registry", "nowhere", "--option", "colour=red"], "no option colour"),
        (["biuld_release", "nowhere"], "try build_release"),
        (["prepare_registry", "nowhere"], "no table registry in nowhere"),
    ],
)
def test_cli_reports_invalid_arguments(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert complaint in capsys.readouterr().err
