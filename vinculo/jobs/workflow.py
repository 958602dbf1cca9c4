"""Resumable end-to-end pipeline: repair, linkage, release, validation and figures.

Each completed stage writes a completion marker with a fingerprint of its inputs and outputs, and is
skipped only while that fingerprint matches. As a result, an interrupted run resumes, a changed
input reruns only the stages that depend on it, and reports are rebuilt whenever the release is.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.operators.aggregates import union_by_name
from vinculo.plans import reports
from vinculo.plans.notices import FIRST_YEAR, LAST_YEAR
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import materialize
from vinculo.sources.wrapped_dump import HEADER_RECORD_NO

log = logging.getLogger(__name__)

SUMMARY = "validation_summary"
RECORDS_PER_YEAR = "records_per_year"
STATE_COUNTS = "state_counts"


class Publication(Workspace):
    """Workspace for a single run, with intermediate results shared between stages."""

    @cached_property
    def tally(self) -> DataFrame:
        """Row counts of the stored release, computed once for all quality reports and figure tables.

        Only stages that depend on the release access this, so it never reflects a stale release.
        """
        release_df = self.output(publishing.RELEASE).read()
        return materialize(
            reports.roll_up_counts(reports.count_release_rows(release_df))
        )


class Stage(NamedTuple):
    """A step with its input ``tables``, upstream outputs (``needs``) and own outputs (``writes``)."""

    run: Callable[[Publication], None]
    writes: tuple[str, ...]
    tables: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.run.__name__.lstrip("_")


def _repair(work: Workspace) -> None:
    publishing.publish_repaired_dump(work)


def _link_establishments(work: Workspace) -> None:
    repaired_df = work.output(publishing.REPAIRED_RECORDS).read()
    publishing.establishment_link(
        work, publishing.establishment_records(work, repaired_df)
    )


def _build_release(work: Workspace) -> None:
    publishing.release(
        work, work.companies, work.hierarchy, work.table("municipalities")
    )


def _export(work: Workspace) -> None:
    publishing.publish_ordered_release_csv(work, work.output(publishing.RELEASE).read())


def _report_quality(work: Publication) -> None:
    publishing.id_validity(work, work.tally)
    publishing.coverage(work, work.tally)
    publishing.coverage_by_year_state(work, work.tally)


def _summarize(work: Workspace) -> None:
    release_df = work.output(publishing.RELEASE).read()
    work.publish_report(SUMMARY, reports.build_release_validation_summary(release_df))
    publishing.data_dictionary(work, release_df)


def _tabulate_figures(work: Publication) -> None:
    work.publish_report(RECORDS_PER_YEAR, reports.records_per_year(work.tally), ["ano"])
    work.publish_table(
        STATE_COUNTS, reports.state_counts(work.tally, work.table("states"))
    )


STAGES = (
    Stage(
        _repair,
        tables=("establishment_dump",),
        writes=(
            publishing.REPAIRED_RECORDS,
            publishing.REPAIRED_FILES,
            publishing.REPAIR_REPORT,
        ),
    ),
    Stage(
        _link_establishments,
        tables=("infractions",),
        needs=(publishing.REPAIRED_RECORDS,),
        writes=(publishing.ESTABLISHMENT_LINK, publishing.ESTABLISHMENT_LINK_TOTALS),
    ),
    Stage(
        _build_release,
        tables=("infractions", "registry", "cnae_dictionary", "municipalities"),
        writes=(publishing.RELEASE,),
    ),
    Stage(_export, needs=(publishing.RELEASE,), writes=(publishing.RELEASE_CSV,)),
    Stage(
        _report_quality,
        needs=(publishing.RELEASE,),
        writes=(
            publishing.ID_VALIDITY,
            publishing.COVERAGE,
            publishing.COVERAGE_BY_YEAR_STATE,
        ),
    ),
    Stage(
        _summarize,
        needs=(publishing.RELEASE,),
        writes=(SUMMARY, publishing.DATA_DICTIONARY),
    ),
    Stage(
        _tabulate_figures,
        tables=("states",),
        needs=(publishing.RELEASE,),
        writes=(RECORDS_PER_YEAR, STATE_COUNTS),
    ),
)

# Maps each job name to the main output that holds its result.
JOB_OUTPUTS = {
    "repair_wrapped_csv": publishing.REPAIRED_RECORDS,
    "link_establishments": publishing.ESTABLISHMENT_LINK,
    "build_release": publishing.RELEASE,
    "cnpj_validity_report": publishing.ID_VALIDITY,
    "coverage_overall": publishing.COVERAGE,
    "coverage_by_year_state": publishing.COVERAGE_BY_YEAR_STATE,
    "validation_summary": SUMMARY,
    "data_dictionary": publishing.DATA_DICTIONARY,
    "records_per_year": RECORDS_PER_YEAR,
    "state_counts_complete": STATE_COUNTS,
}


def run_workflow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Run all incomplete or stale pipeline stages, and return the row count of each main output.

    Inputs are validated before anything is written. The result has one row per entry in
    ``JOB_OUTPUTS``, and is the same for a fresh, resumed or repeated run.
    """
    work = Publication(spark, data_dir, out_dir, encoding, (first_year, last_year))
    for table in dict.fromkeys(table for stage in STAGES for table in stage.tables):
        work.check(table)
    for stage in STAGES:
        _ensure_stage_complete(stage, work)
    return union_by_name(
        *(_count_output_rows(work, job, output) for job, output in JOB_OUTPUTS.items())
    )


def _ensure_stage_complete(stage: Stage, work: Publication) -> None:
    marker = work.output(f"_receipts/{stage.name}")
    # Fingerprint the inputs first, so that one modified mid-run is not recorded as processed.
    input_fingerprint = _fingerprint(stage, work)
    if marker.note() == {
        "read": input_fingerprint,
        "wrote": _get_base_versions(stage, work),
    }:
        log.info("stage %s is up to date", stage.name)
        return
    log.info("running stage %s", stage.name)
    stage.run(work)
    with marker.new_version(
        {"read": input_fingerprint, "wrote": _get_base_versions(stage, work)}
    ):
        log.info("stage %s is finished", stage.name)


def _fingerprint(stage: Stage, work: Workspace) -> str:
    """Hash the settings, each input file's name, size and mtime, and the upstream output versions."""
    digest = hashlib.sha256(repr((work.encoding, work.years)).encode())
    for path in map(work.path, stage.tables):
        digest.update(FileSystem(work.spark, path).stamp(path).encode())
    for name in stage.needs:
        digest.update(repr(work.output(name).live_numbers()).encode())
    return digest.hexdigest()


def _get_base_versions(stage: Stage, work: Workspace) -> list[list[int]]:
    """Return each output's base version, so that later appends do not invalidate the stage."""
    return [work.output(name).live_numbers()[:1] for name in stage.writes]


def _count_output_rows(work: Workspace, job: str, output: str) -> DataFrame:
    df = work.output(output).read()
    if output == publishing.REPAIRED_RECORDS:
        df = df.filter(col("record_no") != HEADER_RECORD_NO)
    return df.agg(lit(job).alias("output"), count("*").alias("n_rows"))
