"""Jobs that link notices to the registries, municipality boundaries and industry hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo import schemas
from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.plans import establishments, geography, hierarchy, name_matching, registry
from vinculo.plans.resolution import EntityResolver
from vinculo.runtime.scratch import materialize_if_expensive


def link_registry(
    spark: SparkSession, data_dir: str, match_nulls: bool = True
) -> DataFrame:
    """Join each notice to its company's industry codes by exact match on the standardized id.

    By default the join is null-safe, as in the release: a notice without an id matches the first
    registry row without one.
    """
    workspace = Workspace(spark, data_dir)
    registry_df = workspace.table("registry")
    companies_df = registry.prepare_companies(
        registry_df if match_nulls else registry.drop_missing_ids(registry_df)
    )
    return registry.link_notices(workspace.notices, companies_df).select(
        "src_order", "cnpj_pad", "match_base_full", *schemas.INDUSTRY_CODES
    )


def link_registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each notice to its company's industry code as of the notice date.

    Companies change industry, so this suits longitudinal studies better than the release's code.
    The ``basis`` is ``as_of``, ``earliest`` if the notice predates all of the company's registry
    versions, or ``none``.
    """
    workspace = Workspace(spark, data_dir)
    return registry.link_as_of(workspace.notices, workspace.table("registry"))


def link_establishments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Enrich company rows with their establishment's status, dates, codes and location in the dump.

    Rows are kept regardless of date or match. The join key is the unpadded digits of the id, so an
    id that lost its leading zeros won't match. Row counts before and after are logged and stored.
    """
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    return publishing.establishment_link(
        workspace, publishing.establishment_records(workspace)
    )


def link_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each notice a registry code, falling back to its establishment, then its head office.

    This raises coverage at some cost in precision, so ``code_source`` records where each code came
    from.
    """
    workspace = Workspace(spark, data_dir)
    return establishments.link_with_fallback(
        workspace.notices, workspace.companies, workspace.establishments
    )


def attach_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeference each notice with its municipality's official code and geometry.

    Returns one row per notice. Both added columns are null unless the code matches exactly.
    """
    workspace = Workspace(spark, data_dir)
    return geography.with_municipality(
        workspace.notices, workspace.table("municipalities")
    ).select("src_order", "codigo_municipio", "code_muni", geography.GEOMETRY_COLUMN)


def enrich_cnae_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each registry row with its primary code's descriptors at all five hierarchy levels.

    Returns one row per registry row. Codes missing from the hierarchy get null descriptors.
    """
    workspace = Workspace(spark, data_dir)
    return hierarchy.with_hierarchy(
        workspace.table("registry"), workspace.hierarchy
    ).select("src_order", "cnae_fiscal_principal", *schemas.HIERARCHY_DESCRIPTORS)


def registry_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the registry to the rows that notices can link to, and write them as a CSV extract.

    Linking to the extract gives the same result as linking to the full registry, so the extract
    can be archived or shared with a release in its place.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    extract_df = materialize_if_expensive(
        registry.filter_registry_by_notices(
            workspace.table("registry"), workspace.notices
        )
    )
    workspace.output("registry_extract").write_csv(extract_df)
    return extract_df


def name_match_candidates(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Suggest establishments by fuzzy name match for offenders whose id isn't in the registry.

    Returns one row per offender name, state and same-state establishment row whose trade name
    shares at least ``threshold`` of the two names' tokens. The pairs need manual review.
    """
    workspace = Workspace(spark, data_dir)
    return name_matching.find_similar_establishments(
        workspace.notices,
        workspace.companies,
        workspace.table("establishments"),
        threshold,
    )


def resolve_unidentified_companies(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.5
) -> DataFrame:
    """Resolve notices with a missing or unusable id to known companies by name, location and year.

    Returns one row per such notice, with its best ``candidate``, the matching ``rule`` and a
    calibrated ``confidence``. ``resolved_cnpj`` is set to the candidate if the confidence is at
    least ``min_confidence``.
    """
    workspace = Workspace(spark, data_dir)
    return EntityResolver(
        workspace.notices, workspace.companies, workspace.establishments
    ).resolve(min_confidence)


def resolution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each entity resolution rule on a holdout set of linked notices with masked ids.

    Returns one row per rule that resolved a held-out notice, with its precision.
    """
    workspace = Workspace(spark, data_dir)
    return EntityResolver(
        workspace.notices, workspace.companies, workspace.establishments
    ).accuracy()
