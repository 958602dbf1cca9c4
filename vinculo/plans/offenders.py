"""Company-level notice statistics. Plans pre-aggregate, so windows only run over days or years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from vinculo.functions.cnpj import ROOT_LENGTH, cnpj_root
from vinculo.functions.numbers import finite_or_null, total
from vinculo.functions.text import empty_to_null, is_present, zero_pad
from vinculo.operators.aggregates import count_by, top_per_group
from vinculo.operators.columns import with_column_once
from vinculo.operators.components import connected_components, with_component_totals
from vinculo.operators.joins import join_on, salted_join
from vinculo.plans.notices import filter_identified_companies

FIVE_YEARS_IN_DAYS = 1826


def get_top_offenders_by_state(notices: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` companies by notice count, with their latest name there."""
    identified = filter_identified_companies(notices).withColumnRenamed(
        "uf", "state_abbr"
    )
    company_counts = identified.groupBy("state_abbr", "cnpj_pad").agg(
        max_by("nome_razao_social", struct("data_auto", "src_order")).alias(
            "company_name"
        ),
        count("*").alias("n_notices"),
    )
    top_companies = top_per_group(
        company_counts, ["state_abbr"], [desc("n_notices"), "cnpj_pad"], k
    )
    return join_on(
        top_companies,
        count_by(identified, "state_abbr"),
        ["state_abbr"],
        match_nulls=True,
    ).select(
        "state_abbr",
        "position",
        "cnpj_pad",
        "company_name",
        "n_notices",
        (col("n_notices") / col("n")).alias("share"),
    )


def build_group_profiles(notices: DataFrame) -> DataFrame:
    """Build one profile per parent company (CNPJ root), aggregated over all its branches.

    Grouping sets count notices by branch, state and type in one pass. The profile is derived from
    those counts, so no task has to collect a large company's values into a set.
    """
    amount_in_reais = when(col("moeda") == "Real", finite_or_null("valor_auto"))
    dimensions = ("cnpj_pad", "uf", "tipo_infracao")
    counts = (
        _with_cnpj_root(filter_identified_companies(notices))
        .groupingSets(
            [("cnpj_root", dimension) for dimension in dimensions],
            "cnpj_root",
            *dimensions,
        )
        .agg(
            count("*").alias("n"),
            F.min("data_auto").alias("first_date"),
            F.max("data_auto").alias("last_date"),
            F.sum(amount_in_reais).alias("total_real"),
        )
    )
    is_branch_row = col("cnpj_pad").isNotNull()
    type_sort_key = when(
        is_present("tipo_infracao"), struct(-col("n"), "tipo_infracao")
    )
    return counts.groupBy("cnpj_root").agg(
        total("n", is_branch_row).alias("n_notices"),
        count_if(is_branch_row).alias("n_establishments"),
        count_if(is_present("uf")).alias("n_states"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum(when(is_branch_row, col("total_real"))).alias("total_real"),
        F.min(type_sort_key)["tipo_infracao"].alias("main_type"),
    )


def build_year_panel(notices: DataFrame) -> DataFrame:
    """Return one row per company and year from its first notice to its last, filling gap years."""
    company_window = Window.partitionBy("cnpj_pad").orderBy("cited")
    yearly_counts = count_by(
        filter_identified_companies(notices), "cnpj_pad", col("ano").alias("cited")
    )
    # Each year with notices also generates the rows for the gap years that follow it.
    year_ranges = yearly_counts.withColumns(
        {
            "n_to_date": F.sum("n").over(company_window),
            "previous": lag("cited").over(company_window),
            "until": coalesce(lead("cited").over(company_window) - 1, "cited"),
        }
    )
    is_gap_year = col("ano") > col("cited")
    previous_notice_year = when(is_gap_year, col("cited")).otherwise(col("previous"))
    return year_ranges.withColumn("ano", explode(sequence("cited", "until"))).select(
        "cnpj_pad",
        "ano",
        when(is_gap_year, 0).otherwise(col("n")).alias("n_notices"),
        "n_to_date",
        (col("ano") - previous_notice_year).alias("years_since_previous"),
    )


def compute_prior_history(notices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each notice's previous notice date and all-time and five-year prior counts.

    Only the same company's notices from earlier days count. ``extra_cols`` are passed through.
    """
    keys = ["cnpj_pad", "data_auto"]
    identified = filter_identified_companies(notices).select(
        "src_order", col("link_key").alias("cnpj_pad"), "data_auto", *extra_cols
    )
    company_window = Window.partitionBy("cnpj_pad").orderBy("day")
    # Subtracting two cumulative frames takes one pass; a sliding frame is recomputed for each day.
    prior_frame = company_window.rangeBetween(Window.unboundedPreceding, -1)
    before_5y_frame = company_window.rangeBetween(
        Window.unboundedPreceding, -FIVE_YEARS_IN_DAYS - 1
    )
    n_prior, n_before_5y = (
        zeroifnull(F.sum("n").over(frame)) for frame in (prior_frame, before_5y_frame)
    )
    history = (
        count_by(identified, *keys)
        .withColumn("day", unix_date("data_auto"))
        .select(
            *keys,
            lag("data_auto").over(company_window).alias("previous_date"),
            n_prior.alias("n_prior"),
            (n_prior - n_before_5y).alias("n_prior_5y"),
        )
    )
    return salted_join(identified, history, keys, spread_by="src_order").drop(
        "data_auto"
    )


def find_contact_networks(establishments: DataFrame, notices: DataFrame) -> DataFrame:
    """Find connected components of CNPJ roots that share an email address or phone number."""
    with_roots = establishments.filter(is_present("cnpj_basico")).withColumn(
        "cnpj_root", zero_pad("cnpj_basico", ROOT_LENGTH)
    )
    email = empty_to_null(lower(trim("correio_eletronico")))
    area_code = empty_to_null("ddd_1")
    phone = empty_to_null("telefone_1")
    contacts = array(
        concat(lit("mail:"), email),
        # Prefix the area code's length so that 1 23456 and 12 3456 don't collide.
        concat(
            lit("phone:"), length(area_code).cast("string"), lit(":"), area_code, phone
        ),
    )
    edges = with_roots.select("cnpj_root", explode(contacts).alias("contact")).dropna()
    networks = connected_components(edges, "cnpj_root", ["contact"])

    notice_counts = count_by(_with_cnpj_root(notices), "cnpj_root")
    roots = join_on(
        with_roots.select("cnpj_root").distinct(), notice_counts, ["cnpj_root"]
    )
    return with_component_totals(roots, networks, "cnpj_root", "n").select(
        "cnpj_root",
        col("component").alias("network_id"),
        col("component_size").alias("n_roots"),
        col("component_total").alias("network_notices"),
    )


def _with_cnpj_root(notices: DataFrame) -> DataFrame:
    """Add ``cnpj_root`` and drop notices whose ID has no root."""
    return with_column_once(notices, "cnpj_root", cnpj_root("cnpj_pad")).dropna(
        subset="cnpj_root"
    )
