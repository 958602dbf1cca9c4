"""Estimate whether companies receive higher fines for repeat offences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, struct

from vinculo.functions.numbers import is_finite
from vinculo.operators.fixed_effects import fit_within_estimator
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.offenders import compute_prior_history
from vinculo.plans.registry import JOIN_KEY, link_notices

_OFFENCE_TYPE_COLUMNS = ("tipo_infracao", "tipo_auto")


def estimate_repeat_offence_premium(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Estimate the effect of a notice in the prior five years on the log fine, per CNAE section.

    Uses company fixed effects and controls for year-by-currency, offence type and notice type.
    Warnings and other notices without a positive amount count as prior history, but not as fines.
    """
    fines = (
        compute_prior_history(
            notices, "ano", "moeda", "valor_auto", *_OFFENCE_TYPE_COLUMNS
        )
        .filter(is_finite("valor_auto") & (col("valor_auto") > 0))
        .select(
            "src_order",
            col("cnpj_pad").alias("link_key"),
            struct("ano", "moeda").alias("money"),
            *_OFFENCE_TYPE_COLUMNS,
            (col("n_prior_5y") > 0).cast("int").alias("x"),
            log("valor_auto").alias("y"),
        )
    )
    classified = with_hierarchy(
        link_notices(fines, companies, notices.select(*JOIN_KEY)), hierarchy
    )
    estimates = fit_within_estimator(
        classified, "cod_secao", "link_key", ["money", *_OFFENCE_TYPE_COLUMNS]
    )
    return estimates.toDF(
        "cnae_section_code", "n_fines", "n_companies", "effect", "std_error"
    )
