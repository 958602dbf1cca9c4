"""Entity resolution for notices whose company ID is missing or invalid.

A match key (the ``clue`` column) is a hash of a name variant, optionally with a location and year.
Linked notices and the establishment registry give the most frequent company for each key. A notice
is resolved by the first of ``MATCH_RULES`` whose key matches. Every step is an aggregation or a
many-to-one join, so a name shared by many companies never causes a join explosion.

Each rule's confidence is calibrated on a holdout set: linked notices are resolved in the same way,
without their IDs, and the predictions are compared with the ground truth.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from vinculo.functions.cnpj import is_company_id
from vinculo.functions.names import core_name_tokens
from vinculo.functions.text import empty_to_null
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import join_on, salted_join
from vinculo.plans import holdout
from vinculo.plans.identifiers import with_cnpj_error
from vinculo.plans.registry import link_notices
from vinculo.runtime.scratch import materialize

# Name variants: all tokens, or any one token dropped provided that at least two remain.
WHOLE, SHORTENED = "whole", "shortened"


class MatchRule(NamedTuple):
    """Match a notice's ``own_form`` name to a ``known_form`` name with equal ``context`` values."""

    name: str
    own_form: str
    known_form: str
    context: tuple[str, ...]


MATCH_RULES = (
    MatchRule("name_municipality_year", WHOLE, WHOLE, ("municipality", "ano")),
    MatchRule("name_municipality", WHOLE, WHOLE, ("municipality",)),
    MatchRule("name_state", WHOLE, WHOLE, ("state",)),
    MatchRule("extra_word_state", SHORTENED, WHOLE, ("state",)),
    MatchRule("missing_word_state", WHOLE, SHORTENED, ("state",)),
    MatchRule("name", WHOLE, WHOLE, ()),
    MatchRule("extra_word", SHORTENED, WHOLE, ()),
    MatchRule("changed_word_municipality", SHORTENED, SHORTENED, ("municipality",)),
)

_MATCH_COLUMNS = ("nome_razao_social", "municipality", "state", "ano")


class EntityResolver:
    """Fits on the linked notices at construction; both methods then read materialized tables."""

    def __init__(
        self, notices: DataFrame, companies: DataFrame, establishments: DataFrame
    ) -> None:
        self._cases = materialize(_cases(notices, companies))
        self._guesses = materialize(
            _guesses(
                self._cases, _aggregate_match_evidence(self._cases, establishments)
            )
        )

    def accuracy(self) -> DataFrame:
        """Count each rule's total and correct predictions on the holdout set.

        ``trust`` is a calibration factor that scales the top candidate's support down to the
        rule's observed precision. It is smoothed with a prior of 0.5, which untested rules get.
        """
        calibration_factor = least(
            (col("n_right") + 1) / (col("n_expected") + 2), lit(1.0)
        )
        return (
            self._guesses.filter(col("truth").isNotNull())
            .groupBy("rule")
            .agg(
                count("*").alias("n_decided"),
                count_if(col("guess") == col("truth")).alias("n_right"),
                F.sum("support").alias("n_expected"),
            )
            .withColumn("precision", col("n_right") / col("n_decided"))
            .withColumn("trust", calibration_factor)
            .drop("n_expected")
        )

    def resolve(self, min_confidence: float = 0.5) -> DataFrame:
        """Return each unidentified notice's best candidate, accepted at ``min_confidence`` or above."""
        confidence = col("support") * coalesce("trust", lit(0.5))
        unidentified = self._cases.filter(col("problem").isNotNull())
        predictions = join_on(unidentified.drop("truth"), self._guesses, ["src_order"])
        # The accuracy table has one row per rule, so it is safe to broadcast.
        return (
            join_on(predictions, broadcast(self.accuracy()), ["rule"])
            .withColumn("confidence", confidence)
            .select(
                "src_order",
                "cpf_cnpj",
                "nome_razao_social",
                "problem",
                col("guess").alias("candidate"),
                "rule",
                "confidence",
                when(confidence >= min_confidence, col("guess")).alias("resolved_cnpj"),
            )
        )


def _cases(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Label linked notices with their ``truth``, and missing or invalid IDs with a ``problem``.

    A valid ID that is absent from the registry gets neither, since it still identifies a company.
    """
    has_company_id = is_company_id("link_key")
    is_registered = col("match_base_full")
    is_invalid = ~is_registered & col("fault").isNotNull()
    problem = when(~has_company_id, "no_id").when(is_invalid, "id_invalid")
    return with_cnpj_error(link_notices(notices, companies), "link_key").select(
        "src_order",
        "cpf_cnpj",
        "nome_razao_social",
        empty_to_null(trim("codigo_municipio")).alias("municipality"),
        _normalized_state(),
        "ano",
        when(has_company_id & is_registered, col("link_key")).alias("truth"),
        problem.alias("problem"),
        holdout.is_training_identity().alias("in_training"),
    )


def _aggregate_match_evidence(
    labeled_notices: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Find each match key's top company and its support, over ``all`` and ``training`` rows."""
    notice_evidence = (
        labeled_notices.filter(col("truth").isNotNull())
        .groupBy("truth", *_MATCH_COLUMNS)
        .agg(count("*").alias("all"), count_if("in_training").alias("training"))
    )
    registry_evidence = establishments.select(
        col("link_key").alias("truth"),
        col("nome_fantasia").alias("nome_razao_social"),
        _normalized_state(),
        lit(1).alias("all"),
        lit(1).alias("training"),
    )
    key_types = dict.fromkeys((rule.known_form, rule.context) for rule in MATCH_RULES)
    match_keys = concat(
        *(_match_keys(form, form, context) for form, context in key_types)
    )

    def top_candidate(count_column: str) -> Column:
        support = try_divide(F.max(count_column), F.sum(count_column))
        candidate = max_by("truth", struct(count_column, "truth"))
        return struct(candidate.alias("guess"), support.alias("support")).alias(
            count_column
        )

    return (
        _with_name_hashes(union_by_name(notice_evidence, registry_evidence))
        .withColumn("clue", explode(match_keys))
        .groupBy("clue", "truth")
        .agg(F.sum("all").alias("all"), F.sum("training").alias("training"))
        .groupBy("clue")
        .agg(top_candidate("all"), top_candidate("training"))
    )


def _guesses(labeled_notices: DataFrame, evidence: DataFrame) -> DataFrame:
    """Select the best match for each unidentified notice and each linked holdout notice."""
    is_holdout = col("truth").isNotNull() & ~col("in_training")
    keys_by_rule = array(
        *(
            _match_keys(rule.own_form, rule.known_form, rule.context)
            for rule in MATCH_RULES
        )
    )
    probe_keys = (
        _with_name_hashes(
            labeled_notices.filter(is_holdout | col("problem").isNotNull())
        )
        .select("src_order", "truth", posexplode(keys_by_rule).alias("rank", "clues"))
        .select("src_order", "truth", "rank", explode("clues").alias("clue"))
    )
    eligible_evidence = when(col("truth").isNull(), col("all")).otherwise(
        col("training")
    )
    candidates = (
        salted_join(probe_keys, evidence, ["clue"], "inner", spread_by="src_order")
        .withColumn("answer", eligible_evidence)
        .select("src_order", "truth", "rank", "answer.*")
        .filter(col("support") > 0)
    )
    sort_key = struct("rank", -col("support"), "guess")
    best_matches = keep_first(candidates, ["src_order"], sort_key, packed=True)
    return best_matches.withColumn(
        "rule", lit([rule.name for rule in MATCH_RULES])[col("rank")]
    ).drop("rank")


def _with_name_hashes(df: DataFrame) -> DataFrame:
    """Hash each name variant. XOR ignores token order, and applying it again removes a token."""
    token_hashes = transform(
        core_name_tokens("nome_razao_social"), lambda token: xxhash64(token)
    )
    combined_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    leave_one_out_hashes = transform(
        "hashes", lambda token_hash: token_hash.bitwiseXOR(col("combined"))
    )
    return (
        df.withColumn("hashes", token_hashes)
        .withColumn("combined", combined_hash)
        .withColumn(WHOLE, when(size("hashes") > 0, array("combined")))
        .withColumn(SHORTENED, when(size("hashes") > 2, leave_one_out_hashes))
    )


def _match_keys(form: str, known_form: str, context: tuple[str, ...]) -> Column:
    """Build a name variant's match keys; empty if the variant or any context column is null."""
    is_complete = col(form).isNotNull()
    for column in context:
        is_complete &= col(column).isNotNull()
    key_type = lit(" ".join((known_form, *context)))
    keys = transform(form, lambda name_hash: xxhash64(key_type, name_hash, *context))
    return when(is_complete, keys).otherwise(array())


def _normalized_state() -> Column:
    return empty_to_null(upper(trim("uf"))).alias("state")
