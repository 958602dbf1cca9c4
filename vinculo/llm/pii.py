"""Pseudonymize personal data with keyed surrogates, using only built-in Spark functions.

All mentions of an entity map to the same surrogate, regardless of document, case or grouping, and
distinct entities map to distinct surrogates. Text stays natural for training, and coreference is
preserved. Each text is scanned once, in linear time, and materialized with its matches. Only
documents that contain candidate mentions are shuffled.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    left,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from vinculo.llm import entities, name_words, people, surrogates
from vinculo.llm.documents import unpack_row
from vinculo.llm.spreading import KeyFilter
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.columns import with_column_once
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize ``text``, and add or overwrite ``replacements`` (``kind``, ``surrogate``).

    Covers names, email and IP addresses, phone, card, bank account and national id numbers, and
    credentials. A surrogate preserves the mention's length, separators, case and script, a phone
    number's country code, and a card number's checksum validity. ``people`` defines what counts as
    a name. A detected name's words are replaced case-insensitively throughout the document, except
    that a common word is kept when lowercase or alone at the start of a sentence. A known given
    name maps to another of the same gender. Any other name maps to a pronounceable one, with gender
    inferred from its title or, failing that, its suffix. A Chinese, Japanese or Korean name must
    appear once with an honorific, and is then also replaced throughout the document, unless it is
    a single character.

    Surrogates can't be reversed without ``secret``. Query plans expose the secret, so event logs
    must be protected like the secret itself.

    Null and empty texts are unchanged. No other column is read, so ids may be null or duplicated.
    Duplicate rows are all kept and rewritten identically.
    """
    if not secret:
        raise ValueError("stand-ins need a secret")
    # Start with a letter: a digit would extend the group reference in a regex replacement.
    marker = f"m{uuid.uuid4().hex}"
    scanned = materialize(_detect_candidates(docs, marker))
    candidate_docs = scanned.filter(col("n_candidates") > 0)
    runs = candidate_docs.select(
        "document", posexplode("runs").alias("number", "found")
    )
    names = people.find_person_names(
        runs["document", "number", "found.*"], scanned.select("row.text")
    )
    # Mentions are small relative to their texts, so rebalance to avoid one tiny file per split.
    mentions = materialize(
        _find_mentions(candidate_docs, materialize(names), marker).hint("rebalance")
    )

    gender_votes = when(count_if("is_surname") == 0, nullifzero(F.sum("female")))
    distinct_entities = mentions.groupBy("kind", "entity").agg(
        (gender_votes > 0).alias("female")
    )
    surrogate_table = build_surrogate_table(distinct_entities, secret)
    formatted = surrogates.apply_mention_format(
        col("mention"), col("kind"), col("surrogate")
    )
    replacement = struct("kind", concat("prefix", formatted).alias("surrogate")).alias(
        "made"
    )
    changes = (
        salted_join(
            mentions, surrogate_table, ["kind", "entity"], "inner", spread_by="document"
        )
        .groupBy("document")
        .agg(
            sort_array(collect_list(struct("index", "end", replacement))).alias(
                "changes"
            )
        )
    )
    clean_docs = scanned.filter(col("n_candidates") == 0).select("row")
    output_cols = {
        "text": when(isnull("changes"), col("row.text")).otherwise(
            _apply_replacements()
        ),
        "replacements": coalesce("changes.made", array().cast(_REPLACEMENTS_TYPE)),
    }
    return unpack_row(
        union_by_name(candidate_docs.join(changes, "document", "left"), clean_docs),
        output_cols,
    )


def build_surrogate_table(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``entity``, using ``female`` where set.

    Known given names are permuted among themselves, so they can't collide. Any other candidate is
    rejected if it matches a real entity, a given name or an assigned surrogate. When candidates
    collide, the smallest entity wins. Rejected entities are retried until all are assigned.
    """
    entities_df = materialize(entities_df)
    name_map = surrogates.build_given_name_mapping(secret)
    is_given_name = (col("kind") == "name") & col("entity").isin(*name_map)
    mapped_name = map_from_arrays(lit(list(name_map)), lit(list(name_map.values())))[
        col("entity")
    ]
    assigned = [entities_df.filter(is_given_name).withColumn("surrogate", mapped_name)]
    real_entities = entities_df.select(col("entity").alias("surrogate"))

    pending = entities_df.filter(~is_given_name)
    collision_rank = row_number().over(
        Window.partitionBy("surrogate").orderBy("entity", "kind")
    )
    for attempt in count():
        candidate = surrogates.draw(
            col("kind"), col("entity"), col("female"), secret, attempt
        )
        in_use = (
            union_by_name(real_entities, *assigned)
            .groupBy("surrogate")
            .agg(F.count("*").alias("uses"))
        )
        is_available = isnull("uses") & ~col("surrogate").isin(*name_map)
        proposals = materialize(
            pending.withColumn("surrogate", candidate)
            .join(in_use, "surrogate", "left")
            .select(
                *entities_df.columns,
                "surrogate",
                (is_available & (collision_rank == 1)).alias("stands"),
            )
        )
        assigned.append(proposals.filter("stands").drop("stands"))
        pending = proposals.filter(~col("stands")).select(entities_df.columns)
        if pending.isEmpty():
            return union_by_name(*assigned).drop("female")


def _detect_candidates(docs: DataFrame, marker: str) -> DataFrame:
    """Return each ``row`` with its candidates. Materialize to make ``document`` ids retry-safe."""
    rows = docs.select(struct("*").alias("row"))
    pieces = col("pieces")
    n_candidates = shiftright(size(pieces), 1)
    split_text = entities.split_at_candidates(coalesce("row.text", lit("")), marker)
    tokens = entities.tokenize_pieces(
        pieces, size("runs") > 0, size("unspaced") > 0, marker
    )
    return (
        with_column_once(rows, "pieces", split_text)
        .withColumn("runs", entities.extract_capitalized_runs(pieces))
        .withColumn("unspaced", entities.extract_unspaced_names(pieces))
        .select(
            "row",
            "runs",
            "unspaced",
            when(n_candidates > 0, tokens).alias("tokens"),
            n_candidates.alias("n_candidates"),
            monotonically_increasing_id().alias("document"),
        )
    )


def _find_mentions(
    candidate_docs: DataFrame, names: DataFrame, marker: str
) -> DataFrame:
    """Return the spans to replace (``index`` to ``end``): marked tokens and each text's names."""
    padded = concat(lit(["", ""]), "tokens")
    shifted = (
        F.slice(padded, start, size("tokens")).alias(f"t{start}")
        for start in range(1, 6)
    )
    mention, kind, before, after = map(col, ("mention", "kind", "before", "after"))
    tokens = candidate_docs.select("document", posexplode(arrays_zip(*shifted))).select(
        "document",
        col("pos").alias("index"),
        concat("col.t1", "col.t2").alias("before"),
        col("col.t3").alias("mention"),
        concat_ws("", "col.t4", "col.t5").alias("after"),
    )
    marked_mentions = (
        tokens.filter(mention.startswith(marker))
        .withColumn("mention", substr(mention, lit(len(marker) + 1)))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("prefix", entities.extract_dialling_prefix(mention, kind))
        .withColumn("mention", substr(mention, F.length("prefix") + 1))
        .withColumn("entity", entities.normalize_mention(mention, kind))
        .withColumn("female", entities.gender_vote(after, name_words.HONORIFICS))
    )
    name_mentions = (
        KeyFilter(names, "document", "entity")
        .mark(tokens.withColumn("entity", lower(mention)))
        .filter("suspect")
        .join(names, ["document", "entity"])
        .filter(~col("ordinary") | people.is_used_as_name(mention, before, after))
        .withColumns({"kind": lit("name"), "prefix": lit("")})
    )
    single_token = union_by_name(marked_mentions, name_mentions).drop(
        "before", "after", "suspect", "ordinary"
    )
    return union_by_name(
        single_token.withColumn("end", col("index") + 1),
        _find_unspaced_mentions(candidate_docs),
    )


def _find_unspaced_mentions(candidate_docs: DataFrame) -> DataFrame:
    """Find unmarked occurrences of a document's ``unspaced`` names, except inside longer ones."""
    docs_with_names = candidate_docs.filter(size("unspaced") > 0)
    names = docs_with_names.select(
        "document", explode(array_distinct("unspaced")).alias("entity")
    )

    def get_lookahead(_: Column, idx: Column) -> Column:
        return array_join(
            F.slice("tokens", idx + 1, entities.MAX_UNSPACED_NAME_LETTERS), ""
        )

    lengths = range(2, entities.MAX_UNSPACED_NAME_LETTERS + 1)
    prefixes = array_distinct(
        array(*(left("ahead", lit(length)) for length in lengths))
    )
    ngrams = docs_with_names.select(
        "document",
        posexplode(transform("tokens", get_lookahead)).alias("index", "ahead"),
    ).select("document", "index", explode(prefixes).alias("entity"))
    span_window = Window.partitionBy("document").orderBy("index", desc("end"))
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        KeyFilter(names, "document", "entity")
        .mark(ngrams)
        .filter("suspect")
        .join(names, ["document", "entity"])
        .withColumn("end", col("index") + F.length("entity"))
        .withColumn("covered", zeroifnull(max_prev_end))
        .filter(col("end") > col("covered"))
        .withColumns({"mention": col("entity"), "kind": lit("name"), "prefix": lit("")})
        .drop("suspect", "covered")
    )


def _apply_replacements() -> Column:
    """Concatenate ``tokens`` with ``changes`` applied. Overlapping changes each appear in full."""

    def render_segment(change: Column, idx: Column) -> Column:
        start = zeroifnull(get("changes", idx - 1)["end"])
        unchanged = F.slice(
            "tokens", start + 1, greatest(change["index"] - start, lit(0))
        )
        return concat_ws("", unchanged, change["made"]["surrogate"])

    tail = F.slice("tokens", element_at("changes", -1)["end"] + 1, size("tokens"))
    return concat_ws("", transform("changes", render_segment), tail)
