"""Detect person names in runs of capitalized words, using context and corpus frequencies.

A title, an introduction or a known given name anchors the start of a name. Runs without an anchor
are classified by their words: a word is *ordinary* if it occurs in the corpus more often in
lowercase than in capitalized runs. Two non-ordinary words form a name, unless a preceding article
or a word like "Street" indicates a non-person entity. One is enough before a verb like "said" or a
surname like "Young".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
    zeroifnull,
)

from vinculo.llm import entities, name_words
from vinculo.llm.spreading import KeyFilter
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

_LOWERCASE_GIVEN_NAMES = [
    name.lower() for names in name_words.GIVEN_NAMES.values() for name in names
]


def find_person_names(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the words of the person names in each ``document``, lowercased as ``entity``.

    ``runs`` has ``document``, ``number``, and the fields of ``entities.extract_capitalized_runs``.
    ``texts`` is the whole corpus. Each word also has the flags ``ordinary`` and ``is_surname``, and
    ``female``, the net count of female over male titles preceding it.
    """
    words = materialize(_explode_run_words(runs).hint("rebalance"))
    classified = salted_join(
        words, _build_vocabulary(words, texts), ["entity"], spread_by="document"
    )

    position = col("place")
    is_rare = ~col("ordinary")
    last_position = col("last")
    entity = col("entity")
    is_all_caps = col("shouted")
    run_window = Window.partitionBy("document", "number")

    def first_position(condition: Column) -> Column:
        return F.min(when(condition & (position < last_position), position)).over(
            run_window
        )

    def any_in_run(condition: Column) -> Column:
        return bool_or(condition).over(run_window)

    anchor = when(col("announced"), 0).otherwise(
        first_position(entity.isin(_LOWERCASE_GIVEN_NAMES))
    )
    is_anchored_name = when(
        position >= anchor, is_rare | ~is_all_caps | (position <= anchor + 1)
    ).otherwise(is_rare & ~is_all_caps & ((position > 0) | ~col("opens_sentence")))
    has_two_rare_words = F.min(when(is_rare, entity)).over(run_window) != F.max(
        when(is_rare, entity)
    ).over(run_window)
    ends_in_name = any_in_run(
        (position == last_position) & entity.isin(name_words.AMBIGUOUS_NAMES)
    )
    is_non_person = col("after_article") | any_in_run(
        entity.isin(name_words.NON_PERSON_WORDS)
    )
    is_person = ~is_non_person & (
        col("acts") | (~is_all_caps & (has_two_rare_words | ends_in_name))
    )
    is_unanchored_name = (
        is_person
        & (position >= first_position(is_rare))
        & (is_rare | (position == first_position(is_rare) + 1))
    )
    return (
        classified.withColumn(
            "is_name",
            when(anchor.isNull(), is_unanchored_name).otherwise(is_anchored_name),
        )
        .filter("is_name")
        .groupBy("document", "entity", "ordinary")
        .agg(
            bool_or((position == last_position) & (position > 0)).alias("is_surname"),
            F.sum(when(position == 0, col("female"))).alias("female"),
        )
    )


def is_used_as_name(word: Column, before: Column, after: Column) -> Column:
    """Check whether an ordinary word is capitalized mid-sentence or before another such word."""
    return word.rlike(r"\A\p{Lu}") & (
        ~entities.is_sentence_start(before) | after.rlike(r"\A \p{Lu}")
    )


def _explode_run_words(runs: DataFrame) -> DataFrame:
    run, before = col("run"), col("before")
    without_titles = regexp_replace(run, rf"\A(?:{entities.TITLE})++", "")
    verbs, articles = map(
        "|".join,
        (name_words.PERSON_CONTEXT_VERBS, name_words.NON_PERSON_PRECEDING_WORDS),
    )
    run_features = runs.select(
        "document",
        "number",
        regexp_extract_all(without_titles, lit(entities.CAPITALIZED_WORD), 0).alias(
            "words"
        ),
        ((without_titles != run) | before.rlike(rf"{entities.INTRODUCTION}\z")).alias(
            "announced"
        ),
        entities.gender_vote(run, name_words.TITLES, " ").alias("female"),
        (~without_titles.rlike(r"\p{Ll}")).alias("shouted"),
        before.rlike(rf"(?iu)(?<!\p{{L}})(?:{articles}) \z").alias("after_article"),
        entities.is_sentence_start(before).alias("opens_sentence"),
        col("after").rlike(rf"\A (?:{verbs})(?!\p{{L}})").alias("acts"),
    )
    return (
        run_features.select("*", posexplode("words").alias("place", "entity"))
        .withColumns({"entity": lower("entity"), "last": size("words") - 1})
        .drop("words")
    )


def _build_vocabulary(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Flag run words as ``ordinary`` by their frequency as lowercase space-delimited tokens."""
    capitalized_counts = materialize(
        words.groupBy("entity").agg(count("*").alias("in_runs"))
    )
    corpus_tokens = texts.select(explode(split("text", " ")).alias("entity"))
    lowercase_tokens = (
        KeyFilter(capitalized_counts, "entity").mark(corpus_tokens).filter("suspect")
    )
    entity = col("entity")
    is_ordinary = entity.isin(name_words.AMBIGUOUS_NAMES) | (
        zeroifnull("count") > col("in_runs")
    )
    word_counts = capitalized_counts.join(
        lowercase_tokens.groupBy("entity").count(), "entity", "left"
    )
    is_ordinary &= ~entity.isin(_LOWERCASE_GIVEN_NAMES)
    return materialize(word_counts.select("entity", is_ordinary.alias("ordinary")))
