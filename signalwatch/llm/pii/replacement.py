"""Assign a unique surrogate to every PII entity in a corpus and rewrite the texts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.llm.frames import unique_column_name
from signalwatch.llm.pii.detection import BIRTH_DATE, find_mentions, mention_pattern
from signalwatch.llm.pii.names import GIVEN_NAMES
from signalwatch.llm.pii.surrogates import generate_surrogate, match_mention_format
from signalwatch.runtime import materialize, scratch_tables

_ENTITY_KEY = ["kind", "entity"]


def replace_personal_data(
    docs: DataFrame, secret: str, given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace names, addresses, numbers and credentials throughout ``text`` with surrogates.

    Detects person names, dates of birth, street, email and IP addresses, tokens, passwords, and
    phone, card, bank account (IBAN) and social security numbers.

    A surrogate preserves the kind, gender, script and format of the original value.
    Across the corpus, all mentions of an entity get the same surrogate, different entities get
    different ones, and no surrogate equals a detected entity. Only dates of birth may map to one
    another, within the same year, since a large corpus contains every date. ``given_names`` lists
    the ``"female"`` and ``"male"`` names used to detect people.

    Anyone who knows ``secret`` can verify guesses of the original values. It is therefore passed
    as data: it is never written to a table or included in the executed plans in the event log.

    All rows and columns are preserved, and ``pii_kinds`` is added or replaced with the kind of each
    mention, in order. Null, empty and PII-free texts are unchanged. IDs may be null or duplicated,
    identical texts remain identical, and empty input produces empty output.

    Only mentions are joined with their surrogates, and the texts are shuffled once, without skew.
    """
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
    )
    edits_col = unique_column_name(docs, "edits")
    with scratch_tables(docs.sparkSession) as store:
        mentions = store(find_mentions(docs, join_key, given_names))
        surrogates = assign_surrogates(
            mentions.select(_ENTITY_KEY).distinct(), secret, store
        )
        replacement = F.concat(
            "lead",
            match_mention_format(F.col("kind"), F.col("written"), F.col("surrogate")),
        )
        edits_by_doc = (
            mentions.join(surrogates, _ENTITY_KEY)
            .select(
                "key",
                "name_words",
                F.struct("number", "kind", replacement.alias("new")).alias("edit"),
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set("edit")).alias("in_order"),
                F.max("name_words").alias("name_words"),
            )
        )
        edits_by_doc = materialize(edits_by_doc.select(F.struct("*").alias(edits_col)))

    edits = F.col(edits_col)
    segments = F.split("text", mention_pattern(edits.name_words))
    interleaved = F.zip_with(
        segments,
        edits.in_order.new,
        lambda segment, value: F.concat_ws("", segment, value),
    )
    output_columns = {
        "text": F.when(edits.isNull(), F.col("text")).otherwise(
            F.array_join(interleaved, "")
        ),
        "pii_kinds": F.coalesce(edits.in_order.kind, F.array()),
    }
    return (
        docs.join(edits_by_doc, join_key == edits.key, "left")
        .withColumns(output_columns)
        .drop(edits_col)
    )


def assign_surrogates(
    entities: DataFrame, secret: str, store: Callable = materialize
) -> DataFrame:
    """Add a unique ``surrogate`` to distinct rows of ``kind`` and ``entity``.

    Each attempt generates a candidate for every unassigned entity. Candidates that collide with an
    entity (other than a birth date) or an assigned surrogate are rejected. If several entities get
    the same candidate, it is assigned to the smallest ``(kind, entity)`` and the rest retry.
    """
    secret_subquery = entities.sparkSession.sql(
        "VALUES (unhex(?))", [secret.encode().hex()]
    ).scalar()
    surrogate_expr = generate_surrogate(
        *map(F.col, ("secret", "kind", "entity", "attempt"))
    )
    pending = store(entities)
    reserved = pending.filter(F.col("kind") != BIRTH_DATE).selectExpr(
        "entity AS surrogate"
    )
    assigned = None
    for attempt in count():
        candidates = pending.withColumns(
            {"secret": secret_subquery.cast("string"), "attempt": F.lit(attempt)}
        )
        candidates = candidates.select(
            *_ENTITY_KEY, F.explode(F.array(surrogate_expr)).alias("surrogate")
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        accepted = available.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("winner")
        )
        accepted = store(accepted.select("winner.*", "surrogate"))
        assigned = accepted if assigned is None else assigned.union(accepted)
        if accepted.count() == pending.count():
            return assigned
        pending = store(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(accepted.select("surrogate"))
