"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

Each turn is formatted as ``<turn>role<say>text</turn>`` followed by a newline. Within a role or
text, the three markers are escaped with a backslash after the ``<``, as is anything that already
looks like an escaped marker. All other text is unchanged, and escaping is always reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.runtime import broadcast_if_small

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
_MARKER_TAIL = r"(\\*+(?:/?turn|say)>)"
_LAST_SEGMENT = (1 << 63) - 1


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def expand_replies(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    segment_turns: int = 64,
) -> DataFrame:
    """Build one training example per reply, with all preceding turns as context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``n_turns`` (in the example), the formatted ``text``, and a loss mask
    covering only the reply: ``loss_chars`` code points from the zero-based ``loss_start``.
    ``is_whole`` flags the example containing the entire conversation. With ``keep_unanswered``,
    that example is also emitted, with an empty mask, for conversations not ending in a reply.

    A null text or role is treated as empty, and a null ``turn`` sorts last. Rows that tie on
    ``turn``, including duplicates, are all kept and ordered by role and text. Rows with a null
    ``conv_id`` form one conversation. Text is never truncated, and empty input produces no rows.

    Long conversations are split across tasks. Each task handles the replies in a range of
    ``segment_turns`` turn numbers and receives only the turns needed for its last example.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.expr(f"turn div {segment_turns}"), F.lit(_LAST_SEGMENT)).alias(
            "own_segment"
        ),
    )
    sortable_turn = F.struct("own_segment", "turn", "role", "text")
    prefixes_df = (
        _replicate_to_segments(turns)
        .repartition("conv_id", "segment")
        .groupBy("conv_id", "segment", "is_last")
        .agg(F.sort_array(F.collect_list(sortable_turn)).alias("turns"))
        .withColumn("lines", F.transform("turns", _format_turn))
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn.role == target_role
        is_whole = F.col("is_last") & (index == F.size("turns") - 1)
        return F.when(
            (turn.own_segment == F.col("segment"))
            & (is_reply | is_whole & F.lit(keep_unanswered)),
            F.struct(
                (index + 1).alias("n_turns"),
                F.when(is_reply, F.length(escape(turn.text)))
                .otherwise(0)
                .alias("loss_chars"),
                is_whole.alias("is_whole"),
            ),
        )

    targets = F.inline(F.array_compact(F.transform("turns", build_target)))
    return (
        prefixes_df.select("conv_id", "lines", targets)
        .withColumn("text", F.array_join(F.slice("lines", 1, F.col("n_turns")), ""))
        .withColumn("loss_start", F.length("text") - len(CLOSE) - F.col("loss_chars"))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_chars", "is_whole")
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN), escape(turn.role), F.lit(SAY), escape(turn.text), F.lit(CLOSE)
    )


def _replicate_to_segments(turns: DataFrame) -> DataFrame:
    """Replicate each turn to every ``segment`` that needs it. ``is_last`` flags the final one."""
    segments_df = turns.selectExpr(
        "conv_id AS long_id", "own_segment AS segment"
    ).distinct()
    long_convs_df = (
        segments_df.groupBy(F.col("long_id").alias("counted_id"))
        .agg(F.max("segment").alias("last"), F.count("*").alias("segments"))
        .filter("segments > 1")
    )
    long_conv_segments_df = segments_df.join(
        long_convs_df, F.expr("long_id <=> counted_id")
    ).selectExpr("long_id", "segment", "segment = last AS is_last")
    join_condition = F.expr("conv_id <=> long_id AND own_segment <= segment")
    return turns.join(
        broadcast_if_small(long_conv_segments_df), join_condition, "left"
    ).withColumns(
        {
            "segment": F.coalesce("segment", "own_segment"),
            "is_last": F.coalesce("is_last", F.lit(True)),
        }
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted chat text into an array of (``role``, ``text``) structs."""
    lines = F.regexp_extract_all(text, F.lit(f"(?s){OPEN}(.*?){CLOSE}"), 1)
    return F.transform(
        lines,
        lambda line: F.struct(
            unescape(F.substring_index(line, SAY, 1)).alias("role"),
            unescape(F.substring_index(line, SAY, -1)).alias("text"),
        ),
    )


def extract_trained_text() -> Column:
    """Return the unescaped text covered by the loss mask of an :func:`expand_replies` example."""
    return unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")))
