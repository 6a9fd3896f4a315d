"""Format conversations as training text with a loss mask, using only native Spark expressions.

A conversation is ``<s>`` followed by one block per run of consecutive turns with the same role::

    [SYSTEM]text[/SYSTEM]   [INST]text[/INST]   [ANSWER]text</s>   [ROLE]name[SAYS]text[/ROLE]

Within a block, ``[NEXT]`` separates the merged turns. If a text contains one of these markers, the
marker's first character is escaped as an HTML entity. This prevents marker injection and is fully
reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.workspace import materialize

BEGIN, NEXT = "<s>", "[NEXT]"
BLOCK_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_OF_ROLE = "[/ROLE]"
TRAINED_ROLE = "assistant"
TURNS_PER_EXAMPLE = 1024

_OPENING_MARKERS = [opener for opener, _ in BLOCK_MARKERS.values()]
_CLOSING_MARKERS = [*(closer for _, closer in BLOCK_MARKERS.values()), END_OF_ROLE]
_MARKERS = [BEGIN, NEXT, ROLE, SAYS, *_OPENING_MARKERS, *_CLOSING_MARKERS]
# Applied in this order when escaping, and in reverse when unescaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def format_conversations(
    turns: DataFrame, turns_per_example: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    The result has ``conv_id``, ``part``, ``n_parts``, ``n_blocks``, ``formatted`` and
    ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each assistant
    text, excluding markers.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept. Text is never truncated, other columns are ignored, and empty input returns an empty
    result.

    Each example is a single row, so it must fit in one task. Conversations with more than
    ``turns_per_example`` rows are split into several examples, with ``part`` numbered from 0, and
    no turns are dropped. Turn numbers are used only for ordering and may have gaps or all be equal.
    """
    if turns_per_example < 1:
        raise ValueError("turns_per_example must be positive")
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("turn")
    )
    example_keys = ("conv_id", "part", "n_parts")
    return (
        _assign_parts(keyed_df, turns_per_example)
        .withColumn("conv_id", F.col("conversation.conv_id"))
        .groupBy(*example_keys)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            *example_keys,
            F.col("turns.role").alias("roles"),
            F.transform("turns.text", escape).alias("texts"),
        )
        .withColumn("blocks", _merge_turns_by_role(F.col("roles"), F.col("texts")))
        .select(
            *example_keys,
            F.size("blocks").alias("n_blocks"),
            _render_blocks(F.col("blocks"), F.col("texts")).alias("formatted"),
            F.flatten("blocks.loss_spans").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into the ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, SAYS, 1), ROLE, -1))
        for name, (opener, _) in BLOCK_MARKERS.items():
            role = F.when(block.startswith(opener), name).otherwise(role)
        texts = F.split(
            F.split(block, _regex_alternation([*_OPENING_MARKERS, SAYS]))[1],
            re.escape(NEXT),
        )
        return F.zip_with(
            F.array_repeat(role, F.regexp_count(block, F.lit(re.escape(NEXT))) + 1),
            texts,
            lambda role, text: F.struct(
                role.alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.split(
        F.substr(formatted, F.lit(len(BEGIN) + 1)), _regex_alternation(_CLOSING_MARKERS)
    )
    return F.flatten(F.transform(F.array_remove(blocks, ""), parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape markers and existing escape entities in ``text``, leaving the rest unchanged."""
    for character, entity in _ENTITIES.items():
        suffixes = [
            s[1:] for s in (*_MARKERS, *_ENTITIES.values()) if s.startswith(character)
        ]
        text = F.regexp_replace(
            text, f"{re.escape(character)}(?={_regex_alternation(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for character, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _assign_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn. Only long conversations need to be ranked."""
    long_ids = materialize(
        df.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )
    short_df = df.join(long_ids, "conversation", "anti").selectExpr(
        "*", "0L AS part", "1L AS n_parts"
    )
    split_df = _rank_turns(df.join(long_ids, "conversation", "semi")).selectExpr(
        "conversation",
        "turn",
        f"position div {max_turns}",
        f"(n_turns + {max_turns} - 1) div {max_turns}",
    )
    return short_df.union(split_df)


def _rank_turns(df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation and the conversation's ``n_turns``.

    A window function would rank a whole conversation in one task. Instead, a global sort spreads
    it across partitions, and each partition's positions are offset by the preceding counts.
    """
    # The last sort key acts as a salt, so even identical turns can land in different partitions.
    sorted_df = df.withColumn("origin", F.spark_partition_id()).sort(
        *df.columns, "origin"
    )
    index_cols = {"run": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(index_cols))

    window = Window.partitionBy("conversation")
    count = F.col("count")
    n_preceding = F.sum(count).over(window.orderBy("run")) - count
    offsets_df = (
        indexed_df.groupBy("conversation", "run")
        .agg(F.count("*").alias("count"), F.min("row").alias("first"))
        .withColumns(
            {
                "shift": n_preceding - F.col("first"),
                "n_turns": F.sum(count).over(window),
            }
        )
    )
    position = F.col("row") + F.col("shift")
    return indexed_df.join(offsets_df, ["conversation", "run"]).withColumn(
        "position", position
    )


def _merge_turns_by_role(roles: Column, texts: Column) -> Column:
    """Merge consecutive turns with the same role into blocks, tracking each text's output offset.

    Blocks reference texts by index so that the aggregation never copies them.
    """
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    block_type = (
        "struct<role: string, first: int, n_turns: int, end: int,"
        " loss_spans: array<struct<start: int, length: int>>>"
    )

    def add_turn(blocks: Column, index: Column) -> Column:
        role = F.element_at(roles, index)
        length = F.length(F.element_at(texts, index))
        prev = F.try_element_at(blocks, F.lit(-1))

        def make_block(first_turn: Column, start: Column, spans: Column) -> Column:
            span = F.array(F.struct(start.alias("start"), length.alias("length")))
            spans = F.when(role == TRAINED_ROLE, F.concat(spans, span)).otherwise(spans)
            fields = F.struct(
                role, first_turn, index - first_turn + 1, start + length, spans
            )
            return F.array(fields.cast(block_type))

        prev_end = F.coalesce(
            prev["end"] + F.length(_closing_marker(prev["role"])), F.lit(len(BEGIN))
        )
        new_block = make_block(
            index, prev_end + F.length(_opening_marker(role)), empty_spans
        )
        merged_block = make_block(
            prev["first"], prev["end"] + len(NEXT), prev["loss_spans"]
        )
        return F.when(
            prev["role"] == role,
            F.concat(F.slice(blocks, 1, F.size(blocks) - 1), merged_block),
        ).otherwise(F.concat(blocks, new_block))

    indices = F.sequence(F.lit(1), F.size(roles))
    return F.aggregate(indices, F.array().cast(f"array<{block_type}>"), add_turn)


def _render_blocks(blocks: Column, texts: Column) -> Column:
    def render(block: Column) -> Column:
        body = F.array_join(F.slice(texts, block["first"], block["n_turns"]), NEXT)
        return F.concat(
            _opening_marker(block["role"]), body, _closing_marker(block["role"])
        )

    return F.concat(F.lit(BEGIN), F.array_join(F.transform(blocks, render), ""))


def _opening_marker(role: Column) -> Column:
    cases = (
        F.when(role == name, opener) for name, (opener, _) in BLOCK_MARKERS.items()
    )
    return F.coalesce(*cases, F.concat(F.lit(ROLE), escape(role), F.lit(SAYS)))


def _closing_marker(role: Column) -> Column:
    cases = (
        F.when(role == name, closer) for name, (_, closer) in BLOCK_MARKERS.items()
    )
    return F.coalesce(*cases, F.lit(END_OF_ROLE))


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
