"""Format chat turns as training texts with a loss mask, using only built-in Spark expressions.

Each conversation's turns are collected and sorted. A prefix scan then merges consecutive turns with the
same role into one message and tracks the offsets of each turn's text in the output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import extract_spans, scan, span
from gatecast.llm.rows import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Render a message as ``open_role``, the role, ``open_text``, its texts joined by ``separator``, ``close``.

    Roles and texts are escaped to prevent injection of these control tokens, of ``begin``, or of the
    ``reserved`` tokens used by other templates and tokenizers. Escaping inserts a backslash after the
    first character of each control token and doubles existing backslashes.
    """

    begin: str = "<s>"
    open_role: str = "<|role|>"
    open_text: str = "<|text|>"
    separator: str = "<|more|>"
    close: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<unk>",
    )

    def __post_init__(self) -> None:
        tokens = self.controls
        if len(set(tokens)) < len(tokens) or any(
            len(token) < 2 or "\\" in token for token in tokens
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more, and no backslash"
            )
        for token, other in product(tokens, repeat=2):
            if (token != other and token in other) or any(
                other.startswith(token[i:]) for i in range(1, len(token))
            ):
                raise ValueError(
                    f"The control strings {token!r} and {other!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.open_role,
            self.open_text,
            self.separator,
            self.close,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        first_chars = re.escape("".join({token[0]: None for token in self.controls}))
        return F.regexp_replace(
            text, rf"(?=[\\{first_chars}])(?:\\|{token_start_pattern})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into ``role`` and ``text`` structs, splitting merged turns."""

        def parse_message(parts: Column) -> Column:
            role = self.unescape(F.substring_index(parts[0], self.open_role, -1)).alias(
                "role"
            )
            texts = F.split(parts[1], re.escape(self.separator))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.array_remove(F.split(formatted, re.escape(self.close)), "")
        message_parts = F.transform(
            messages, lambda message: F.split(message, re.escape(self.open_text))
        )
        return F.flatten(F.transform(message_parts, parse_message))

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask."""
        return F.transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into one row per ``conv_id``; other columns are dropped.

    Returns ``formatted``, ``loss_spans`` (code point offsets, one span per ``trained_role`` turn) and
    ``n_messages``. Each conversation must fit in a single row. For larger ones, set ``segment_turns`` to
    bucket turn numbers into ranges of that size; the resulting ``segment`` column joins the shuffle key.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    group_keys = [F.col("conv_id")]
    if segment_turns is not None:
        group_keys.append(F.floor(F.col("turn") / segment_turns).alias("segment"))
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def make_state(
        role: Column,
        fragment: Column,
        start: Column,
        end: Column,
        message_count: Column,
    ) -> Column:
        fields = {
            "role": role,
            "piece": fragment,
            "start": start,
            "end": end,
            "messages": message_count,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def render_turn(previous: Column, current: Column) -> Column:
        same_role = current["role"].eqNullSafe(previous["role"])
        delimiter = F.when(previous["messages"] == 0, template.begin).otherwise(
            template.close
        )
        header = [
            F.lit(template.open_role),
            template.escape(current["role"]),
            F.lit(template.open_text),
        ]
        prefix = F.when(same_role, template.separator).otherwise(
            F.concat(delimiter, *header)
        )
        start = previous["end"] + F.length(prefix)
        text = current["text"]
        message_count = previous["messages"] + (~same_role).cast("int")
        return make_state(
            current["role"],
            F.concat(prefix, text),
            start,
            start + F.length(text),
            message_count,
        )

    escaped_turns = F.transform(
        "turns", lambda turn: turn.withField("text", template.escape(turn["text"]))
    )
    initial_state = make_state(
        F.lit(None).cast("string"), F.lit(""), F.lit(0), F.lit(0), F.lit(0)
    )
    rendered_df = conversations.withColumn(
        "turns", scan(escaped_turns, initial_state, render_turn)
    )
    loss_turns = F.filter("turns", lambda turn: turn["role"] == trained_role)
    return rendered_df.withColumns(
        {
            "formatted": F.concat(
                F.array_join("turns.piece", ""), F.lit(template.close)
            ),
            "loss_spans": F.transform(
                loss_turns, lambda turn: span(turn["start"], turn["end"])
            ),
            "n_messages": F.element_at("turns", -1)["messages"].cast("bigint"),
        }
    ).drop("turns")
