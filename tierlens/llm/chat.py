"""Format chats from event logs using only built-in Spark functions.

An event log has the columns `conv_id, seq, turn, message_id, kind, role, text`. Within a conversation,
a message is keyed by `turn` and `message_id`, and its events are applied in `seq` order:

    message, edit, regenerate   overwrite the message text
    delta                       append to the message text
    delete                      remove the message, unless an overwrite follows

Conversations are split into parts with a bounded number of turns, so a very long one is spread across
many tasks. Concatenating the parts in order gives the full formatted text.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 128
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_MAX_TURN = 2**63 - 1

# Event kinds are encoded as their 1-based index in this list before the shuffle.
_SORTED_EVENT_KINDS = sorted(EVENT_KINDS)
_DELETE, _DELTA = (_SORTED_EVENT_KINDS.index(kind) + 1 for kind in ("delete", "delta"))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    The three markers and the `reserved` strings are always escaped in roles and texts by inserting a
    backslash after their first character. Literal backslashes are doubled.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError("a control string needs two characters and no backslash")
        for left, right in product(self.markers, repeat=2):
            if any(
                right.startswith(left[i:]) or right in left[i:]
                for i in range(1, len(left))
            ):
                raise ValueError(f"the markers {left} and {right} can overlap")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        special_tokens = self.markers + self.reserved
        first_char_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def apply_events(events: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final messages as `(conv_id, part, turn, role, text)`.

    Events are deduplicated, and those with a null or unknown kind are ignored. Ties on `seq` are broken
    by kind, role and text, and a null `seq` sorts first. A message takes its latest non-null role; null
    roles and texts default to empty strings. A null `conv_id`, `turn` or `message_id` is treated as a
    regular key value. Other columns are ignored.

    Events are sorted, spilling to disk if needed, and only those of a message's latest version are
    collected. Memory use therefore scales with the final text, not the number of edits or regenerations.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    message_keys = ["conv_id", "part", "turn", "message_id"]
    order_cols = ["seq", "kind", "role", "text"]
    latest_first = Window.partitionBy(*message_keys).orderBy(*map(F.desc, order_cols))
    later_events = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id",
            F.call_function("div", turn, F.lit(part_turns)).alias("part"),
            "turn",
            "message_id",
            "seq",
            F.array_position(F.lit(_SORTED_EVENT_KINDS), F.col("kind")).alias("kind"),
            "role",
            "text",
        )
        .repartition("conv_id", "part")
        .withColumn(
            "superseded", F.count_if(F.col("kind") != _DELTA).over(later_events) > 0
        )
        .groupBy(*message_keys)
        .agg(
            F.max(F.when(F.isnotnull("role"), F.struct("seq", "kind", "role"))).alias(
                "named"
            ),
            F.sort_array(
                F.collect_set(F.when(~F.col("superseded"), F.struct(*order_cols)))
            ).alias("current"),
        )
        .filter(F.col("current")[0]["kind"] != _DELETE)
        .select(
            "conv_id",
            "part",
            "turn",
            F.coalesce("named.role", F.lit("")).alias("role"),
            F.array_join("current.text", "").alias("text"),
        )
    )


def _loss_spans(turns: Column, turn_end_len: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["formatted"])
        start = end - turn_end_len - turn["learned_chars"]
        span = F.struct(start.alias("start"), turn["learned_chars"].alias("length"))
        spans = F.when(start.isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = (
        F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")
    )
    return F.aggregate(
        turns,
        F.struct(F.lit(0).cast("long").alias("end"), empty_spans),
        accumulate_spans,
    )["spans"]


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of `apply_events` as `(conv_id, part, formatted, loss_spans)` without another shuffle.

    Messages are ordered by `turn` (nulls last), then role and text. Each `(start, length)` span uses
    0-based code point offsets and covers exactly the escaped text of one message from `learned_roles`.
    """
    role = template.escape(F.col("role"))
    text = F.col("escaped")
    turn_start, role_end, turn_end = map(F.lit, template.markers)
    is_learned_role = F.col("role").isin(*template.learned_roles)
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        "role",
        "text",
        F.concat(turn_start, role, role_end, text, turn_end).alias("formatted"),
        F.when(is_learned_role, F.length(text).cast("long")).alias("learned_chars"),
    )
    return (
        messages.withColumn("escaped", template.escape(F.col("text")))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.array_join("turns.formatted", "").alias("formatted"),
            _loss_spans(F.col("turns"), len(template.turn_end)).alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render its messages. Texts are never truncated, and an empty log returns no rows."""
    return render_messages(apply_events(events, part_turns), template)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of `(role, text)` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.turn_start) + 1))
        role, text = (
            F.substring_index(body, template.role_end, side) for side in (1, -1)
        )
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    turns = F.split(formatted, re.escape(template.turn_end))
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return template.unescape(F.array_join(span_texts, ""))
