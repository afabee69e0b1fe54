"""Format conversations with any chat template and compute the span of each turn.

A template is treated as a black-box function from turns to text. Successively longer prefixes of a conversation are
rendered, and the text appended at each step is the new turn's span. If an output does not start with the previous
one, the template rewrites history.

A template whose output is always the concatenation of its individually rendered turns can declare this by setting
``concatenates = True``.
"""

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)

from boxmart.functions.columns import alias_columns, record
from boxmart.llm.rows import text_or_empty
from boxmart.llm.tasks import map_rows


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_SPAN_SCHEMA = "struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>"
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


class ChatML:
    """The ChatML template. Special tokens are backslash-escaped so that message text cannot open or close a turn."""

    concatenates = True

    _TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            "<|im_start|>"
            + self.escape(role).replace("\n", "\\n")
            + "\n"
            + self.escape(text)
            + "<|im_end|>\n"
            for role, text in turns
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted ChatML text back into turns."""
        return [
            Turn(self.unescape(role), self.unescape(text))
            for role, text in self._TURN.findall(formatted)
        ]

    @staticmethod
    def escape(text: str) -> str:
        return text.replace("\\", "\\\\").replace("<|", "<\\|")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), text)


def format_chats(
    turns_df: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Apply a chat template to each conversation and compute its turn spans and loss mask.

    ``turns_df`` has ``conv_id``, ``turn`` (the sort key), ``role`` and ``text``. The result has one row per
    conversation, with ``conv_id``, ``part``, ``whole``, ``formatted``, ``spans`` and ``rewrites_history``.

    Each span holds a turn's role, its offsets including markup (``start``, ``end``), the offsets of its text
    (``text_start``, ``text_end``), and whether that text contributes to the ``loss``. Offsets are in code points. If
    the template rewrites history, turn boundaries are undefined: start and end are null, and text offsets refer to
    the final output, or are null for texts that the template drops.

    If the template ``concatenates``, a conversation longer than ``max_turns`` is split across tasks, with one row per
    ``max_turns`` turns. Concatenating the rows in ``part`` order gives the full output; ``whole`` marks an unsplit
    conversation. Other templates may depend on all earlier turns, so their conversations are never split.

    Null texts and roles are treated as empty, and texts are never truncated. Null turn numbers sort first, ties are
    broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    # Wrapping keys in a struct makes joins on the conversation ID or turn bucket null-safe.
    chat_key = record(conv_id=col("conv_id"))
    keyed_df = turns_df.select(
        "turn",
        *alias_columns(
            role=coalesce("role", lit("")), text=text_or_empty(), chat=chat_key
        ),
    )
    parts_df = (
        _split_chats(keyed_df, max_turns)
        if getattr(template, "concatenates", False)
        else _collect_whole_chats(keyed_df)
    )
    schema = f"{_part_fields(turns_df)}, formatted string, spans array<{_SPAN_SCHEMA}>, rewrites_history boolean"
    return map_rows(
        parts_df, partial(_format_parts, template, frozenset(loss_roles)), schema
    )


def compute_chat_digests(chats_df: DataFrame, template: ChatML) -> DataFrame:
    """Compute content digests of formatted chats, one row per conversation, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (over each turn's role, newline, text and newline) come from parsing the output;
    ``loss_chars`` and ``loss_sha256`` from the unescaped text under the loss mask. Unsplit conversations are hashed
    before the shuffle. Hashing is sequential, so the parts of a split one stream through a single task, one at a time.
    """
    fields_ddl = (
        "n_turns long, turns_sha256 {0}, loss_chars long, loss_sha256 {0}, formatted_chars long, "
        "rewrites_history boolean"
    )
    parsed_df = map_rows(
        chats_df,
        partial(_parse_parts, template),
        f"{_part_fields(chats_df)}, {fields_ddl.format('binary')}",
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(
        sorted_df,
        _aggregate_digests,
        f"{_id_field(chats_df)}, {fields_ddl.format('string')}",
    )


def trace_template(
    template: Template, turns: list[Turn]
) -> tuple[str, list[dict], bool]:
    """Return the rendered conversation, the span of each turn, and whether the template rewrites history."""
    spans, previous = [], ""
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        rendered = template(prefix)
        if not rendered.startswith(previous):
            full_output = template(turns)
            return (
                full_output,
                [
                    _find_text_span(template, turns, i, full_output, 0)
                    for i in range(len(turns))
                ],
                True,
            )
        text_span = _find_text_span(template, prefix, index, rendered, len(previous))
        spans.append({"start": len(previous), "end": len(rendered), **text_span})
        previous = rendered
    return previous, spans, False


def _find_text_span(
    template: Template, turns: list[Turn], index: int, rendered: str, offset: int
) -> dict:
    """Locate a turn's text by substituting two placeholders and diffing the outputs from ``offset`` onwards."""
    role = turns[index].role
    output_a, output_b = (
        template([*turns[:index], Turn(role, text), *turns[index + 1 :]])[offset:]
        for text in "ab"
    )
    if output_a == output_b:
        return {"role": role}
    start = offset + _common_prefix_length(output_a, output_b)
    end = len(rendered) - _common_prefix_length(output_a[::-1], output_b[::-1])
    return (
        {"role": role, "text_start": start, "text_end": end}
        if start <= end
        else {"role": role}
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )


def _id_field(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _part_fields(df: DataFrame) -> str:
    return f"{_id_field(df)}, part long, whole boolean"


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")


def _collect_whole_chats(turns_df: DataFrame) -> DataFrame:
    chats_df = turns_df.groupBy("chat").agg(_collect_sorted_turns())
    return chats_df.select(
        "chat.conv_id",
        *alias_columns(part=lit(0).cast("long"), whole=lit(True)),
        "turns",
    )


def _split_chats(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts of at most ``max_turns`` turns.

    To avoid sorting a long conversation in a single task, turns are bucketed by turn number and ranked within each
    bucket. The ranks are then offset by the cumulative size of the preceding buckets.
    """
    long_chats_df = turns_df.groupBy("chat").count().filter(col("count") > max_turns)
    bucket_key = record(chat=col("chat"), number=floor(col("turn") / max_turns))
    bucket_sizes_df = (
        turns_df.select("chat", "turn")
        .join(long_chats_df, "chat", "left_semi")
        .groupBy(bucket_key.alias("stretch"))
        .count()
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stretch.chat").orderBy("stretch.number")
    ) - col("count")
    rank = (
        col("before")
        + row_number().over(
            Window.partitionBy("stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts_df = (
        turns_df.join(long_chats_df, "chat", "left_semi")
        .withColumn("stretch", bucket_key)
        .join(bucket_sizes_df.withColumn("before", bucket_offset), "stretch")
        .withColumn("part", floor(rank / max_turns))
        .groupBy("chat", "part")
        .agg(_collect_sorted_turns())
        .select("chat.conv_id", "part", lit(False).alias("whole"), "turns")
    )
    return _collect_whole_chats(
        turns_df.join(long_chats_df, "chat", "left_anti")
    ).union(parts_df)


def _format_parts(
    template: Template, loss_roles: frozenset[str], parts: Iterator[dict]
) -> Iterator[dict]:
    for part in parts:
        turns = [Turn(turn["role"], turn["text"]) for turn in part.pop("turns")]
        formatted, spans, rewrites_history = trace_template(template, turns)
        spans_with_loss = [
            {**span, "loss": span["role"] in loss_roles and "text_start" in span}
            for span in spans
        ]
        yield {
            **part,
            "formatted": formatted,
            "spans": spans_with_loss,
            "rewrites_history": rewrites_history,
        }


def _parse_parts(template: ChatML, chats: Iterator[dict]) -> Iterator[dict]:
    """Yield each part's counts, with digests for an unsplit conversation or the bytes to hash for a split one."""
    for chat in chats:
        formatted, spans = chat.pop("formatted"), chat.pop("spans")
        turns = template.parse(formatted)
        loss_segments = (
            formatted[span["text_start"] : span["text_end"]]
            for span in spans
            if span["loss"]
        )
        loss_text = "".join(map(template.unescape, loss_segments))
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        for name, content in (
            ("turns_sha256", turns_text.encode()),
            ("loss_sha256", loss_text.encode()),
        ):
            chat[name] = hashlib.sha256(content).digest() if chat["whole"] else content
        yield {
            **chat,
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(formatted),
        }


def _aggregate_digests(parsed_parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(parsed_parts, itemgetter("conv_id")):
        hashers = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
        totals, rewrites_history = Counter(), False
        for part in parts:
            for name, hasher in hashers.items():
                hasher.update(part[name])
            totals.update({name: part[name] for name in _SUM_COLUMNS})
            rewrites_history |= part["rewrites_history"]
        digests = {
            name: (part[name] if part["whole"] else hasher.digest()).hex()
            for name, hasher in hashers.items()
        }
        yield {
            "conv_id": conv_id,
            "rewrites_history": rewrites_history,
            **totals,
            **digests,
        }
