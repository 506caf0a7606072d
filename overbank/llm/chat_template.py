"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from overbank.llm.documents import let
from overbank.llm.reply_trees import select_top_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each delimiter and ``reserved`` string. The escaping is reversible and prevents
    content from injecting a turn or a special token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Special tokens of widely used tokenizers and templates.
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, holds a backslash, or could overlap a control string."
                )

    @property
    def controls(self) -> list[str]:
        return [self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        """Escape special tokens and backslashes. Null becomes an empty string."""
        token_start_pattern = f"(?={'|'.join(map(re.escape, self.controls))})."
        return regexp_replace(
            coalesce(text, lit("")), rf"(?s)\\|{token_start_pattern}", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``formatted`` text and ``loss_spans``, as ``[start, end)`` code point offsets."""

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            is_loss_role = turn["role"].isin(list(self.loss_roles))
            return struct(
                header.alias("header"),
                self.escape(turn["text"]).alias("body"),
                is_loss_role.alias("learned"),
            )

        def build_loss_span(turn: Column, cumulative_length: Column) -> Column:
            end = cumulative_length - len(self.turn_end)
            return when(
                turn["learned"],
                struct((end - length(turn["body"])).alias("start"), end.alias("end")),
            )

        def concat_turns(escaped_turns: Column) -> Column:
            rendered = transform(
                escaped_turns,
                lambda turn: concat(turn["header"], turn["body"], lit(self.turn_end)),
            )
            spans = array_compact(
                zip_with(
                    escaped_turns,
                    _prefix_sums(transform(rendered, length)),
                    build_loss_span,
                )
            )
            return struct(
                array_join(rendered, "").alias("formatted"), spans.alias("loss_spans")
            )

        return let(transform(turns, escape_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped turns."""
        raw_turns = F.filter(
            split(formatted, re.escape(self.turn_start)), lambda _, index: index > 0
        )

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.role_end, 1)
            text = substring_index(
                substring_index(raw_turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(raw_turns, parse_turn)

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span.

        UTF-32 uses a fixed four bytes per code point, so spans can be sliced without scanning from the start.
        """

        def extract_span(encoded: Column, span: Column) -> Column:
            span_bytes = encoded.substr(
                4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return self.unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return let(
            encode(formatted, "UTF-32"),
            lambda encoded: transform(
                loss_spans, lambda span: extract_span(encoded, span)
            ),
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    per_tree: int | None = 1,
) -> DataFrame:
    """Render the top branches of each reply tree as ``formatted`` conversations with their ``loss_spans``.

    See ``select_top_branches`` for the input schema, ranking and edge cases. A null role or text is
    rendered as an empty string, and text is never truncated.
    """
    branches = select_top_branches(messages, per_tree)
    return branches.select("*", inline(F.array(template.render(col("turns"))))).drop(
        "turns"
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a stride-doubling scan. Appending sums one by one would copy the array each time."""

    def apply_scan_step(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            lit([2**bit for bit in range(31)]), lambda stride: stride < size(array)
        )
        return aggregate(strides, array, apply_scan_step)

    return let(values, scan)
