"""Convert conversations to training examples: one per assistant turn, with all preceding turns as context.

Implemented entirely in Spark SQL. Each conversation is rendered once, and its examples are prefixes of that transcript.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    cols,
    literal,
    over,
    named_struct,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import with_columns_evaluated_once

from .corpus import read_table

EXAMPLES_PER_SLICE = 16
_TURN_FIELDS = {"role": "coalesce(role, '')", "text": "coalesce(text, '')"}


def _quote_regex(text: str) -> str:
    return literal(f"\\Q{text}\\E")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as `start`, role, `separator`, text, `end`.

    Control strings (the delimiters and `reserved`) in a role or text are escaped with a backslash after their first
    character, and existing backslashes are doubled. The methods take and return SQL expressions.
    """

    start: str = "<s>"
    separator: str = "<|sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and openers that occur nowhere inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: str) -> str:
        for control in ("\\", *self.controls):
            text = f"replace({text}, {literal(control)}, {literal(control[0] + '\\' + control[1:])})"
        return text

    def header(self, role: str) -> str:
        return f"concat({literal(self.start)}, {self.escape(role)}, {literal(self.separator)})"

    def unescape(self, text: str) -> str:
        return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, {literal('$1')})"

    def parse(self, formatted: str) -> str:
        """Parse formatted text into an array of turn structs with the original `role` and `text`."""
        turns = f"array_remove(split({formatted}, {_quote_regex(self.end)}), '')"
        fields = f"transform({turns}, turn -> split(substr(turn, {len(self.start) + 1}), {_quote_regex(self.separator)}))"
        return f"transform({fields}, f -> {named_struct(role=self.unescape('f[0]'), text=self.unescape('f[1]'))})"


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's `transcript` and `targets`, the end offset and loss span of each example."""
    turns = turns.filter("conv_id IS NOT NULL").select(
        *cols("conv_id", "turn", **_TURN_FIELDS)
    )
    window = ["conv_id"], ["turn", "role", "text"]
    rendered = turns.select(
        *cols(
            "*",
            place=f"row_number() {over(*window)}",
            is_last=f"lead(0) {over(*window)} IS NULL",
        )
    )
    rendered = rendered.select(
        *cols("*", header=template.header("role"), body=template.escape("text"))
    )
    turn_length = f"length(header) + length(body) + {len(template.end)}"
    with_offsets = rendered.select(
        *cols(
            "*",
            through=f"int(sum({turn_length}) {over(*window, FRAME_TO_CURRENT_ROW)})",
        )
    )
    target = named_struct(
        n_turns="bigint(place)",
        through="through",
        is_reply="role = 'assistant'",
        loss_start=f"through - {len(template.end)} - IF(role = 'assistant', length(body), 0)",
        loss_end=f"through - {len(template.end)}",
    )
    turn_struct = named_struct(
        place="place", text=f"concat(header, body, {literal(template.end)})"
    )
    is_example_end = f"role = 'assistant' OR is_last AND {keep_unanswered}"
    return with_offsets.groupBy("conv_id").agg(
        *cols(
            transcript=f"array_join(sort_array(collect_list({turn_struct})).text, '')",
            targets=f"sort_array(collect_list({target}) FILTER (WHERE {is_example_end}))",
        )
    )


def _build_examples_by_size(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> list[DataFrame]:
    """Return examples for short conversations (still partitioned by `conv_id`) and long ones (rebalanced)."""
    transcripts = _build_transcripts(turns, template, keep_unanswered)
    is_long = f"size(targets) > {EXAMPLES_PER_SLICE}"
    slice_starts = transcripts.filter(is_long).selectExpr(
        "*", f"explode(sequence(1, size(targets), {EXAMPLES_PER_SLICE})) AS first"
    )
    target_slice = f"slice(targets, first, {EXAMPLES_PER_SLICE})"
    slices = slice_starts.select(
        *cols(
            "conv_id",
            transcript=f"left(transcript, array_max({target_slice}.through))",
            targets=target_slice,
        )
    )
    columns = (
        "conv_id",
        "n_turns",
        "is_reply",
        "left(transcript, through) AS text",
        "loss_start",
        "loss_end",
    )
    dfs = transcripts.filter(f"NOT {is_long}"), slices.hint("rebalance")
    return [df.selectExpr("*", "inline(targets)").selectExpr(*columns) for df in dfs]


def _build_null_key_examples(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Treat each row with a null `conv_id` as a single-turn conversation. No shuffle is needed, so no null-key skew."""
    rendered = (
        turns.filter("conv_id IS NULL")
        .select(*cols("conv_id", **_TURN_FIELDS))
        .select(
            *cols(
                "conv_id",
                is_reply="role = 'assistant'",
                header=template.header("role"),
                body=template.escape("text"),
            )
        )
    )
    return rendered.filter(f"is_reply OR {keep_unanswered}").select(
        *cols(
            "conv_id",
            n_turns="1L",
            is_reply="is_reply",
            text=f"concat(header, body, {literal(template.end)})",
            loss_start="length(header) + IF(is_reply, 0, length(body))",
            loss_end="length(header) + length(body)",
        )
    )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Return one example per assistant turn: `conv_id`, `n_turns`, `is_reply`, `text`, `loss_start` and `loss_end`.

    The loss span `text[loss_start:loss_end]`, indexed in code points, covers only the last reply. With
    `keep_unanswered`, a conversation that does not end in a reply gets an extra example containing all its turns, with
    an empty loss span and `is_reply` false, so that no turn is dropped.

    Turns are ordered by `turn` (nulls last), then role and text, and duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and empty input returns no rows. A row with a null `conv_id` is a separate
    conversation, so unrelated turns never leak into its context. The last example contains the full transcript, so a
    conversation must fit in a single column value. Output size is quadratic in the number of turns, so long
    conversations are expanded across multiple tasks. Extra columns are ignored regardless of name.
    """
    args = turns, template, keep_unanswered
    return union_by_name(
        *_build_examples_by_size(*args), _build_null_key_examples(*args)
    )


def _audit(
    examples: DataFrame, template: ChatTemplate, are_lone: bool = False
) -> DataFrame:
    parsed = with_columns_evaluated_once(
        examples.select("conv_id", "text", "loss_start", "loss_end"),
        turns=template.parse("text"),
        trained=template.unescape(
            "substr(text, loss_start + 1, loss_end - loss_start)"
        ),
    )
    plain_text = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    summary = named_struct(
        n_turns="bigint(size(turns))",
        digest=f"sha2({plain_text}, 256)",
        trained="trained",
    )
    if are_lone:
        conversations = parsed.select(
            *cols("conv_id", found=f"array({summary})", size="bigint(length(text))")
        )
    else:
        agg_exprs = cols(
            found=f"sort_array(collect_list({summary}))", size="sum(length(text))"
        )
        conversations = parsed.groupBy("conv_id").agg(*agg_exprs)
    return conversations.select(
        *cols(
            "conv_id",
            n_turns="element_at(found, -1).n_turns",
            turns_sha256="element_at(found, -1).digest",
            loss_chars="bigint(length(array_join(found.trained, '')))",
            loss_sha256="sha2(array_join(found.trained, ''), 256)",
            formatted_chars="size",
            n_examples="bigint(size(found))",
        )
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples and return sizes and digests to reconcile with the source.

    `n_turns` and `turns_sha256` (of role, newline, text, newline per turn) come from parsing the longest example.
    `loss_chars` and `loss_sha256` cover the unescaped loss spans in order, and `formatted_chars` covers all examples.
    Duplicate examples are each counted, and an example with a null `conv_id` is a separate conversation. Extra columns
    are ignored, and empty input returns no rows.
    """
    null_key_audit = _audit(examples.filter("conv_id IS NULL"), template, are_lone=True)
    return union_by_name(
        _audit(examples.filter("conv_id IS NOT NULL"), template), null_key_audit
    )


def expand_and_audit(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate a template without storing examples.

    Equivalent to running `audit_examples` on `expand_conversations` with `keep_unanswered`. A short conversation is
    audited in the same task that expands it, so its text is shuffled only once.
    """
    example_dfs = _build_examples_by_size(turns, template, keep_unanswered=True)
    null_key_audit = _audit(
        _build_null_key_examples(turns, template, keep_unanswered=True),
        template,
        are_lone=True,
    )
    return union_by_name(
        *(_audit(examples, template) for examples in example_dfs), null_key_audit
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example for each assistant turn in the conversations table."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))
