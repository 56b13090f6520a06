"""Format conversations for training and mark the spans on which the loss is computed."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import integer_divide
from linetally.llm.bloom import sparse_lookup_join
from linetally.llm.corpus import null_to_empty
from linetally.llm.templates import Renderer, Turn, compile_template
from linetally.operators.ordered import range_partition_groups, group_row_number
from linetally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings to escape in message text."""

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @cached_property
    def _hazards(self) -> re.Pattern:
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return re.compile("|".join([r"\\", *control_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after every backslash and after the first character of every control string."""
        return self._hazards.sub(r"\g<0>\\", text)

    def compile(self) -> Renderer:
        return compile_template(
            self.template, {**self.constants, "escape": self.escape}
        )


TAGGED_FORMAT = ChatFormat(
    "{% for message in messages %}"
    "<turn><role>{{ escape(message.role) }}</role>"
    "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.content) }}{% endgeneration %}"
    "{% else %}{{ escape(message.content) }}{% endif %}"
    "</turn>\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}<turn><role>assistant</role>{% endif %}",
    control_strings=("<turn>", "</turn>", "<role>", "</role>"),
    constants={"add_generation_prompt": False},
)


def unescape(text: str) -> str:
    """Undo :meth:`ChatFormat.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_tagged_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn of a conversation rendered with :data:`TAGGED_FORMAT`."""
    for turn in re.finditer(r"(?s)<turn><role>(.*?)</role>(.*?)</turn>", text):
        yield unescape(turn[1]), unescape(turn[2])


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TAGGED_FORMAT, part_turns: int = 1024
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as ``conv_id, part, n_parts, text, loss_spans``.

    A conversation of up to ``part_turns`` turns produces one row. In a longer one, turns are numbered across
    multiple tasks and rendered in zero-indexed parts whose texts concatenate to the full conversation.
    Spans are end-exclusive code point offsets within their own part.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are all rendered. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    render = chat_format.compile()

    def render_parts(
        messages: pa.Array, start_indices: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        rendered = []
        for part, start_index, n_turns in zip(
            messages, start_indices.to_pylist(), turn_counts.to_pylist()
        ):
            role_text_pairs = zip(
                part.values.field("role").to_pylist(),
                part.values.field("text").to_pylist(),
            )
            output = render(
                [
                    Turn(role, text, index, n_turns)
                    for index, (role, text) in enumerate(role_text_pairs, start_index)
                ]
            )
            rendered.append(("".join(output.pieces), output.spans))
        return pa.array(rendered, _RENDERED_TYPE)

    render_udf = F.arrow_udf(
        render_parts, "text string, loss_spans array<struct<start: int, end: int>>"
    )
    n_turns = F.coalesce("length", F.size("messages"))
    n_parts = F.coalesce(F.ceil(F.col("length") / part_turns), F.lit(1))
    return (
        _split_conversations(turns, part_turns)
        .withColumn(
            "rendered", render_udf("messages", F.col("part") * part_turns, n_turns)
        )
        .select("conversation.conv_id", "part", n_parts.alias("n_parts"), "rendered.*")
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect sorted ``messages`` per ``conversation`` and ``part``. Only multi-part conversations have a ``length``."""
    messages = turns.select(
        F.struct("conv_id").alias("conversation"), _message_struct().alias("message")
    )
    long_conversations = (
        messages.groupBy("conversation")
        .agg(F.count("*").alias("length"))
        .where(F.col("length") > part_turns)
    )
    with_length = sparse_lookup_join(messages, long_conversations, "conversation")
    numbered = range_partition_groups(
        with_length.where(F.isnotnull("length")), ["conversation"], ["message"]
    ).with_columns(n=group_row_number())
    return (
        numbered.rows.unionByName(
            with_length.where(F.isnull("length")).withColumn("n", F.lit(1))
        )
        .groupBy(
            "conversation",
            "length",
            integer_divide(F.col("n") - 1, part_turns).alias("part"),
        )
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
    )


def _message_struct() -> Column:
    """Return a turn as a struct that sorts in conversation order."""
    message_fields = [null_to_empty(name).alias(name) for name in ("role", "text")]
    return F.struct(F.isnull("turn").alias("unnumbered"), "turn", *message_fields)
