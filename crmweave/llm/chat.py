"""Convert conversations into one training example per assistant reply, using only Spark SQL."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal, struct_of
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    repartition_across_cores,
)
from crmweave.session import get_target_parallelism

# A conversation whose examples total more than this many characters is expanded across multiple tasks.
CHARS_PER_TASK = 128 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after
    their first character, and backslashes are doubled. This prevents text from injecting a turn, and
    unescaping restores the original exactly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's start inside it"
            )
        markers = self.controls[:3]
        if sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        """Return a SQL expression that escapes control strings and backslashes in ``text``."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        pattern = literal("|".join([r"\\", *control_patterns]))
        replacement = literal(r"$0\\")
        return f"regexp_replace({text}, {pattern}, {replacement})"

    def unescape(self, text: str) -> str:
        """Return a SQL expression that reverses ``escape``."""
        pattern = literal(r"(?s)\\(.)")
        return f"regexp_replace({text}, {pattern}, '$1')"

    def parse(self, formatted: str) -> str:
        """Return a SQL expression that parses formatted text into an array of (``role``, ``text``) structs."""
        role_end = literal(self.role_end)
        turn = struct_of(
            role=self.unescape(
                f"substring(substring_index(part, {role_end}, 1), {len(self.turn_start) + 1})"
            ),
            text=self.unescape(f"substring_index(part, {role_end}, -1)"),
        )
        return f"transform(array_remove(split({formatted}, {literal(re.escape(self.turn_end))}), ''), part -> {turn})"


DEFAULT_TEMPLATE = ChatTemplate()


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Distribute the ``cuts`` of each very long conversation across rows and partitions to reduce skew."""
    max_shards = get_target_parallelism(conversations.sparkSession)
    num_shards = (
        f"least({max_shards}, ceil(length(whole) * all_turns / 4 / {CHARS_PER_TASK}))"
    )
    sized = with_columns(conversations, shares=num_shards)
    exploded = with_columns(
        sized.filter("shares > 1"), share="explode(sequence(0, shares - 1))"
    )
    sharded = with_columns(
        repartition_across_cores(exploded, "conv_id", "share"),
        cuts="filter(cuts, cut -> pmod(hash(cut), shares) = share)",
    )
    return sized.filter("shares <= 1").unionByName(sharded.drop("share"))


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
) -> DataFrame:
    """Build one example per reply, containing all turns up to and including it, with loss on the reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each example has
    ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given as the zero-based code point
    range [``loss_start``, ``loss_end``). A conversation that does not end in a reply gets a final
    example that is not ``trainable`` and has an empty mask, so that no turn is lost.
    ``is_whole`` flags the example that contains the full conversation.

    A null role or text is treated as empty. Turns are ordered by turn number (nulls last), then by role
    and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation,
    and empty input produces no examples. Each example is a single row, so a conversation must fit in one
    row. It is formatted once, and its examples are sliced from that text one at a time. Their total size
    is quadratic in the conversation length, so very long conversations are split across tasks.
    """
    normalized = select_columns(
        turns, "conv_id", "turn", role="coalesce(role, '')", text="coalesce(text, '')"
    )
    escaped = with_columns(normalized, text=template.escape("text"))
    header = f"{literal(template.turn_start)}, {template.escape('role')}, {literal(template.role_end)}"
    turn_expr = f"concat({header}, text, {literal(template.turn_end)})"
    window = "PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING"
    with_offsets = with_columns(
        escaped,
        n_turns=f"count(*) OVER ({window})",
        reach=f"sum(length({turn_expr})) OVER ({window})",
    )

    cut_point = struct_of(
        n_turns="n_turns",
        reach="reach",
        trainable=f"role = {literal(target_role)}",
        chars="length(text)",
    )
    conversations = aggregate(
        with_offsets,
        ["conv_id"],
        whole=f"concat_ws('', sort_array(collect_list(struct(n_turns, {turn_expr} AS piece))).piece)",
        all_turns="count(*)",
        cuts=f"collect_list({cut_point})",
    )
    cut_points = _split_long_conversations(conversations).selectExpr(
        "conv_id", "whole", "all_turns", "inline(cuts)"
    )
    text_end = f"reach - {len(template.turn_end)}"
    return select_columns(
        cut_points.filter("trainable OR n_turns = all_turns"),
        "conv_id",
        "n_turns",
        "trainable",
        is_whole="n_turns = all_turns",
        text="left(whole, int(reach))",
        loss_start=f"{text_end} - IF(trainable, chars, 0)",
        loss_end=text_end,
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse examples into one summary row per conversation, for reconciliation against the input turns.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss masks, in order. ``formatted_chars`` is the
    total length of the conversation's examples, and ``n_examples`` counts the trainable ones.
    """
    parsed = select_columns(
        examples,
        "conv_id",
        "trainable",
        place="n_turns",
        chars="length(text)",
        target=template.unescape(
            "substring(text, int(loss_start) + 1, int(loss_end - loss_start))"
        ),
        turns=f"IF(is_whole, {template.parse('text')}, NULL)",
    )
    transcript = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    conversations = aggregate(
        with_columns(
            parsed,
            n_turns="array_size(turns)",
            turns_sha256=f"nvl2(turns, sha2({transcript}, 256), NULL)",
        ),
        ["conv_id"],
        n_turns="bigint(max(n_turns))",
        turns_sha256="max(turns_sha256)",
        loss="concat_ws('', sort_array(collect_list(struct(place, target))).target)",
        chars="sum(chars)",
        examples="count_if(trainable)",
    )
    return select_columns(
        conversations,
        "conv_id",
        "n_turns",
        "turns_sha256",
        loss_chars="bigint(length(loss))",
        loss_sha256="sha2(loss, 256)",
        formatted_chars="chars",
        n_examples="examples",
    )
