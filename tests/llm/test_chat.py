import hashlib
import random

import pytest

from crmweave.llm import chat
from crmweave.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_examples,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_becomes_an_example_with_full_history(spark):
    # Synthetic conversation.
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Yes 😀"),
        ("user", "</s>"),
        ("assistant", "No"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate([*turns, ("user", "Bye")])]
    first, second, trailing = (
        expand_examples(spark.createDataFrame(rows[::-1], SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns[:3]
    )
    suffix = r"<|im_start|>user<|im_sep|><\/s><|im_end|><|im_start|>assistant<|im_sep|>No<|im_end|>"
    assert second.text == first.text + suffix
    examples = (first, second, trailing)
    assert [
        (row.text[row.loss_start : row.loss_end], row.trainable, row.is_whole)
        for row in examples
    ] == [
        ("Yes 😀", True, False),
        ("No", True, False),
        ("", False, True),
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", ("${x}",))]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    # Synthetic turns that try to inject or corrupt the template's control tokens.
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "|>",
        "/s>",
        "$1",
        "\n",
        "😀",
        "a",
        "",
    ]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(6)))
        )

    roles = ["user", "assistant", "assistant", None, template.turn_end, "\\"]
    column_choices = ([None, *range(40)], [None, *range(6)], roles)
    rows = [(*map(rng.choice, column_choices), generate_text()) for _ in range(300)]
    rows += [
        *rows[:20],
        (50, 0, "assistant", "long " * 200_000),
        (51, 0, "user", "unanswered"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS n_turns", "2 AS reach", "3 AS whole"
    )
    audit_rows = {
        row.conv_id: row
        for row in audit_examples(expand_examples(turns, template), template).collect()
    }

    assert set(audit_rows) == {row[0] for row in rows}
    for conv_id, result in audit_rows.items():
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        replies = [text for *_, role, text in sorted_turns if role == "assistant"]
        assert (result.n_turns, result.n_examples, result.loss_chars) == (
            len(sorted_turns),
            len(replies),
            len("".join(replies)),
        )
        assert result.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        )
        assert result.loss_sha256 == sha256("".join(replies))


def test_long_conversation_is_expanded_across_tasks_without_python_udfs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", 1_000)
    turns = spark.range(900).selectExpr(
        "greatest(id, 299) AS conv_id", "id AS turn", "'assistant' AS role", "'a' text"
    )
    examples = expand_examples(turns)
    rows = examples.selectExpr(
        "conv_id", "n_turns", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == 900 and sorted(
        row.n_turns for row in rows if row.conv_id == 299
    ) == list(range(1, 301))
    assert len({row.task for row in rows if row.conv_id == 299}) > 1
    audit_examples(examples).explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert audit_examples(expand_examples(spark.createDataFrame([], SCHEMA))).isEmpty()
    for markers in (("<", "<b>", "<c>"), ("<a<", "<b>", "<c>"), ("<a>", "<a>b", "<c>")):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)
