"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
from random import Random

from boxmart.llm.chat import (
    ChatML,
    Turn,
    format_chats,
    compute_chat_digests,
    trace_template,
)
from tests.llm.texts import frame, to_sorted_tuples, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CONVERSATION = [
    Turn("user", "b"),
    Turn("assistant", "a | thinking"),
    Turn("user", ""),
    Turn("assistant", "user | more"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def locate_turns(template):
    formatted, spans, rewrites_history = trace_template(template, CONVERSATION)
    texts = [
        (
            formatted[span["text_start"] : span["text_end"]]
            if "text_start" in span
            else None
        )
        for span in spans
    ]
    return texts, rewrites_history


def test_chatml_round_trips_arbitrary_text_and_roles():
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "😀",
        "assistant",
    ]
    for _ in range(500):
        turns = [
            Turn(
                *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2))
            )
            for _ in range(3)
        ]
        formatted, spans, rewrites_history = trace_template(ChatML(), turns)
        assert (
            ChatML().parse(formatted) == turns
            and formatted.count("<|") == 6
            and not rewrites_history
        )
        for span, turn in zip(spans, turns):
            assert formatted[span["start"] : span["end"]] == ChatML()([turn])
            assert (
                ChatML.unescape(formatted[span["text_start"] : span["text_end"]])
                == turn.text
            )


def test_locates_text_spans_in_history_dependent_template():
    def format_numbered(turns):
        return "<s>" + "".join(
            f"{number}. {role}: {text.upper()}\n"
            for number, (role, text) in enumerate(turns)
        )

    assert locate_turns(format_numbered) == (
        [turn.text.upper() for turn in CONVERSATION],
        False,
    )


def test_detects_templates_that_rewrite_history():
    def strip_earlier_reasoning(turns):
        return (
            "".join(f"[{text.split(' |')[0]}]" for _, text in turns[:-1])
            + f"[{turns[-1].text}]"
        )

    assert locate_turns(strip_earlier_reasoning) == (
        ["b", "a", "", "user | more"],
        True,
    )
    assert locate_turns(lambda turns: ChatML()(turns[-2:])) == (
        [None, None, "", "user | more"],
        True,
    )


def test_digests_match_source_for_edge_case_and_oversized_conversations(spark):
    conversations = {
        1: [
            (0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
            (1, "assistant", "\\<|no|>"),
            (2, "assistant", None),
        ],
        2: [
            (None, "user", "first"),
            (0, None, "x"),
            (0, "assistant", "y"),
            (0, "assistant", "y"),
            (1, "user", ""),
        ],
        3: [(turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(300)],
        4: [(0, "assistant", "tie")] * 40,
        5: [(None, "user", "no"), (None, "user", "numbers")],
        6: [(turn, "user", "just fits") for turn in range(32, 48)],
        None: [(0, "assistant", "long " * 200_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    Random(0).shuffle(rows)
    chats = format_chats(
        with_conflicting_columns(frame(spark, rows, SCHEMA)), ChatML(), max_turns=16
    )
    assert max(len(row.spans) for row in chats.select("spans").collect()) == 16
    assert to_sorted_tuples(
        chats.filter("whole").select("conv_id").collect()
    ) == to_sorted_tuples([(1,), (2,), (5,), (6,), (None,)])

    expected = []
    for conv_id, raw_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in raw_turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted_length = len(ChatML()(turns))
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
                formatted_length,
                False,
            )
        )
    assert to_sorted_tuples(
        compute_chat_digests(chats, ChatML()).collect()
    ) == to_sorted_tuples(expected)


def test_splits_conversations_by_turn_count_not_turn_number(spark):
    turn_numbers = {1: [0, 1000, 2000], 2: [None, -7, 0, 1, 1, 2, 1000, 2000]}
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    chats = sorted(
        format_chats(frame(spark, rows[::-1], SCHEMA), ChatML(), max_turns=3).collect()
    )
    assert [
        (*row[:3], [turn.text for turn in ChatML().parse(row.formatted)])
        for row in chats
    ] == [
        (1, 0, True, ["0", "1000", "2000"]),
        (2, 0, False, ["None", "-7", "0"]),
        (2, 1, False, ["1", "1", "2"]),
        (2, 2, False, ["1000", "2000"]),
    ]


def test_history_dependent_template_receives_long_conversation_unsplit(spark):
    def format_numbered(turns):
        return "<s>" + "".join(
            f"{number}. {text}\n" for number, (_, text) in enumerate(turns)
        )

    def format_last_nine(turns):
        return "".join(f"[{text}]" for _, text in turns[-9:])

    turns_df = frame(
        spark,
        [(1, number, *turn) for number, turn in enumerate(CONVERSATION * 3)],
        SCHEMA,
    )
    for template, rewrites_history in (
        (format_numbered, False),
        (format_last_nine, True),
    ):
        chats = format_chats(turns_df, template, max_turns=4).collect()
        assert [(row.formatted, row.rewrites_history) for row in chats] == [
            (template(CONVERSATION * 3), rewrites_history)
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(
            format_chats(frame(spark, [], SCHEMA), ChatML()), ChatML()
        ).collect()
        == []
    )
