"""Perspective rotation against a plain rendering. All chat turns are made up for the tests."""

from collections import defaultdict

from advancebook.llm.chat import rotate_perspectives
from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.queries import rotated_dialogues
from tests.llm.samples import LONG_TEXT, assert_native_plan, with_clashing_columns
from tests.support import frame, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_mask_texts(row):
    return [row.text[span.start : span.end] for span in row.mask_spans]


def render_reference(rows):
    """Return the expected text and loss-mask texts, keyed by conversation id and perspective."""
    turns_by_conv = defaultdict(set)
    for conv_id, turn, speaker, text in rows:
        turns_by_conv[conv_id].add(
            (-1e9 if turn is None else turn, speaker or "unknown", text or "")
        )
    rendered = {}
    for conv_id, turns in turns_by_conv.items():
        for perspective in {speaker for _, speaker, _ in turns} - {"system"}:
            roles = {perspective: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{content}<|im_end|>\n"
                for _, speaker, content in sorted(turns)
            )
            mask_texts = [
                f"{content}<|im_end|>"
                for _, speaker, content in sorted(turns)
                if speaker == perspective
            ]
            rendered[conv_id, perspective] = text, mask_texts
    return rendered


def collect_rendered_chats(result):
    rows = result.collect()
    assert all(
        row.n_trained_chars == len("".join(get_loss_mask_texts(row))) for row in rows
    )
    assert len({(row.conv_id, row.perspective) for row in rows}) == len(rows)
    return {
        (row.conv_id, row.perspective): (row.text, get_loss_mask_texts(row))
        for row in rows
    }


def test_each_of_three_speakers_is_the_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo b", "<|im_end|>"),
        ("cy", "Bye"),
    ]
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(1, n, *turn) for n, turn in reversed(list(enumerate(messages)))],
    )
    rendered = collect_rendered_chats(rotate_perspectives(turns))
    assert set(rendered) == {(1, "ann"), (1, "bo b"), (1, "cy")}
    assert rendered[1, "cy"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n",
        ["Bye<|im_end|>"],
    )


def test_sample_matches_reference_rendering(spark, sample_dir):
    result = rotated_dialogues(spark, sample_dir)
    assert_native_plan(result)
    turns = collect_rows(CorpusFolder(spark, sample_dir).conversations)
    assert collect_rendered_chats(result) == render_reference(turns)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        *[(1, 0, "ann", "twice")] * 2,
        (1, 0, "al", "tied"),
        (1, None, None, None),
        (1, 1, "ann", LONG_TEXT),
        (None, 0, "ann", ""),
        (None, 1, "bo", "no id"),
        (2, 0, "system", "alone"),
    ]
    turns = with_clashing_columns(frame(spark, TURNS_SCHEMA, rows))
    assert collect_rendered_chats(rotate_perspectives(turns)) == render_reference(rows)
    assert rotate_perspectives(turns.limit(0)).isEmpty()


def test_duplicate_rows_do_not_split_short_dialogue(spark):
    rows = [(1, n, "ab"[n % 2], f"turn {n}") for n in range(8)] * 130
    assert collect_rendered_chats(
        rotate_perspectives(frame(spark, TURNS_SCHEMA, rows))
    ) == render_reference(rows)


def test_splits_large_dialogues_into_bounded_segments_without_losing_turns(
    spark, as_if_large
):
    long_dialogue = [(1, n, "ab"[n % 2], f"turn {n}") for n in range(95)] + [
        (1, 95, "c", "late")
    ]
    tied_turns = [(2, None, "a", f"tie {n}") for n in range(200)]
    result = rotate_perspectives(
        frame(spark, TURNS_SCHEMA, long_dialogue + tied_turns), max_turns=10
    )
    rows = result.orderBy("first_turn", "part").collect()
    assert max(row.n_turns for row in rows) <= 20
    for (_, perspective), (text, mask_texts) in render_reference(long_dialogue).items():
        segments = [
            row for row in rows if (row.conv_id, row.perspective) == (1, perspective)
        ]
        assert "".join(row.text for row in segments) == text
        assert [
            part for row in segments for part in get_loss_mask_texts(row)
        ] == mask_texts
    tied_texts = [
        part for row in rows if row.conv_id == 2 for part in get_loss_mask_texts(row)
    ]
    assert sorted(tied_texts) == sorted(render_reference(tied_turns)[2, "a"][1])
