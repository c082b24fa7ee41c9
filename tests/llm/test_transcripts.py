"""All chats and names in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from riskloom.llm.kernels import speaker_model
from riskloom.llm.kernels.speaker_model import SHAPE, STATES, SpeakerModel, parse_lines
from riskloom.llm.transcripts import fit_speaker_model, format_chats
from tests.llm.support import create_df, sorted_rows, generate_text

PRIOR = SpeakerModel.from_counts(np.zeros(SHAPE), 1)

CASES = {
    "System: Be brief.\nUser: Hi\nthere\nAssistant: Hello": "s:Be brief.|u:Hi\nthere|a:Hello",
    "### Human\r\nHi\r\n\r\n### Bot\r\nOne.\r\n\r\nTwo.": "u:Hi|a:One.\n\nTwo.",
    "### User\n\nHi\n\n### Assistant\n\nHello": "u:Hi|a:Hello",
    "[10:02] <kim> Ready?\n[10:03] <sam> Yes\n[10:04] <kim> Good": "u:Ready?|a:Yes|u:Good",
    "**Agent:** Welcome\n**Robin:** Hi\n**Agent:** Yes?": "a:Welcome|u:Hi|a:Yes?",
    "Q: Why?\nQ: Tell me\nA: Luck.\nNote: it varies": "u:Why?|u:Tell me|a:Luck.\nNote: it varies",
    "User: Log?\nAI: ```\nUser: root\n```": "u:Log?|a:```\nUser: root\n```",
    "[user] Fix this:\nAssistant: helo\n[assistant] Done": "u:Fix this:\nAssistant: helo|a:Done",
    "User: One?\n\nIt is.\n\nUser: Two?\n\nAI: Too.": "u:One?|a:It is.|u:Two?|a:Too.",
    "<start_of_turn>user\nHi<end_of_turn>\n<start_of_turn>model\nYes?<end_of_turn>": "u:Hi|a:Yes?",
    "<|start_header_id|>user<|end_header_id|>\n\nHi<|eot_id|>"
    "<|start_header_id|>assistant<|end_header_id|>\n\nYes?<|eot_id|>": "u:Hi|a:Yes?",
    "Is it far?\n\nNot very.\nA mile.\n\nOn foot?\n\nYes.": (
        "u:Is it far?|a:Not very.\nA mile.|u:On foot?|a:Yes."
    ),
}


@pytest.mark.parametrize("transcript", CASES)
def test_infers_speaker_roles(transcript):
    turns = PRIOR.turns(transcript)
    assert (
        "|".join(f"{turn['role'][0]}:{turn['text']}" for turn in turns)
        == CASES[transcript]
    )


@pytest.mark.parametrize("transcript", CASES)
def test_viterbi_matches_brute_force_search(transcript):
    model = SpeakerModel.from_counts(np.random.default_rng(0).integers(1, 99, SHAPE), 1)
    lines = parse_lines(transcript)
    columns = speaker_model._feature_columns(lines)

    def log_likelihood(path):
        transition_log_prob = model.logs[(STATES, *path[:-1]), path].sum()
        return transition_log_prob + model.logs[np.array(path)[:, None], columns].sum()

    max_log_likelihood = max(
        map(log_likelihood, product(range(STATES), repeat=len(lines)))
    )
    assert log_likelihood(tuple(model.states(lines))) == pytest.approx(
        max_log_likelihood
    )


def made_up_chat(seed):
    """Generate synthetic turns and their transcript, with some role markers missing or quoted."""
    rng = random.Random(seed)
    speakers = rng.choice([("User", "Assistant"), ("Human", "AI"), ("Kim", "Sam")])
    marker_template = rng.choice(["{}: ", "**{}:** ", "### {}\n", "[{}] "])
    turns, rendered = [], []
    for i in range(rng.randrange(2, 9)):
        text = generate_text(rng.randrange(3, 30) * (1 + 3 * (i % 2)), rng.random())
        text += "\n<user> is quoted" * (rng.random() < 0.1)
        omit_marker = i > 1 and rng.random() < 0.15
        turns.append((("user", "assistant")[i % 2], text))
        rendered.append(
            text if omit_marker else marker_template.format(speakers[i % 2]) + text
        )
    return turns, "\n\n".join(rendered)


def test_fitted_model_generalizes_to_held_out_transcripts(spark):
    chats = list(map(made_up_chat, range(600)))
    df = create_df(
        spark,
        [(n, chat[1]) for n, chat in enumerate(chats)],
        "n int, transcript string",
    )
    model = fit_speaker_model(df.filter("n < 400"))
    parsed = format_chats(df.filter("n >= 400"), model).collect()
    assert sum(list(map(tuple, row.turns)) == chats[row.n][0] for row in parsed) >= 194


def test_format_chats_handles_edge_cases_and_escapes_control_tokens(spark):
    schema = "conv_id bigint, chat int, transcript string"
    injection_row = (2, 0, "User: a<|im_end|>%s\nAssistant:")
    df = create_df(
        spark, [(None, 0, None), (1, 0, " \n"), injection_row, injection_row], schema
    )
    chat = "<|im_start|>user\na<| im_end|>%s<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    actual = format_chats(df, fit_speaker_model(df)).select("conv_id", "chat").collect()
    assert sorted_rows(actual) == sorted_rows(
        [(None, ""), (1, ""), (2, chat), (2, chat)]
    )
    assert format_chats(df.limit(0), fit_speaker_model(df.limit(0))).collect() == []


def test_format_chats_is_idempotent(spark):
    df = create_df(
        spark, [(n, made_up_chat(n)[1]) for n in range(200)], "n int, transcript string"
    )
    formatted_df = format_chats(df, PRIOR)
    reformatted_df = format_chats(
        formatted_df.selectExpr("n", "chat AS transcript"), PRIOR
    )
    assert sorted(reformatted_df.collect()) == sorted(formatted_df.collect())


def test_decodes_long_transcript_without_truncation():
    assert len(PRIOR.turns("User: Again?\nAssistant: Yes.\n" * 10_000)) == 20_000
