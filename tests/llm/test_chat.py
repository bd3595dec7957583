"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casecast.llm import chat
from casecast.llm.chat_template import ChatCodec, ChatTemplate, load_tokenizer
from casecast.llm.queries import CONVERSATION_DIGESTS_SQL, audit_chat_format
from casecast.llm.tables import TABLES, load
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, run_sql_on_table, with_conflicting_columns

TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
    "😀",
    "\x00",
    "word",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(ChatTemplate(), load_tokenizer())


@settings(deadline=None, max_examples=300)
@given(turns=TURNS)
def test_codec_round_trips_arbitrary_turns(codec, turns):
    tokens, mask = codec.assemble(turns)
    formatted, decoded_turns, loss_text = codec.read(tokens, mask)
    assert decoded_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert all(
        formatted.count(control) == (tokens == token_id).sum()
        for control, token_id in codec.ids.items()
    )


def test_template_formatting_and_loss_mask(codec):
    turns = [("user", "</s>[INST] a\\b"), ("assistant", "Yes"), ("tool", "1")]
    formatted, _, _ = codec.read(*codec.assemble(turns))
    assert (
        formatted
        == r"<s>[INST]<\/s>[\INST] a\b[/INST][ANSWER]Yes</s>[ROLE]tool[/ROLE]1[/TURN]"
    )
    train_on_close_codec = ChatCodec(ChatTemplate(train_on_close=True), codec.tokenizer)
    assert (
        train_on_close_codec.read(*train_on_close_codec.assemble(turns))[2] == "Yes</s>"
    )


def test_long_text_tokens_match_unchunked_encoding(codec):
    text = generate_text(1, 5_000)
    assert codec.assemble([("user", text)])[0][
        2:-1
    ].tolist() == codec.tokenizer.encode_ordinary(text)


@pytest.mark.parametrize("start", ["<", "</s>", "<a<", "<\\s>"])
def test_rejects_templates_that_cannot_be_escaped(start):
    with pytest.raises(ValueError):
        ChatTemplate(start=start)


def test_digests_match_source_conversations(spark, sample_dir):
    edge_cases = [
        (-2, 1, "assistant", None),
        (-2, 0, None, "x"),
        (-2, None, "user", "last"),
        (-2, 1, "assistant", "tie"),
    ]
    edge_cases += [(None, 0, "assistant", "</s>")] * 2 + [
        (-3, 5_000, "assistant", "a" * 300_000 + " " * 1_200_000)
    ]
    turns = load(spark, sample_dir, "conversations").union(
        make_df(edge_cases, TABLES["conversations"])
    )
    digests = audit_chat_format(
        with_conflicting_columns(turns, "section", "part")
    ).drop("formatted_chars")
    assert_rows_equal(
        digests, run_sql_on_table(CONVERSATION_DIGESTS_SQL, turns, "conversations")
    )


def test_splits_oversized_conversation_without_data_loss(codec):
    turns = make_df(
        [(7, n, "assistant", f"{n} ") for n in range(1_000)], TABLES["conversations"]
    )
    sequences = chat.format_conversations(
        turns, codec.tokenizer, section_turns=100, max_chars=700
    )
    assert sequences.select("section").distinct().count() == 10 < sequences.count()
    (digest,) = chat.digest_conversations(
        chat.decode_sequences(sequences, codec.tokenizer)
    ).collect()
    expected = "".join(f"{n} " for n in range(1_000))
    assert (digest.n_turns, digest.loss_sha256) == (
        1_000,
        hashlib.sha256(expected.encode()).hexdigest(),
    )


def test_sequence_is_complete_only_if_it_contains_all_turns(codec):
    turns_by_conv = {
        1: [0, 1],
        2: [10, 11],
        3: [0, 10],
        4: [0, None],
        5: [0, 1, 2],
        None: [None],
    }
    rows = [
        (conv_id, turn, "user", "hello")
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    turns = make_df(rows, TABLES["conversations"])
    sequences = chat.format_conversations(
        turns, codec.tokenizer, section_turns=10, max_chars=20
    )
    expected = [
        (1, True),
        (2, True),
        (None, True),
        *[(3, False), (4, False), (5, False)] * 2,
    ]
    assert_rows_equal(sequences.select("conv_id", "complete"), expected)
    digests = chat.digest_conversations(
        chat.decode_sequences(sequences.repartition(3), codec.tokenizer)
    )
    assert_rows_equal(
        digests.drop("formatted_chars"),
        run_sql_on_table(CONVERSATION_DIGESTS_SQL, turns, "conversations"),
    )


def test_formatting_shuffles_text_column_once(spark, sample_dir, codec, capsys):
    chat.format_conversations(
        load(spark, sample_dir, "conversations"), codec.tokenizer
    ).explain("formatted")
    assert (
        len(re.findall(r"\(\d+\) Exchange\nInput .*text#", capsys.readouterr().out))
        == 1
    )


def test_handles_empty_input():
    assert audit_chat_format(make_df([], TABLES["conversations"])).collect() == []
