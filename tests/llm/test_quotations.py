"""Test thread reconstruction from quoted messages. All chat turns are synthetic."""

import pytest

from recfeat.llm import quotations
from recfeat.llm.quotations import build_conversations
from recfeat.llm.tables import SCHEMAS
from tests.llm.support import make_df


def collect_threads(spark, rows, **options):
    messages_df = make_df(
        spark, rows, SCHEMAS["conversations"], clashing="position message_id level"
    )
    return (
        build_conversations(messages_df, **options)
        .orderBy("thread_id", "part")
        .collect()
    )


def get_turns(threads):
    return [[message.turn for message in thread.messages] for thread in threads]


def test_infers_reply_links_from_quotes(spark):
    texts = [
        "Shall we meet\non Monday?\n\nBring the maps.",
        "The printer is broken.",
        "On Friday, Kim wrote:\r\n> Shall we\r\n> MEET on monday?\r\n\r\nMonday suits me.",
        "I will fix it.\n\n>The printer is broken",
        "> > Shall we meet on Monday?\n> >\n> > Bring the maps.\n> Monday suits me.\nMe too.",
        "> Bring the maps.\nWhich maps?\n> Shall we meet on Monday?\nYes.",
        ">> I will fix it.\n> A message that was lost.\nThanks.",
        "> Nobody here wrote this.\nWho said so?",
        "> Written later.",
        "Written later.",
    ]
    rows = [(1, turn, f"r{turn}", text) for turn, text in enumerate(texts)] + [
        (2, 9, "r", "> Me too.\nWrong list.")
    ]
    threads = collect_threads(spark, rows, follow_unquoted=False)
    assert get_turns(threads) == [[0, 2, 4], [1, 3, 6], [5], [7], [8], [9], [9]]
    assert [thread.messages[0].reply_to for thread in threads] == [
        None,
        None,
        0,
        None,
        None,
        None,
        None,
    ]
    assert [thread.n_quote_links for thread in threads] == [2, 2, 1, 0, 0, 0, 0]
    assert (
        threads[0].text
        == f"<|r0|>\n{texts[0]}\n<|r2|>\nMonday suits me.\n<|r4|>\nMe too.\n"
    )
    assert [thread.messages[-1].text for thread in threads[1:5]] == [
        "Thanks.",
        "Which maps?\nYes.",
        "Who said so?",
        "",
    ]


def test_each_edge_case_row_appears_exactly_once(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    reply_text = "> " + long_text.replace("\n", "\n> ") + "\nToo long."
    rows = [(1, None, None, None), (1, 0, "b", ""), (1, 0, "a", "x"), (1, 0, "a", "x")]
    rows += [(None, 0, "user", long_text), (None, 1, "assistant", reply_text)]
    thread_without_id, thread_with_id = collect_threads(spark, rows)
    assert [message.text for message in thread_without_id.messages] == [
        long_text,
        "Too long.",
    ]
    assert thread_without_id.n_quote_links == 1
    assert thread_with_id.text == "<|unknown|>\n\n<|a|>\nx\n<|a|>\nx\n<|b|>\n\n"


def test_long_interleaved_threads_in_one_conversation(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(quotations, "RUN_BLOCK", 7)
    rows = [
        (1, turn, "user", f"> Message {max(turn - 2, 2)}\nMessage {turn}")
        for turn in range(2, 26)
    ]
    rows += [(2, turn, "user", "Again") for turn in range(20)]
    threads = collect_threads(spark, rows, max_messages=8)
    odd = [2, *range(3, 26, 2)]
    even = list(range(4, 26, 2))
    expected = [
        turns[start : start + 8]
        for turns in (odd, even, list(range(20)))
        for start in range(0, len(turns), 8)
    ]
    assert get_turns(threads) == expected


@pytest.mark.parametrize("block", [3, 1000])
def test_quote_of_repeated_passage_resolves_to_latest_preceding_message(
    spark, as_if_large, monkeypatch, block
):
    monkeypatch.setattr(quotations, "PASSAGE_BLOCK", block)
    bodies = [text for i in range(4) for text in ("continue", f"Part {i}")]
    chat = [
        bodies[0],
        *(f"> {previous}\n{text}" for previous, text in zip(bodies, bodies[1:])),
    ]
    emails = [
        "> ping",
        "ping",
        "ping",
        *["other"] * 8,
        "> ping\nping",
        "> ping",
        "ping",
    ]
    conversations = {None: emails, 1: chat, 2: ["> continue", "continue"]}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    threads = collect_threads(spark, rows, follow_unquoted=False)
    assert get_turns(thread for thread in threads if thread.conv_id == 1) == [
        list(range(8))
    ]
    assert get_turns(
        thread for thread in threads if thread.conv_id != 1 and thread.n_quote_links
    ) == [[2, 11, 12]]


def test_empty_input(spark):
    assert collect_threads(spark, []) == []
