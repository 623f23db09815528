"""Repeated history in long and sparsely numbered conversations."""

import pytest

from cdrkit.llm import chat


@pytest.mark.parametrize("step", [1, 1000])
@pytest.mark.parametrize("budget,history", [(60, 20), (100000, 30), (100000, 5000)])
def test_every_later_window_repeats_history(spark, step, budget, history):
    # made-up turns; the assistant's answers have even numbers
    turns = [("system", "be brief")] + [("assistant" if i % 2 == 0 else "user", f"turn {i}") for i in range(1, 600)]
    rows = [(1, i * step, role, text) for i, (role, text) in enumerate(turns)]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = sorted(chat.read_turns(chat.format_conversations(made, budget, history)).collect(), key=lambda row: row.window)
    assert [tuple(turn) for window in windows for turn in window.turns] == turns
    assert len(windows) == 3 or budget == 60
    for window in windows[1:]:
        first = turns.index(tuple(window.turns[0]))
        assert window.repeated > 1 and window.n_tokens <= budget
        assert f"<|text|>turn {first - 1}<|end|><|start|>{turns[first][0]}<|text|>turn {first}<|end|>" in window.formatted
