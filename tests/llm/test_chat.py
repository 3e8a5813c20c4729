"""Transcript parsing: Viterbi against all paths, and turns of made-up transcripts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat

# chat turns made up for these tests
TALKS = [
    [("system", "System: Be brief."), ("user", "User: Hi there?"), ("assistant", "Assistant: Hello.\nHow are you today?")],
    [("user", "Q: What is new"), ("assistant", "A: Nothing much.\nReally: nothing."), ("user", "so?"), ("assistant", "A: So it is.")],
    [("user", "### Human\nName one."), ("assistant", "### Assistant\nOne it is, of many more that there are.")],
] * 5


@pytest.fixture(scope="module")
def model(spark):
    return chat.train(spark.createDataFrame([(t,) for t in TALKS], f"turns {chat.TURNS}"))


def test_states_are_the_best_of_all_paths(model):
    lines = "User: one?\nmore\nBot: two.\nThree here.".split("\n")

    def value(path):
        shown = sum(table[s, seen[k]] for s, seen in zip(path, map(chat.seen, lines)) for k, table in enumerate(model.shown))
        return shown + model.first[path[0]] + sum(model.after[a, b] for a, b in zip(path, path[1:]))

    best = max(itertools.product(range(chat.STATES), repeat=len(lines)), key=value)
    assert np.isclose(value(best), value(model.states(lines)))


def test_turns_and_their_form(spark, model):
    text = "User: Hi?\nAssistant: Hello there.\nHow are you today?\nUser: Well?"
    texts = [(text,), (None,), ("",), (" \n ",), ("no marker at all",), ("User: Hi there?\nAssistant: Hello.\n" * 1500,)]
    rows = spark.createDataFrame(texts, "text string").withColumn("turns", chat.parse(spark, model, F.col("text")))
    got = [(len(t), c) for t, c in rows.select("turns", chat.render(F.col("turns"))).collect()]
    assert got[0][1] == (
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello there.\nHow are you today?<|im_end|>\n"
        "<|im_start|>user\nWell?<|im_end|>\n"
    )
    assert got[1:4] == [(0, "")] * 3 and got[4][0] == 1 and got[5][0] == 3000


def test_training_passes_over_odd_turns(spark):
    odd = [(None,), ([],), ([None, (None, "x"), ("user", None), ("poet", "x"), ("user", "User: x")],)]
    model = chat.train(spark.createDataFrame(odd, f"turns {chat.TURNS}"))
    assert model.turns("User: x") == [{"role": "user", "text": "x"}]
