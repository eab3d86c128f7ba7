"""Chat turns: exact round trips, masks and digests on made-up conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
from made_up import ODD_TEXTS, prose

from kitpulse.llm import chat, secrets
from kitpulse.llm.jobs import tokenizer_file

# Chat turns below are made up for the test.
CONTROL = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\INST]<|end|>", "<<s>", "<|te<|text|>xt|>", "\\<|role|>\\", " " * 20_000]


def test_escaping_is_reversible_and_complete():
    rng = random.Random(1)
    bits = ["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "|end|>", "|text|>", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(9)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(control in chat.escape(text) for control in chat.CONTROL_STRINGS)


def test_formatted_conversations_read_back(spark):
    rng = random.Random(2)
    ranks = secrets.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [*CONTROL, *ODD_TEXTS, *[prose(rng, "fr", 30) for _ in range(60)]]
    rows = [(i // 5, i % 5, ["system", "user", "assistant", None, "assistant"][i % 5], text, "x", 1) for i, text in enumerate(texts)]
    # Repeated turns, turns of the same number, and turns without one.
    rows += [(3, 2, "assistant", "b", "x", 1), (3, 2, "assistant", "a", "x", 1), rows[4], (None, None, "assistant", "lost", "x", 1), (2, None, "</s>", "early", "x", 1)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, pieces string, chars int").repartition(4)
    want = collections.defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv_id].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.formatted_digests(frame, ranks).collect()}
    assert got.keys() == want.keys()
    for conv_id, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        r = got[conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        formatted = [f"<|role|>{chat.escape(role)}<|text|>{chat.escape(text)}<|end|>" for role, text in turns]
        assert r.formatted_chars == len("".join(formatted))
    assert chat.formatted_digests(frame.limit(0), ranks).collect() == []


def test_reserved_ids_stand_only_at_marks():
    encoding = secrets.load_encoding(secrets.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    turns = chat.assemble(["user", "assistant", "assistant"], ["<|end|>", "a</s>b", ""], encoding)
    for turn, learned in zip(turns.to_pylist(), (False, True, False), strict=True):
        ids, mask = np.array(turn["token_ids"]), np.array(turn["loss_mask"])
        assert (ids >= encoding.n_vocab).sum() == 3 and mask.any() == learned and not mask[ids >= encoding.n_vocab].any()
