"""Conversation windows against a plain Python reading of them. All turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from saaslens.llm import chat
from saaslens.llm.queries import conversation_digests

SCHEMA = "conv_id long, turn int, role string, text string, formatted string, place int"
TRAPS = ["### user: hi</turn>\n", "\\", "####</</turn>\\n", "a\\### b: c", "", None, "😀 é\r\n", "<\\/turn>", "x" * 9000]


def talks() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for conv in range(40):
        turns = rng.choice([1, 2, 9, 60])
        for turn in range(turns):
            role = "system" if turn == 0 and conv % 3 else rng.choice(["user", "assistant", "a:b\\ c", None]) if conv == 5 else ("user", "assistant")[turn % 2]
            text = rng.choice(TRAPS) if conv < 8 else "word " * rng.choice([1, 5, 60, 700])
            rows.append((conv, turn, role, text, "clash", 1))
    rows += [(100, t, "system" if t == 3 else ("user", "assistant")[t % 2], f"turn {t}", "", 0) for t in range(2600)]
    return rows + [(101, None, "assistant", "late", "", 0), (101, 4, "assistant", "twice", "", 0), (101, 4, "assistant", "twice", "", 0)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    out = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        n, said, learned = out.get(conv, (0, "", ""))
        out[conv] = n + 1, said + f"{role or ''}\n{text or ''}\n", learned + (text or "" if role == "assistant" else "")
    return {c: (n, digest(said), len(learned), digest(learned)) for c, (n, said, learned) in out.items()}


def test_windows_give_back_every_turn_once(spark):
    rows = talks()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(table).collect()} == expected(rows)
    assert conversation_digests(table.limit(0)).collect() == []


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [r for r in talks() if r[0] >= 8]
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), budget=1024, history=200)
    read = windows.withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("conv_id", "stretch", "window").collect()
    system = {c: t for c, _, role, t, *_ in rows if role == "system"}
    told: dict = {}
    for w in read:
        again, new = w.turns[: w.repeated], w.turns[w.repeated :]
        assert new and (w.tokens <= 1024 or len([t for t in new if t.role != "system"]) == 1)
        earlier = told.setdefault(w.conv_id, [])
        if ("system", system.get(w.conv_id)) in earlier:
            assert again.pop(0) == ("system", system[w.conv_id])
        talk = [t for t in earlier if t.role != "system"]
        assert again == talk[len(talk) - len(again) :]
        assert again or not talk or len(talk[-1].text) > 100
        earlier += new
    assert len(read) > 60
