import random

import pytest
from pyspark.sql import functions as F

from gridtally.llm.chat_windows import escape, format_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn int, role string, text string, window string, number int"


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


# Made-up turns, full of the template's own marks.
MARKS = ["</turn>", "<turn user>", "\\</turn>", "\\\\<turn", "\n</turn>\n", "\\", "\n", " ok ", "é", "😀", "</tur"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = []
    for conv in range(60):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 9)
        made += [(conv, turn, role, "".join(rng.choices(MARKS, k=rng.randint(0, 60))))
                 for turn, role in enumerate(roles)]
    return made + [(100, None, None, None), (101, 1, "assistant", "tie"), (101, 1, "assistant", "tie"),
                   (101, 1, "as>\nsis", "b"), (102, 0, "system", "alone"), (103, 0, "user", "long " * 30_000),
                   (103, 1, "assistant", "reply " * 30_000), (None, 0, "user", "no id")]


def test_windows_read_back_exactly(spark, rows):
    got = {r.conv_id: r for r in read_conversations(
        format_conversations(conversations(spark, rows), budget=150, history=40)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        assert got[conv].n_turns == len(own)
        assert got[conv].turns == "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert got[conv].targets == "".join(r[3] for r in own if r[2] == "assistant")


def test_windows_keep_to_the_budget_and_repeat_context(spark):
    rows = [(1, 0, "system", "rules")] + [(1, t, "user" if t % 2 else "assistant", f"turn {t} " * 8) for t in range(1, 40)]
    windows = format_conversations(conversations(spark, rows), budget=150, history=40).orderBy("window").collect()
    assert len(windows) > 5
    for w in windows:
        assert w.text.startswith("<turn system>\nrules\n</turn>\n") and len(w.text) / 4 <= 150
        turns = w.text.count("\n</turn>\n")
        assert turns > w.repeated and (w.repeated >= 2 if w.window else w.repeated == 0)
        masked = [w.text[s.start - 1:s.start - 1 + s.length] for s in w.loss]
        new = w.text.split("\n</turn>\n")[w.repeated:-1]
        assert masked == [t.removeprefix("<turn assistant>\n") for t in new if t.startswith("<turn assistant>")]


@pytest.mark.parametrize("system", [0, 30, 110, 300])
def test_only_a_system_turn_and_one_new_turn_exceed_the_budget(spark, system):
    rng = random.Random(system)
    counts = [system] + [rng.choice([1, 20, 60, 120, 400]) for _ in range(60)]
    # Made-up turns: each text says how many tokens it has.
    rows = [(1, t, "user" if t else "system", f"{t}:{n}", n) for t, n in enumerate(counts)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size int")
    for w in format_conversations(frame, budget=150, history=40, token_count="size").collect():
        shown = [int(part.rsplit(":", 1)[1]) for part in w.text.split("\n</turn>\n")[:-1]]
        marks = 6 * len(shown)  # 21 to 23 bytes around each text
        assert sum(shown) + marks <= 150 or len(shown) - w.repeated == (1 if w.window else 2) and w.repeated <= 1


def test_escaping_is_reversible_and_hides_every_mark(spark):
    texts = ["".join(random.Random(i).choices(MARKS, k=6)) for i in range(300)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("hidden", escape(F.col("text")))
    for row in frame.withColumn("again", unescape(F.col("hidden"))).collect():
        assert row.again == row.text and "\n</turn>\n" not in row.hidden


def test_no_conversations(spark):
    assert format_conversations(conversations(spark, [])).count() == 0
