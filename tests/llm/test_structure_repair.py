import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm.structure_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, symbol long, nth string, said boolean"
SPACE = "\t\n\x0b\f\r "


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.rstrip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_edit(turns, most_insertions=1):
    """All edit scripts of a short conversation with their cost and result."""
    inserted = [(5, "I", [(role, "")]) for role in ("user", "assistant")]
    options = []
    for (role, text), fault in zip(turns, faults(turns)):
        stays = 5 * (fault == "truncated")
        own = [(2, "D", [])]
        if fault in ("", "truncated"):
            own += [(stays, "K", [(role, text)])] + [(1 + stays, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(own)
    for n in range(most_insertions + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
            slots = [[*[inserted] * places.count(i), *options[i : i + 1]] for i in range(len(turns) + 1)]
            for script in itertools.product(*itertools.chain.from_iterable(slots)):
                yield sum(s[0] for s in script), "".join(s[1] for s in script), [t for s in script for t in s[2]]


def brute_force(turns):
    sound = ((c, a, t) for c, a, t in every_edit(turns) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in t)))
    cost, audit, repaired = min(sound)
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def made_up(rng, n):
    # Made-up turns, many of them damaged on purpose.
    return [(rng.choice(["user", "assistant", "system", "", "tool", "User"][: rng.choice([3, 6])]), rng.choice(["a.", "b!", "b?\n", "é.", "cut", " \t", "", "c. "])) for _ in range(n)]


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    rng = random.Random(1)
    conversations = {i: made_up(rng, rng.randrange(5)) for i in range(250)}
    numbers = {i: sorted(rng.choices([None, *range(7)], k=len(t)), key=lambda x: -1 if x is None else x) for i, t in conversations.items()}
    rows = []
    for i, turns in conversations.items():
        # Equal turn numbers go by role and text.
        order = sorted(zip(numbers[i], turns), key=lambda x: (-1 if x[0] is None else x[0], x[1]))
        conversations[i] = [t for _, t in order]
        rows += [(i, n, *t, 3, "x", False) for n, t in order]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(conversations)
    for r in found:
        turns, known = conversations[r.conv_id], {n for n in numbers[r.conv_id] if n is not None}
        kinds = faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (r.cost, r.audit, r.repaired_sha256) == brute_force(turns)


@pytest.mark.parametrize("length", [3, 40, 3000])
def test_rules_change_no_result(length):
    rng = random.Random(length)
    stretches = [bytes(rng.choices(range(16), k=5)) for _ in range(4)] + [bytes([1, 2]), bytes([1])]
    sequences = [b"".join(rng.choices(stretches, k=max(1, length // 4))) for _ in range(12)] + [bytes([1]) * length, b""]
    shared, alone = cheapest_edits(sequences, least_uses=2), cheapest_edits(sequences, least_uses=10**9)
    assert shared == alone and len(shared) == len(set(sequences))
    for s, (_, edits) in shared.items():
        assert len(edits) - edits.count("I") == len(s)


def test_null_rows_and_one_very_long_conversation(spark):
    rows = [(1, None, None, None, 0, "", True), (None, 1, "user", "a.", 0, "", True)]
    rows += [(2, i, ("user", "assistant")[i % 2], f"{i} " + "word " * (i % 50) + "end.", 0, "", True) for i in range(20_000)]
    one, long = sorted(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert one[:8] == (1, 0, 1, 0, 0, 0, 2, "D") and one.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert long[:8] == (2, 0, 0, 0, 0, 0, 0, "K" * 20_000)
    assert long.repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[2:]).encode()).hexdigest()


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    found = repair_conversations(none, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
