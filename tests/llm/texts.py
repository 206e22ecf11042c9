"""Small texts made up for the tests, odd ones included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, n long, word long, score double"


def words(rng, n, of=400):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def corpus():
    """Copies, near copies, shared passages, repeated lines, empty, null and unusual texts."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randrange(5, 260))) for _ in range(60)]
    base = words(rng, 120)
    for edits in range(1, 12):  # ever more distant copies of one text
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(120)] = "edit"
        texts.append(" ".join(copy))
    passage = " ".join(words(rng, 70))
    texts += [f"{' '.join(words(rng, 30))} {passage}\n{' '.join(words(rng, 30))}" for _ in range(6)]
    texts += [texts[0], texts[0].upper(), " " + texts[1] + " \t", "a b c", "A b  c", "one", "", None, None, " \n\t ", "é漢字 " * 60, "same words " * 80]
    texts += ["x\ny\nx\n \nx", "a\x0bb\x0cc\rd", "no break"]
    return [(i, t, ["north", "south", None][i % 3]) for i, t in enumerate(texts)]


def table(spark, rows):
    """The rows with more columns whose names the operators also use; a repeated row and one without an id are added by callers."""
    return spark.createDataFrame([(*r, "key", 1, 2, 0.5) for r in rows], SCHEMA).repartition(3)


def lower_words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
