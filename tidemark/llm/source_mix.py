"""Mixing documents so that each source gets its share of the words.

Documents may belong to several sources.  They are counted by membership
pattern; a small min-cost flow routes the words of each pattern to the
sources' quotas, where every further repetition of a pattern costs more than
the one before, so repeats are spread evenly.  Each pattern's flow then
becomes a number of copies per document: whole copies for all, and one more
for documents picked by a seeded hash until the rest is filled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.work import stored

WORD = r"[^\x20\x09-\x0D]+"
PICKED_AT_ONCE = 500  # documents, on average, in the group where the last words of a pattern are picked
SUMMED_AT_ONCE = 1000  # slices whose words one task adds up in order
MOST_SENT = 10_000  # patterns whose plan goes to every executor; a longer plan is joined by shuffling
REPEAT_COSTS = (0, 2, 5)  # of a pattern's first, second and third pass


def quotas(sizes: dict[str | None, int], weights: tuple[int, ...], most: int) -> dict[str | None, float]:
    """Target words per source: all words shared by weight, none above ``most`` times the source's own.

    Weights repeat over the sources in code point order, a null source last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, free, target = float(sum(sizes.values())), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if rest * weight[s] / total > most * sizes[s]}
        for s in full or free:
            target[s] = float(most * sizes[s]) if full else rest * weight[s] / total
        rest -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def route(patterns: dict[tuple, int], targets: dict[str | None, float]) -> dict[tuple, int]:
    """Words to take of each membership pattern: a min-cost flow by successive shortest paths.

    Edges run from the start to patterns (one per repetition), on to their sources, and to the end.
    """
    graph: dict = defaultdict(list)
    edges: list[list] = []  # head, room, cost; the reverse edge follows each

    def edge(a, b, room, cost):
        graph[a].append(len(edges))
        edges.append([b, room, cost])
        graph[b].append(len(edges))
        edges.append([a, 0, -cost])

    for pattern, size in patterns.items():
        for cost in REPEAT_COSTS:
            edge("start", ("pattern", pattern), size, cost)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), len(REPEAT_COSTS) * size, 0)
    for source, target in targets.items():
        edge(("source", source), "end", round(target), 0)

    height: dict = defaultdict(int)
    while True:
        far, came, queue, tie = {"start": 0}, {}, [(0, 0, "start")], 0
        while queue:
            d, _, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for e in graph[a]:
                b, room, cost = edges[e]
                step = d + cost + height[a] - height[b]
                if room > 0 and step < far.get(b, float("inf")):
                    far[b], came[b], tie = step, e, tie + 1
                    heapq.heappush(queue, (step, tie, b))
        if "end" not in far:
            break
        for node in graph:
            height[node] += min(far.get(node, far["end"]), far["end"])
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    taken: dict = defaultdict(int)
    for e in graph["start"]:
        taken[edges[e][0][1]] += edges[e ^ 1][1]
    return dict(taken)


def _so_far(column: str, order: str, *keys: str) -> Column:
    """Sum of ``column`` over the rows before this one."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """One more copy of the documents that fit into what is left of a pattern's words, large ones first."""
    rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True])
    left, extra = rows["left"].iloc[0], []
    for size in rows["size"]:
        extra.append(int(0 < size <= left))
        left -= size * extra[-1]
    return rows.assign(copies=rows["copies"] + extra)


def mix(docs: DataFrame, sources: Column | None = None, weights: tuple[int, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for each row of ``docs``.

    ``sources`` is an array column with the sources of a document, by default its ``source`` alone;
    ``source`` then is the first of them.  ``size`` counts words, ``taken`` those the mix takes, repeats
    included; no document is taken more than three times.  A null source is a source of its own, a null
    text has no words.  The same rows and seed give the same mix.
    """
    member = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    order = F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")
    sized = stored(docs.select(doc_id, member.alias("pattern"), size.alias("size"), order), "sizes")

    groups = sized.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    patterns = {tuple(g.pattern): g.words for g in groups}
    sizes: dict = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] += words
    targets = quotas(sizes, weights, len(REPEAT_COSTS))
    taken = route(patterns, targets)

    plan = []
    for i, g in enumerate(groups):
        copies, left = divmod(taken.get(tuple(g.pattern), 0), g.words) if g.words else (0, 0)
        first = g.pattern[0] if g.pattern else None
        slices = -(-g.n // PICKED_AT_ONCE)
        plan.append((i, list(g.pattern), first, sizes.get(first, 0), targets.get(first, 0.0), copies, left, slices))
    columns = "id int, pattern array<string>, source string, source_size long, target double, copies long, left long, slices long"
    plan = docs.sparkSession.createDataFrame(plan, columns)
    plan = F.broadcast(plan) if len(groups) <= MOST_SENT else plan
    sized = sized.join(plan, sized["pattern"].eqNullSafe(plan["pattern"])).drop("pattern").withColumn("slice", F.pmod("order", "slices"))

    # Hash slices of a pattern in order: those that fit into its last words get one more copy,
    # and the slice in which the words run out is filled document by document.
    # The words before a slice are summed over runs of slices first, so no task sees all slices of a pattern.
    slices = stored(sized.groupBy("id", "slice").agg(F.sum("size").alias("words"), F.first("left").alias("left")), "slices")
    slices = slices.withColumn("run", F.floor(F.col("slice") / SUMMED_AT_ONCE))
    runs = slices.groupBy("id", "run").agg(F.sum("words").alias("in_run")).select("id", "run", _so_far("in_run", "run", "id").alias("earlier"))
    rest = F.col("left") - F.col("earlier") - _so_far("words", "slice", "id", "run")
    slices = slices.join(runs, ["id", "run"]).select("id", "slice", "words", rest.alias("left")).where("left > 0")
    picked = sized.drop("left").join(slices, ["id", "slice"], "left")
    result = ["doc_id", "source", "size", "source_size", "target", "copies"]
    filled = picked.where("words > left").select(*result, "id", "slice", "order", "left")
    filled = filled.groupBy("id", "slice").applyInPandas(_fill, filled.schema).select(*result)
    others = picked.where("left is null or words <= left").withColumn("copies", F.col("copies") + F.col("left").isNotNull().cast("long"))
    return others.select(*result).union(filled).withColumn("taken", F.col("size") * F.col("copies"))
