"""Regression trees with exact splits and cost-complexity pruning.

Exact trees grow level by level. For every open node one aggregate gives
count, sum and sum of squares of the target per (node, regressor, distinct
value); a window over each (node, regressor) accumulates those sums in value
order, so every threshold (the midpoint between adjacent distinct values) is
scored without sorting rows. Only the best split per node reaches the driver.
Rows learn their new node through a join with the (small) table of splits.

Pruning is the weakest-link sequence on the grown tree, whose size is bounded
by the number of splits, not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators.ranking import materialize


@dataclass
class Node:
    node_id: int
    depth: int
    n: int
    total: float
    sse: float
    rule: list[str]
    feature: str | None = None
    threshold: float | None = None

    @property
    def mean(self) -> float:
        return self.total / self.n if self.n else float("nan")


def _node_stats(rows: DataFrame, y: str) -> dict[int, tuple[int, float, float]]:
    out = rows.groupBy("_node").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(F.col(y) * F.col(y)).alias("ss")
    ).collect()
    return {int(r["_node"]): (int(r["n"]), float(r["s"]), float(r["ss"])) for r in out}


def _best_splits(rows: DataFrame, y: str, xs: list[str], open_nodes: list[int], min_bucket: int) -> dict[int, tuple]:
    """Best (gain, feature index, threshold) per open node over all midpoints of adjacent values."""
    cand = rows.where(F.col("_node").isin(open_nodes)).select(
        "_node", F.col(y).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(x).cast("double").alias("v")) for i, x in enumerate(xs)])).alias("c"),
    ).select("_node", "_y", "c.f", "c.v").where(F.col("v").isNotNull())  # unknown values take no part in a regressor's splits
    per_value = cand.groupBy("_node", "f", "v").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum(F.col("_y") * F.col("_y")).alias("ss")
    )
    w = Window.partitionBy("_node", "f").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_node", "f")
    ordered = Window.partitionBy("_node", "f").orderBy("v")
    acc = per_value.select(
        "_node", "f", "v",
        F.sum("n").over(w).alias("nl"), F.sum("s").over(w).alias("sl"), F.sum("ss").over(w).alias("ssl"),
        F.sum("n").over(whole).alias("nt"), F.sum("s").over(whole).alias("st"), F.sum("ss").over(whole).alias("sst"),
        F.lead("v").over(ordered).alias("v_next"),
    )
    nr = F.col("nt") - F.col("nl")
    sr = F.col("st") - F.col("sl")
    ssr = F.col("sst") - F.col("ssl")
    sse_l = F.col("ssl") - F.col("sl") * F.col("sl") / F.col("nl")
    sse_r = ssr - sr * sr / nr
    sse_t = F.col("sst") - F.col("st") * F.col("st") / F.col("nt")
    scored = acc.where(F.col("v_next").isNotNull() & (F.col("nl") >= min_bucket) & (nr >= min_bucket)).select(
        "_node", "f", ((F.col("v") + F.col("v_next")) / 2).alias("thr"), (sse_t - sse_l - sse_r).alias("gain"), "nl", "sl", "nt", "st",
    )
    pick = Window.partitionBy("_node").orderBy(F.col("gain").desc(), F.col("f").asc(), F.col("thr").asc())
    best = scored.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).collect()
    return {int(r["_node"]): (float(r["gain"]), int(r["f"]), float(r["thr"]), int(r["nl"]), float(r["sl"]), int(r["nt"]), float(r["st"])) for r in best}


def _fmt(v: float) -> str:
    return repr(round(v, 10)).removesuffix(".0") if float(v).is_integer() else repr(round(v, 10))


def grow_tree(
    df: DataFrame, y: str, xs: list[str], max_depth: int = 30, min_split: int = 20, min_bucket: int = 7, cp: float = 0.0,
    min_misclass_gain: float | None = None, keep_unknown: bool = False,
) -> list[Node]:
    """Greedy least-squares tree; a node splits with at least ``min_split`` rows, ``min_bucket`` per child,
    and a gain of at least ``cp`` times the root's sum of squares. Rows with a missing value are dropped.
    With ``keep_unknown`` they stay: a regressor's splits are judged on the rows where it is known, and the
    others go to the child that holds more of those.

    For a 0/1 target, ``min_misclass_gain`` instead keeps a split only when it
    lowers the misclassified count by at least that share of the root's."""
    rows = df.dropna(subset=[y] if keep_unknown else [y, *xs]).select(F.col(y).cast("double").alias(y), *[F.col(x).cast("double").alias(x) for x in xs])
    rows = materialize(rows.withColumn("_node", F.lit(1).cast("long")))
    stats = _node_stats(rows, y)
    n, s, ss = stats[1]
    root_sse = ss - s * s / n
    nodes = {1: Node(1, 0, n, s, root_sse, [])}
    frontier = [1]
    for depth in range(max_depth):
        open_nodes = [k for k in frontier if nodes[k].n >= min_split and nodes[k].sse > 0]
        if not open_nodes:
            break
        best = _best_splits(rows, y, xs, open_nodes, min_bucket)
        if min_misclass_gain is None:
            chosen = {k: v for k, v in best.items() if v[0] > 0 and v[0] >= cp * root_sse}
        else:
            def miss(cnt, pos):
                return min(pos, cnt - pos)

            root_miss = miss(nodes[1].n, nodes[1].total)
            chosen = {}
            for k, v in best.items():
                drop = miss(v[5], v[6]) - miss(v[3], v[4]) - miss(v[5] - v[3], v[6] - v[4])
                if v[0] > 0 and drop >= min_misclass_gain * root_miss - 1e-9:
                    chosen[k] = v
        larger_left = {k: 2 * v[3] > v[5] for k, v in chosen.items()}
        chosen = {k: v[:3] for k, v in chosen.items()}
        if not chosen:
            break
        spark = rows.sparkSession
        splits = spark.createDataFrame([(k, f, t, larger_left[k]) for k, (_, f, t) in chosen.items()], "_node long, _f int, _thr double, _left boolean")
        value = F.element_at(F.array(*[F.col(x) for x in xs]), F.col("_f") + 1)
        moved = rows.join(F.broadcast(splits), "_node", "left").withColumn(
            "_node",
            F.when(F.col("_f").isNull(), F.col("_node")).when(F.coalesce(value < F.col("_thr"), F.col("_left")), F.col("_node") * 2).otherwise(F.col("_node") * 2 + 1),
        ).drop("_f", "_thr", "_left")
        rows = materialize(moved)
        stats = _node_stats(rows, y)
        frontier = []
        for k, (_, f, t) in chosen.items():
            parent = nodes[k]
            parent.feature, parent.threshold = xs[f], t
            for child, op in ((2 * k, "<"), (2 * k + 1, ">=")):
                cn, cs, css = stats.get(child, (0, 0.0, 0.0))
                nodes[child] = Node(child, depth + 1, cn, cs, css - (cs * cs / cn if cn else 0.0), parent.rule + [f"{xs[f]} {op} {_fmt(t)}"])
                frontier.append(child)
    return sorted(nodes.values(), key=lambda nd: nd.node_id)


def leaves(tree: list[Node]) -> list[Node]:
    return [nd for nd in tree if nd.feature is None]


def prune_sequence(tree: list[Node], cp: float) -> list[tuple[float, int, float]]:
    """Weakest-link subtrees as (cp, n_splits, rel_error), from the full tree to the root."""
    by_id = {nd.node_id: nd for nd in tree}
    root_sse = by_id[1].sse
    internal = {nd.node_id for nd in tree if nd.feature is not None}

    def subtree(k):
        if k not in internal:
            return by_id[k].sse, 1
        a, la = subtree(2 * k)
        b, lb = subtree(2 * k + 1)
        return a + b, la + lb

    out = []
    r, nl = subtree(1)
    out.append((cp, nl - 1, r / root_sse if root_sse else 0.0))
    while internal:
        links = []
        for k in internal:
            rt, lt = subtree(k)
            links.append(((by_id[k].sse - rt) / (lt - 1), k))
        alpha = min(a for a, _ in links)
        for a, k in links:
            if a <= alpha + 1e-12 * max(1.0, abs(alpha)):
                stack = [k]
                while stack:
                    j = stack.pop()
                    if j in internal:
                        internal.discard(j)
                        stack += [2 * j, 2 * j + 1]
        r, nl = subtree(1)
        out.append((alpha / root_sse if root_sse else 0.0, nl - 1, r / root_sse if root_sse else 0.0))
    return out
