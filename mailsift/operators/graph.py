"""Graph analytics of the sender -> receiver message graph, as DataFrame joins.

Edges are ``(sender, receiver, weight, spam_count, ham_count)``; a receiver
field is one node even when it lists several addresses. Iterative measures
(PageRank, eigenvector, HITS, closeness, k-core, strong components) keep the
edge table partitioned and cached, collect one scalar per round for the
convergence test, and cut lineage with a reliable checkpoint every few rounds.
Every iterative operator accepts ``keys``: extra grouping columns present on
the edges (for example a snapshot number), so many graphs run in one job.

Point-in-time graph features are exact and non-iterative: an edge is born at
its first message, a mutual pair at the later of its two births and a
triangle at the birth of its last edge; these +1 events are merged with the
messages and summed per node with :func:`running_totals`.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.ordering import global_rank, running_totals
from mailsift.session import cut_lineage, work_dir

CHECKPOINT_EVERY = 5
#: Words of 64 bits by which a search from many nodes marks who has been reached.
WORDS = 8
HOPS_PER_CHECKPOINT = 2


def build_edges(m: DataFrame) -> DataFrame:
    """One directed edge per (sender, receiver) with message, spam and ham counts."""
    return m.groupBy("sender", "receiver").agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum((F.col("label") == 1).cast("long")).alias("spam_count"),
        F.sum((F.col("label") == 0).cast("long")).alias("ham_count"),
    )


def vertices(e: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    return (
        e.select(*keys, F.col("sender").alias("node"))
        .unionByName(e.select(*keys, F.col("receiver").alias("node")))
        .distinct()
    )


def graph_summary(e: DataFrame, senders: DataFrame) -> DataFrame:
    """Node and edge counts, density, spammer and legitimate sender counts."""
    nodes = vertices(e).count()
    edges = e.count()
    row = senders.agg(
        F.coalesce(F.sum(F.col("is_spammer")), F.lit(0)).cast("long"),
        F.coalesce(F.sum(1 - F.col("is_spammer")), F.lit(0)).cast("long"),
    ).first()
    density = edges / (nodes * (nodes - 1)) if nodes >= 2 else 0.0
    return e.sparkSession.createDataFrame(
        [(nodes, edges, float(density), row[0], row[1])],
        "nodes bigint, edges bigint, density double, spammers bigint, legit_senders bigint",
    )


def _weight_gini(e: DataFrame) -> DataFrame:
    """Gini of each sender's outgoing weights, from counts per distinct weight."""
    per = e.groupBy("sender", "weight").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("sender").orderBy("weight").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("r", F.coalesce(F.sum("c").over(w), F.lit(0)))
    tot = e.groupBy("sender").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("sw"))
    g = per.join(tot, "sender").groupBy("sender").agg(
        (F.sum(F.col("weight") * F.col("c") * (2 * F.col("r") + F.col("c") - F.col("k")))
         / (F.first("k") * F.first("sw"))).alias("weight_gini")
    )
    return g


def sender_graph_metrics(e: DataFrame) -> DataFrame:
    """Per node: degrees, out-centrality, volume, receiver diversity, reciprocity and weight profile."""
    nodes = vertices(e)
    n = nodes.count()
    rev = e.select(F.col("receiver").alias("sender"), F.col("sender").alias("receiver"))
    recip = e.join(rev, ["sender", "receiver"], "left_semi").groupBy("sender").agg(F.count(F.lit(1)).alias("reciprocal"))
    out = e.groupBy("sender").agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.sum("weight").alias("total_sent"),
        F.avg("weight").alias("weight_mean"),
        F.max("weight").alias("weight_max"),
        F.var_pop("weight").alias("weight_var"),
    )
    inn = e.groupBy("receiver").agg(F.count(F.lit(1)).alias("in_degree")).withColumnRenamed("receiver", "node")
    res = (
        nodes.join(out.withColumnRenamed("sender", "node"), "node", "left")
        .join(inn, "node", "left")
        .join(recip.withColumnRenamed("sender", "node"), "node", "left")
        .join(_weight_gini(e).withColumnRenamed("sender", "node"), "node", "left")
    )
    od = F.coalesce(F.col("out_degree"), F.lit(0)).cast("long")
    idg = F.coalesce(F.col("in_degree"), F.lit(0)).cast("long")
    ts = F.coalesce(F.col("total_sent"), F.lit(0)).cast("long")
    rc = F.coalesce(F.col("reciprocal"), F.lit(0)).cast("long")
    z = F.lit(0.0)
    return res.select(
        "node",
        od.alias("out_degree"),
        idg.alias("in_degree"),
        (od + idg).alias("total_degree"),
        (od - idg).alias("degree_diff"),
        (od / F.lit(max(n - 1, 1))).alias("out_centrality") if n > 1 else z.alias("out_centrality"),
        ts.alias("total_sent"),
        F.when(ts > 0, od / ts).otherwise(z).alias("receiver_diversity"),
        rc.alias("reciprocal"),
        F.when(od > 0, rc / od).otherwise(z).alias("reciprocity"),
        F.coalesce(F.col("weight_mean"), z).alias("weight_mean"),
        F.coalesce(F.col("weight_max"), F.lit(0)).cast("long").alias("weight_max"),
        F.coalesce(F.col("weight_var"), z).alias("weight_var"),
        F.coalesce(F.col("weight_gini"), z).alias("weight_gini"),
    )


def undirected_edges(e: DataFrame, keys=()) -> DataFrame:
    """Simple undirected edges ``(a, b)`` with a < b; loops dropped, mutual pairs merged."""
    keys = list(keys)
    return (
        e.filter(F.col("sender") != F.col("receiver"))
        .select(*keys, F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b"))
        .distinct()
    )


def triangle_list(und: DataFrame, keys=()) -> DataFrame:
    """Each triangle once as ``(x, y, z)``, found at its lowest-ranked vertex.

    Edges are oriented from lower to higher (degree, name), so each vertex
    pairs at most about sqrt(2m) out-neighbours; hubs receive edges instead of
    fanning them out.
    """
    keys = list(keys)
    ends = und.select(*keys, F.col("a").alias("v")).unionByName(und.select(*keys, F.col("b").alias("v")))
    deg = ends.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(*keys, F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(*keys, F.col("v").alias("b"), F.col("d").alias("db"))
    x = und.join(da, keys + ["a"]).join(db, keys + ["b"])
    low_first = F.struct("da", "a") < F.struct("db", "b")
    ori = x.select(
        *keys,
        F.when(low_first, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(low_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
    )
    o1 = ori.select(*keys, "src", F.col("dst").alias("y"))
    o2 = ori.select(*keys, "src", F.col("dst").alias("z"))
    wedges = o1.join(o2, keys + ["src"]).filter(F.col("y") < F.col("z"))
    closing = und.select(*keys, F.col("a").alias("p"), F.col("b").alias("q"))
    tri = wedges.join(
        closing,
        [wedges[k] == closing[k] for k in keys]
        + [F.least(wedges["y"], wedges["z"]) == closing["p"], F.greatest(wedges["y"], wedges["z"]) == closing["q"]],
        "left_semi",
    )
    return tri.select(*keys, F.col("src").alias("x"), "y", "z")


def triangles_clustering(e: DataFrame) -> DataFrame:
    """Undirected triangles through each node and its local clustering coefficient."""
    und = undirected_edges(e)
    nodes = vertices(e)
    deg = (
        und.select(F.col("a").alias("node"))
        .unionByName(und.select(F.col("b").alias("node")))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    tri = triangle_list(und)
    tcount = (
        tri.select(F.explode(F.array("x", "y", "z")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    )
    out = nodes.join(deg, "node", "left").join(tcount, "node", "left")
    k = F.coalesce(F.col("degree"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("long")
    return out.select(
        "node",
        k.alias("degree"),
        t.alias("triangles"),
        F.when(k >= 2, 2.0 * t / (k * (k - 1))).otherwise(F.lit(0.0)).alias("clustering"),
    )


def _keyed(e: DataFrame, keys) -> tuple[DataFrame, list[str], bool]:
    """Give an ungrouped edge table a constant group column so every step joins on a key."""
    keys = list(keys)
    if keys:
        return e, keys, False
    return e.withColumn("_g", F.lit(0)), ["_g"], True


def _scalar(df: DataFrame, expr) -> float:
    v = df.agg(expr).first()[0]
    return float(v) if v is not None else 0.0


def _with_group_total(df: DataFrame, keys: list[str], value, name: str) -> DataFrame:
    """Attach the per-group sum of ``value`` as ``name``.

    The totals table has one row per group (graph or snapshot), so it is
    broadcast; a window over the group key would put every node on one task.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(name))
    return df.join(F.broadcast(totals), keys)


def _settle(df: DataFrame, rnd: int) -> DataFrame:
    """Materialise one round and cut its lineage, so plans stay small and rounds survive executor loss.

    Each round reads the previous one more than once (contributions and the
    dangling or normalising totals), so a plan that is not cut every round
    doubles in size per round; persisting alone does not cut it.
    """
    return cut_lineage(df)


def pagerank(e: DataFrame, alpha: float = 0.85, max_iter: int = 50, tol: float = 1e-6, keys=()) -> DataFrame:
    """Weighted PageRank; dangling rank spread evenly; stops when L1 change < n * tol."""
    e, keys, drop = _keyed(e, keys)
    nodes = vertices(e, keys).cache()
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    outw = e.groupBy(*keys, "sender").agg(F.sum("weight").alias("_ow"))
    edges = e.join(outw, keys + ["sender"]).select(
        *keys, "sender", "receiver", (F.col("weight") / F.col("_ow")).alias("_p")
    ).repartition(*keys, "sender").cache()
    ranks = nodes.join(sizes, keys).select(*keys, "node", (1.0 / F.col("_n")).alias("rank"), "_n")
    ranks = cut_lineage(ranks)
    has_out = outw.select(*keys, F.col("sender").alias("node"), F.lit(True).alias("_has"))
    for rnd in range(1, max_iter + 1):
        contrib = (
            edges.join(ranks.select(*keys, F.col("node").alias("sender"), "rank"), keys + ["sender"])
            .groupBy(*keys, F.col("receiver").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_c"))
        )
        dangling = (
            ranks.join(has_out, keys + ["node"], "left")
            .filter(F.col("_has").isNull())
            .groupBy(*keys)
            .agg(F.sum("rank").alias("_d"))
        )
        new = ranks.join(contrib, keys + ["node"], "left").join(dangling, keys, "left")
        new = new.select(
            *keys,
            "node",
            (
                (1.0 - alpha) / F.col("_n")
                + alpha * (F.coalesce(F.col("_c"), F.lit(0.0)) + F.coalesce(F.col("_d"), F.lit(0.0)) / F.col("_n"))
            ).alias("rank"),
            "_n",
            F.col("rank").alias("_old"),
        )
        new = _settle(new, rnd)
        err = new.groupBy(*keys).agg((F.sum(F.abs(F.col("rank") - F.col("_old"))) / F.first("_n")).alias("_e"))
        worst = _scalar(err, F.max("_e"))
        ranks = new.drop("_old")
        if worst < tol:
            break
    out = ranks.select(*keys, "node", F.col("rank").alias("pagerank"))
    return out.drop("_g") if drop else out


def eigenvector_centrality(e: DataFrame, max_iter: int = 100, tol: float = 1e-6, keys=()) -> DataFrame:
    """Unweighted in-edge eigenvector centrality: x <- x + A^T x, L2-normalised; zeros if not converged."""
    e, keys, drop = _keyed(e, keys)
    nodes = vertices(e, keys).cache()
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    edges = e.select(*keys, "sender", "receiver").distinct().repartition(*keys, "sender").cache()
    x = cut_lineage(nodes.join(sizes, keys).select(*keys, "node", (1.0 / F.col("_n")).alias("x"), "_n"))
    converged = False
    for rnd in range(1, max_iter + 1):
        contrib = (
            edges.join(x.select(*keys, F.col("node").alias("sender"), "x"), keys + ["sender"])
            .groupBy(*keys, F.col("receiver").alias("node"))
            .agg(F.sum("x").alias("_c"))
        )
        raw = x.join(contrib, keys + ["node"], "left").select(
            *keys, "node", "_n", F.col("x").alias("_old"), (F.col("x") + F.coalesce(F.col("_c"), F.lit(0.0))).alias("_y")
        )
        raw = _with_group_total(raw, keys, F.col("_y") * F.col("_y"), "_ss")
        norm = F.sqrt(F.col("_ss"))
        new = raw.select(*keys, "node", "_n", "_old", F.when(norm > 0, F.col("_y") / norm).otherwise(F.col("_y")).alias("x"))
        new = _settle(new, rnd)
        err = new.groupBy(*keys).agg((F.sum(F.abs(F.col("x") - F.col("_old"))) / F.first("_n")).alias("_e"))
        worst = _scalar(err, F.max("_e"))
        x = new.drop("_old")
        if worst < tol:
            converged = True
            break
    value = F.col("x") if converged else F.lit(0.0)
    out = x.select(*keys, "node", value.alias("eigenvector"))
    return out.drop("_g") if drop else out


def hits_hubs(e: DataFrame, max_iter: int = 100, tol: float = 1e-8, keys=()) -> DataFrame:
    """Weighted HITS hub scores (sum 1); stops when hubs change by < tol in L1."""
    e, keys, drop = _keyed(e, keys)
    nodes = vertices(e, keys).cache()
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    edges = e.select(*keys, "sender", "receiver", F.col("weight").cast("double").alias("w")).cache()
    h = cut_lineage(nodes.join(sizes, keys).select(*keys, "node", (1.0 / F.col("_n")).alias("h")))
    for rnd in range(1, max_iter + 1):
        auth = (
            edges.join(h.select(*keys, F.col("node").alias("sender"), "h"), keys + ["sender"])
            .groupBy(*keys, F.col("receiver").alias("node"))
            .agg(F.sum(F.col("w") * F.col("h")).alias("a"))
        )
        auth = _with_group_total(auth, keys, F.col("a"), "_at").select(*keys, "node", (F.col("a") / F.col("_at")).alias("a"))
        hub = (
            edges.join(auth.select(*keys, F.col("node").alias("receiver"), "a"), keys + ["receiver"])
            .groupBy(*keys, F.col("sender").alias("node"))
            .agg(F.sum(F.col("w") * F.col("a")).alias("_hn"))
        )
        new = h.join(hub, keys + ["node"], "left").select(
            *keys, "node", F.col("h").alias("_old"), F.coalesce(F.col("_hn"), F.lit(0.0)).alias("_hn")
        )
        new = _with_group_total(new, keys, F.col("_hn"), "_ht").select(
            *keys, "node", "_old", (F.col("_hn") / F.col("_ht")).alias("h")
        )
        new = _settle(new, rnd)
        worst = _scalar(new.groupBy(*keys).agg(F.sum(F.abs(F.col("h") - F.col("_old"))).alias("_e")), F.max("_e"))
        h = new.drop("_old")
        if worst < tol:
            break
    out = h.select(*keys, "node", F.col("h").alias("hub"))
    return out.drop("_g") if drop else out


def hop_sums(e: DataFrame, keys=(), max_hops: int | None = None) -> DataFrame:
    """Per node that others reach: their number, summed hop distances and reciprocals, and the greatest distance.

    Exact breadth-first search (loops dropped) from ``64 * WORDS`` nodes at a time: a row holds one bit for
    each of them, and only sums are kept of the distances. Most addresses take no part in the search. One that
    gets no mail and writes to a single address is as far from everything as that address, plus one hop; one
    that writes to nobody and hears from a single such address is one hop further than it. ``max_hops`` stops
    the search early; then all addresses take part.
    """
    keys = list(keys)
    whole = F.lit(max_hops is None)
    node = keys + ["node"]
    edges = cut_lineage(e.filter(F.col("sender") != F.col("receiver")).select(*keys, "sender", "receiver").distinct())
    heard = edges.select(*keys, F.col("receiver").alias("sender")).distinct()
    silent = edges.join(heard, keys + ["sender"], "left_anti").groupBy(*keys, "sender").agg(F.count(F.lit(1)).alias("_n"))
    followers = silent.filter(whole & (F.col("_n") == 1)).select(*keys, "sender")
    leaves = edges.join(followers, keys + ["sender"], "left_semi").groupBy(*keys, F.col("receiver").alias("node")).agg(F.count(F.lit(1)).alias("leaves"))
    edges = cut_lineage(edges.join(followers, keys + ["sender"], "left_anti"))
    writers = edges.select(*keys, F.col("sender").alias("receiver")).distinct()
    tips = edges.join(writers, keys + ["receiver"], "left_anti").groupBy(*keys, "receiver").agg(F.count(F.lit(1)).alias("_n"), F.min("sender").alias("sender"))
    tips = tips.filter(whole & (F.col("_n") == 1)).drop("_n")
    edges = edges.join(tips.select(*keys, "receiver"), keys + ["receiver"], "left_anti")
    # A row from each node to itself carries its sums and the bits it has seen from one hop to the next.
    own = vertices(edges, keys).select(*keys, F.col("node").alias("sender"), F.col("node").alias("receiver"), F.lit(True).alias("own"))
    path = f"{work_dir(e.sparkSession, 'hops')}/steps"
    edges.withColumn("own", F.lit(False)).unionByName(own).write.parquet(path)
    steps = e.sparkSession.read.parquet(path)

    # Sources of a block have equally many leaves, so each bit of the block counts alike.
    sources = steps.filter(~F.col("own")).select(*keys, F.col("sender").alias("node")).distinct().join(leaves, node, "left")
    sources = global_rank(sources.select(*node, F.coalesce("leaves", F.lit(0)).alias("leaves")), [*keys, "leaves", "node"], "_i")
    word = F.shiftright("_i", 6) % WORDS
    bits = [F.when(word == j, F.expr("shiftleft(1L, int(_i & 63))")).otherwise(F.lit(0).cast("long")) for j in range(WORDS)]
    seen, fresh = [f"seen{j}" for j in range(WORDS)], [f"fresh{j}" for j in range(WORDS)]
    sums = {"reached": "long", "hops": "long", "reciprocals": "double", "onward": "double", "farthest": "int"}
    block = [*keys, "leaves", "block"]
    state = sources.select(
        *keys, "leaves", F.floor(F.col("_i") / (64 * WORDS)).alias("block"), "node",
        *[b.alias(c) for names in (seen, fresh) for b, c in zip(bits, names)], F.lit(0).alias("hop"), *[F.lit(0).cast(t).alias(c) for c, t in sums.items()],
    )
    moving = reduce(Column.__or__, [F.col(c) != 0 for c in fresh])
    done = 0
    while max_hops is None or done < max_hops:
        ahead = HOPS_PER_CHECKPOINT if max_hops is None else min(HOPS_PER_CHECKPOINT, max_hops - done)
        done += ahead
        for _ in range(ahead):
            sent = state.withColumnRenamed("node", "sender").join(steps, keys + ["sender"]).filter(F.col("own") | moving)
            mine = lambda c: F.when(F.col("own"), F.col(c)).otherwise(F.lit(0))
            state = sent.groupBy(*block, F.col("receiver").alias("node")).agg(
                *[F.bit_or(mine(c)).alias(c) for c in seen],
                *[F.bit_or(F.when(F.col("own"), F.lit(0)).otherwise(F.col(c))).alias(c) for c in fresh],
                *[F.sum(mine(c)).alias(c) for c in list(sums)[:-1]], F.max(mine("farthest")).alias("farthest"), (F.max("hop") + 1).alias("hop"),
            )
            state = state.select(
                *block, "node", *[F.col(s).bitwiseOR(F.col(f)).alias(s) for s, f in zip(seen, fresh)],
                *[F.col(f).bitwiseAND(F.bitwise_not(F.col(s))).alias(f) for s, f in zip(seen, fresh)], "hop", *sums,
            )
            state = state.withColumn("_n", reduce(Column.__add__, [F.bit_count(c) for c in fresh]).cast("long"))
            n, more, hop = F.col("_n"), F.col("leaves"), F.col("hop")
            state = state.select(
                *block, "node", *seen, *fresh, "hop",
                (F.col("reached") + n * (1 + more)).alias("reached"),
                (F.col("hops") + n * (hop + more * (hop + 1))).alias("hops"),
                (F.col("reciprocals") + n * (1 / hop + more / (hop + 1))).alias("reciprocals"),
                (F.col("onward") + n * (1 / (hop + 1) + more / (hop + 2))).alias("onward"),
                F.when(n > 0, hop + (more > 0).cast("int")).otherwise(F.col("farthest")).alias("farthest"),
            )
        state = cut_lineage(state)
        if state.filter(moving).isEmpty():
            break

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*node).agg(*[F.sum(c).alias(c) for c in list(sums)[:-1]], F.max("farthest").alias("farthest"))

    n = F.col("leaves")
    near = leaves.select(*node, n.alias("reached"), n.alias("hops"), n.cast("double").alias("reciprocals"), (n / 2).alias("onward"), F.lit(1).alias("farthest"))
    found = summed(state.filter(F.col("reached") > 0).select(*node, *sums).unionByName(near))
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    last = tips.join(found.withColumnRenamed("node", "sender"), keys + ["sender"], "left").select(
        *keys, F.col("receiver").alias("node"), (known("reached") + 1).alias("reached"), (known("hops") + known("reached") + 1).alias("hops"),
        (known("onward") + 1).alias("reciprocals"), F.lit(0.0).alias("onward"), (known("farthest") + 1).alias("farthest"),
    )
    return summed(found.unionByName(last)).drop("onward")


def closeness_harmonic(e: DataFrame, keys=(), max_hops: int | None = None) -> DataFrame:
    """Closeness (r / sum d) * (r / (n - 1)) and harmonic sum 1/d over incoming hop distances."""
    e, keys, drop = _keyed(e, keys)
    nodes = vertices(e, keys)
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = nodes.join(F.broadcast(sizes), keys).join(hop_sums(e, keys, max_hops), keys + ["node"], "left")
    r = F.col("reached")
    close = F.when(r > 0, (r / F.col("hops")) * (r / (F.col("_n") - 1))).otherwise(F.lit(0.0))
    out = out.select(*keys, "node", close.alias("closeness"), F.coalesce(F.col("reciprocals"), F.lit(0.0)).alias("harmonic"))
    return out.drop("_g") if drop else out


def core_number(e: DataFrame) -> DataFrame:
    """k-core number on in + out degree (loops dropped), by iterated neighbour h-index."""
    simple = e.filter(F.col("sender") != F.col("receiver")).select("sender", "receiver").distinct()
    adj = simple.select(F.col("sender").alias("v"), F.col("receiver").alias("u")).unionByName(
        simple.select(F.col("receiver").alias("v"), F.col("sender").alias("u"))
    ).cache()
    nodes = vertices(e)
    core = nodes.join(adj.groupBy("v").agg(F.count(F.lit(1)).alias("core")).withColumnRenamed("v", "node"), "node", "left")
    core = cut_lineage(core.select("node", F.coalesce(F.col("core"), F.lit(0)).cast("long").alias("core")))
    for rnd in count(1):
        vals = (
            adj.join(core.select(F.col("node").alias("u"), F.col("core").alias("cu")), "u")
            .groupBy("v", "cu")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        w = Window.partitionBy("v").orderBy(F.col("cu").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = (
            vals.withColumn("cum", F.sum("c").over(w))
            .groupBy("v")
            .agg(F.max(F.least(F.col("cu"), F.col("cum"))).alias("h"))
        )
        new = core.join(h.withColumnRenamed("v", "node"), "node", "left").select(
            "node", F.col("core").alias("_old"), F.least(F.col("core"), F.coalesce(F.col("h"), F.lit(0))).cast("long").alias("core")
        )
        new = _settle(new, rnd)
        changed = new.filter(F.col("core") != F.col("_old")).limit(1).count()
        core = new.drop("_old")
        if changed == 0:
            break
    return core.select("node", F.col("core").alias("core_number"))


def _propagate_min(edges: DataFrame, labels: DataFrame, forward: bool = True) -> DataFrame:
    """Fixpoint of label(v) = min(label(v), label(u)) over edges u -> v (or v -> u)."""
    src, dst = ("sender", "receiver") if forward else ("receiver", "sender")
    rnd = 0
    while True:
        rnd += 1
        inc = (
            edges.join(labels.select(F.col("node").alias(src), F.col("label").alias("_l")), src)
            .groupBy(F.col(dst).alias("node"))
            .agg(F.min("_l").alias("_m"))
        )
        new = labels.join(inc, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        )
        new = _settle(new, rnd)
        changed = new.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            return labels


def _between_writers(edges: DataFrame) -> DataFrame:
    """Drop edges that no cycle can hold, as their sender gets no mail or their receiver sends none.

    Each pass may lay bare others, so it is repeated as long as it drops a tenth of the edges.
    """
    before, left = None, edges.count()
    while left and (before is None or left < 0.9 * before):
        heard, heading = edges.select(F.col("receiver").alias("sender")).distinct(), edges.select(F.col("sender").alias("receiver")).distinct()
        edges = cut_lineage(edges.join(heard, "sender", "left_semi").join(heading, "receiver", "left_semi").select("sender", "receiver"))
        before, left = left, edges.count()
    return edges


def strong_components(e: DataFrame) -> DataFrame:
    """Strongly connected components (loops dropped): component = smallest member name, size, largest flag.

    Forward minimum-label propagation colours each node with the smallest node
    that reaches it; the nodes of a colour that reach back to it (backward
    propagation inside the colour) form that node's component. Found
    components are removed and the rest is coloured again. Nodes that lie on no
    cycle are components of their own; most are set aside before each colouring.
    """
    edges = _between_writers(cut_lineage(e.filter(F.col("sender") != F.col("receiver")).select("sender", "receiver").distinct()))
    found = e.sparkSession.createDataFrame([], "node string, component string")
    while not edges.isEmpty():
        colour = _propagate_min(edges, cut_lineage(vertices(edges).select("node", F.col("node").alias("label"))), forward=True)
        same = (
            edges.join(colour.select(F.col("node").alias("sender"), F.col("label").alias("ls")), "sender")
            .join(colour.select(F.col("node").alias("receiver"), F.col("label").alias("lr")), "receiver")
            .filter(F.col("ls") == F.col("lr"))
            .select("sender", "receiver")
        )
        back0 = colour.select("node", F.when(F.col("node") == F.col("label"), F.lit(0)).otherwise(F.lit(1)).alias("label"))
        back = _propagate_min(cut_lineage(same), back0, forward=False)
        comp = cut_lineage(back.filter(F.col("label") == 0).select("node").join(colour.select("node", F.col("label").alias("component")), "node"))
        found = cut_lineage(found.unionByName(comp))
        rest = edges.join(comp.select(F.col("node").alias("sender")), "sender", "left_anti").join(
            comp.select(F.col("node").alias("receiver")), "receiver", "left_anti"
        )
        edges = _between_writers(cut_lineage(rest))
    alone = vertices(e).join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    found = cut_lineage(found.unionByName(alone))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(1).select(
        "component", F.lit(1).alias("in_largest")
    )
    out = found.join(sizes, "component").join(best, "component", "left")
    return out.select(
        "node", "component", F.col("size").cast("long"), F.coalesce(F.col("in_largest"), F.lit(0)).cast("int").alias("in_largest")
    )


def eccentricity(e: DataFrame, comps: DataFrame) -> DataFrame:
    """Greatest hop distance from each node of the largest component to the others, inside it; 0 elsewhere."""
    big = comps.filter(F.col("in_largest") == 1).select("node")
    inner = e.join(big.select(F.col("node").alias("sender")), "sender", "left_semi").join(
        big.select(F.col("node").alias("receiver")), "receiver", "left_semi"
    )
    # Distances from a node are distances to it along reversed edges.
    back = inner.select(F.col("receiver").alias("sender"), F.col("sender").alias("receiver"))
    ecc = hop_sums(back).select("node", F.col("farthest").alias("eccentricity"))
    return comps.select("node").join(ecc, "node", "left").select(
        "node", F.coalesce(F.col("eccentricity"), F.lit(0)).cast("long").alias("eccentricity")
    )


def neighbor_features(e: DataFrame, metrics: DataFrame, clustering: DataFrame, ranks: DataFrame) -> DataFrame:
    """Mean out-degree of successors; mean clustering and PageRank over successors then predecessors."""
    od = metrics.select(F.col("node").alias("receiver"), F.col("out_degree").alias("_od"))
    succ = e.select("sender", "receiver").distinct().join(od, "receiver").groupBy("sender").agg(
        F.avg("_od").alias("succ_out_degree_mean")
    )
    simple = e.filter(F.col("sender") != F.col("receiver")).select("sender", "receiver").distinct()
    nbrs = simple.select(F.col("sender").alias("node"), F.col("receiver").alias("nbr")).unionAll(
        simple.select(F.col("receiver").alias("node"), F.col("sender").alias("nbr"))
    )
    vals = clustering.select(F.col("node").alias("nbr"), "clustering").join(
        ranks.select(F.col("node").alias("nbr"), "pagerank"), "nbr"
    )
    nb = nbrs.join(vals, "nbr").groupBy("node").agg(
        F.avg("clustering").alias("nbr_clustering_mean"), F.avg("pagerank").alias("nbr_pagerank_mean")
    )
    out = metrics.select("node").join(succ.withColumnRenamed("sender", "node"), "node", "left").join(nb, "node", "left")
    z = F.lit(0.0)
    return out.select(
        "node",
        F.coalesce(F.col("succ_out_degree_mean"), z).alias("succ_out_degree_mean"),
        F.coalesce(F.col("nbr_clustering_mean"), z).alias("nbr_clustering_mean"),
        F.coalesce(F.col("nbr_pagerank_mean"), z).alias("nbr_pagerank_mean"),
    )


def ego_network(e: DataFrame, metrics: DataFrame, k: int = 10) -> DataFrame:
    """For the ``k`` nodes with most successors: size of the subgraph induced by each and its successors."""
    seeds = (
        metrics.orderBy(F.col("out_degree").desc(), F.col("node").asc())
        .limit(k)
        .select(F.col("node").alias("seed"), "out_degree")
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("out_degree").desc(), F.col("seed").asc())))
    )
    members = seeds.select("seed", F.col("seed").alias("member")).unionByName(
        e.join(seeds.select(F.col("seed").alias("sender")), "sender").select(F.col("sender").alias("seed"), F.col("receiver").alias("member"))
    ).distinct()
    sizes = members.groupBy("seed").agg(F.count(F.lit(1)).alias("ego_nodes"))
    inside = (
        e.select("sender", "receiver")
        .join(members.select("seed", F.col("member").alias("sender")), "sender")
        .join(members.select("seed", F.col("member").alias("receiver")), ["seed", "receiver"])
        .groupBy("seed")
        .agg(F.count(F.lit(1)).alias("ego_edges"))
    )
    out = seeds.join(sizes, "seed").join(inside, "seed", "left")
    return out.select(
        "seed",
        F.col("rank").cast("int"),
        F.col("out_degree").cast("long"),
        F.col("ego_nodes").cast("long"),
        F.coalesce(F.col("ego_edges"), F.lit(0)).cast("long").alias("ego_edges"),
    )


def class_mixing(e: DataFrame, senders: DataFrame) -> DataFrame:
    """Edge counts and shares between spammer and non-spammer nodes (loops dropped)."""
    cls = senders.select(F.col("sender").alias("node"), F.when(F.col("is_spammer") == 1, "spammer").otherwise("non_spammer").alias("c"))
    simple = e.filter(F.col("sender") != F.col("receiver"))
    x = (
        simple.join(cls.select(F.col("node").alias("sender"), F.col("c").alias("source_class")), "sender", "left")
        .join(cls.select(F.col("node").alias("receiver"), F.col("c").alias("target_class")), "receiver", "left")
        .select(
            F.coalesce(F.col("source_class"), F.lit("non_spammer")).alias("source_class"),
            F.coalesce(F.col("target_class"), F.lit("non_spammer")).alias("target_class"),
        )
    )
    counts = x.groupBy("source_class", "target_class").agg(F.count(F.lit(1)).alias("edges"))
    classes = ["spammer", "non_spammer"]
    spark = e.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "source_class string, target_class string")
    out = grid.join(counts, ["source_class", "target_class"], "left").withColumn(
        "edges", F.coalesce(F.col("edges"), F.lit(0)).cast("long")
    )
    total = F.sum("edges").over(Window.partitionBy())
    return out.select(
        "source_class", "target_class", "edges", F.when(total > 0, F.col("edges") / total).otherwise(F.lit(0.0)).alias("share")
    )


# --- point-in-time graph features ---------------------------------------------------------------

_EVENT_ORDER = ["utc_date", "email_id", "_kind"]


def _births(m: DataFrame) -> DataFrame:
    """First message (utc_date, email_id) of each directed pair."""
    return m.groupBy("sender", "receiver").agg(
        F.min(F.struct("utc_date", "email_id")).alias("_b")
    ).select("sender", "receiver", F.col("_b.utc_date").alias("utc_date"), F.col("_b.email_id").alias("email_id"))


def _events(node, when_df: DataFrame, **incs) -> DataFrame:
    cols = {name: F.lit(0).cast("long") for name in ("_out", "_in", "_rec", "_sent", "_deg", "_tri")}
    for name, v in incs.items():
        cols[name] = F.lit(v).cast("long")
    return when_df.select(
        node.alias("node"), "utc_date", "email_id", F.lit(1).alias("_kind"), *[c.alias(n) for n, c in cols.items()]
    )


def pit_graph_degrees(m: DataFrame) -> DataFrame:
    """Sender's degrees, reciprocity and mean edge weight in the graph of strictly earlier messages."""
    base = m.select("email_id", "sender", "receiver", "utc_date")
    b = _births(base)
    rb = b.select(
        F.col("receiver").alias("sender"), F.col("sender").alias("receiver"),
        F.col("utc_date").alias("_ru"), F.col("email_id").alias("_ri"),
    )
    mutual = (
        b.join(rb, ["sender", "receiver"])
        .select("sender", "receiver", F.greatest(
                F.struct("utc_date", "email_id"),
                F.struct(F.col("_ru").alias("utc_date"), F.col("_ri").alias("email_id")),
            ).alias("_t"))
        .select("sender", "receiver", F.col("_t.utc_date").alias("utc_date"), F.col("_t.email_id").alias("email_id"))
    )
    ev = (
        _events(F.col("sender"), b, _out=1)
        .unionByName(_events(F.col("receiver"), b, _in=1))
        .unionByName(_events(F.col("sender"), mutual, _rec=1))
        .unionByName(_events(F.col("sender"), base, _sent=1))
    )
    probes = base.select(
        F.col("sender").alias("node"), "utc_date", "email_id", F.lit(0).alias("_kind"),
        *[F.lit(0).cast("long").alias(n) for n in ("_out", "_in", "_rec", "_sent", "_deg", "_tri")],
    )
    rt = running_totals(
        probes.unionByName(ev),
        ["node"],
        _EVENT_ORDER,
        sums={"out_degree": F.col("_out"), "in_degree": F.col("_in"), "_r": F.col("_rec"), "_s": F.col("_sent")},
    ).filter(F.col("_kind") == 0)
    od = F.col("out_degree")
    return rt.select(
        "email_id",
        od.cast("long").alias("out_degree"),
        F.col("in_degree").cast("long").alias("in_degree"),
        (od + F.col("in_degree")).cast("long").alias("total_degree"),
        F.when(od > 0, F.col("_r") / od).otherwise(F.lit(0.0)).alias("reciprocity"),
        F.when(od > 0, F.col("_s") / od).otherwise(F.lit(0.0)).alias("avg_weight"),
    )


def pit_graph_clustering(m: DataFrame) -> DataFrame:
    """Sender's triangles and clustering in the undirected graph of strictly earlier messages."""
    base = m.select("email_id", "sender", "receiver", "utc_date")
    simple = base.filter(F.col("sender") != F.col("receiver"))
    und = simple.groupBy(F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b")).agg(
        F.min(F.struct("utc_date", "email_id")).alias("_t")
    )
    tri = triangle_list(und.select("a", "b"))
    t = und.select("a", "b", "_t")

    def edge_time(p, q, name):
        return t.select(F.col("a").alias(f"{name}a"), F.col("b").alias(f"{name}b"), F.col("_t").alias(name))

    e1 = edge_time("x", "y", "_t1")
    e2 = edge_time("x", "z", "_t2")
    e3 = edge_time("y", "z", "_t3")
    tt = (
        tri.join(e1, (F.least("x", "y") == F.col("_t1a")) & (F.greatest("x", "y") == F.col("_t1b")))
        .join(e2, (F.least("x", "z") == F.col("_t2a")) & (F.greatest("x", "z") == F.col("_t2b")))
        .join(e3, (F.least("y", "z") == F.col("_t3a")) & (F.greatest("y", "z") == F.col("_t3b")))
        .select("x", "y", "z", F.greatest("_t1", "_t2", "_t3").alias("_t"))
        .select("x", "y", "z", F.col("_t.utc_date").alias("utc_date"), F.col("_t.email_id").alias("email_id"))
    )
    ub = und.select("a", "b", F.col("_t.utc_date").alias("utc_date"), F.col("_t.email_id").alias("email_id"))
    ev = (
        _events(F.col("a"), ub, _deg=1)
        .unionByName(_events(F.col("b"), ub, _deg=1))
        .unionByName(_events(F.col("x"), tt, _tri=1))
        .unionByName(_events(F.col("y"), tt, _tri=1))
        .unionByName(_events(F.col("z"), tt, _tri=1))
    )
    probes = base.select(
        F.col("sender").alias("node"), "utc_date", "email_id", F.lit(0).alias("_kind"),
        *[F.lit(0).cast("long").alias(n) for n in ("_out", "_in", "_rec", "_sent", "_deg", "_tri")],
    )
    rt = running_totals(
        probes.unionByName(ev), ["node"], _EVENT_ORDER, sums={"_k": F.col("_deg"), "triangles": F.col("_tri")}
    ).filter(F.col("_kind") == 0)
    k = F.col("_k")
    return rt.select(
        "email_id",
        F.col("triangles").cast("long"),
        F.when(k >= 2, 2.0 * F.col("triangles") / (k * (k - 1))).otherwise(F.lit(0.0)).alias("clustering"),
    )


def train_graph_features(m: DataFrame, split: DataFrame) -> DataFrame:
    """Eight sender features from the training-set graph, attached to every message; unseen senders get 0."""
    train = m.join(split.filter(F.col("split") == "train").select("email_id"), "email_id", "left_semi")
    e = build_edges(train).cache()
    met = sender_graph_metrics(e)
    tc = triangles_clustering(e)
    pr = pagerank(e)
    feats = met.join(tc.select("node", "clustering"), "node").join(pr, "node").select(
        F.col("node").alias("sender"),
        F.col("out_degree").cast("double").alias("graph_out_degree"),
        F.col("in_degree").cast("double").alias("graph_in_degree"),
        F.col("total_degree").cast("double").alias("graph_total_degree"),
        F.col("reciprocity").alias("graph_reciprocity"),
        F.col("clustering").alias("graph_clustering"),
        F.col("pagerank").alias("graph_pagerank"),
        F.col("weight_mean").alias("graph_weight_mean"),
        F.col("total_sent").cast("double").alias("graph_total_sent"),
    )
    out = m.select("email_id", "sender").join(feats, "sender", "left")
    return out.na.fill(0.0).drop("sender")
