"""Unitigs against a brute-force walk of the overlap graph."""

from genoframe.operators.graphs import unitigs
from genoframe.plans import kmers


def brute_unitigs(nodes, k):
    nodes = set(nodes)
    succ = {x: [y for y in nodes if y[: k - 1] == x[1:]] for x in nodes}
    pred = {y: [x for x in nodes if x[1:] == y[: k - 1]] for y in nodes}
    nxt = {x: s[0] for x, s in succ.items() if len(s) == 1 and len(pred[s[0]]) == 1}
    prv = {y: x for x, y in nxt.items()}
    out, seen = {}, set()
    for start in sorted(nodes):
        if start in prv or start in seen:
            continue
        path = [start]
        while path[-1] in nxt:
            path.append(nxt[path[-1]])
        seen.update(path)
        out[start] = (path[0][: k - 1] + "".join(p[-1] for p in path), len(path))
    for start in sorted(nodes - seen):
        if start in seen:
            continue
        path = [start]
        while nxt[path[-1]] != start:
            path.append(nxt[path[-1]])
        seen.update(path)
        out[start] = (path[0][: k - 1] + "".join(p[-1] for p in path), len(path))
    return out


def _run(spark, nodes, k):
    df = spark.createDataFrame([(x,) for x in nodes], "kmer string")
    return {r["first_kmer"]: (r["unitig"], r["n_kmers"]) for r in unitigs(df, k).collect()}


def test_made_up_graph(spark):
    # A chain, a branch point and a closed cycle of 3-mers.
    nodes = ["ACG", "CGT", "GTA", "TAC", "GTT", "AAA", "CCA", "CAC", "ACC"]
    assert _run(spark, nodes, 3) == brute_unitigs(nodes, 3)


def test_long_chain_and_cycle(spark):
    seq = "ACGGTCATTGACCTAGGCATCGATCGGATCCTAGCTAGGACTTACG"
    nodes = sorted({seq[i : i + 5] for i in range(len(seq) - 4)})
    assert _run(spark, nodes, 5) == brute_unitigs(nodes, 5)


def test_tables(spark, small_dir):
    solid = [r["kmer"] for r in kmers.solid_kmers(spark, small_dir).collect()]
    got = {r["first_kmer"]: (r["unitig"], r["n_kmers"]) for r in kmers.kmer_unitigs(spark, small_dir).collect()}
    assert got == brute_unitigs(solid, 11)
    assert sum(n for _, n in got.values()) == len(set(solid))
