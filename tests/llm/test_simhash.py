import numpy as np
import pytest
import xxhash

from martkit.llm import simhash
from martkit.llm.components import connected_components


def _components(nodes, linked):
    """Smallest reachable node of each, by plain search over all pairs."""
    left, found = set(nodes), {}
    for start in sorted(nodes):
        queue = [start] if start in left else []
        left.discard(start)
        while queue:
            one = queue.pop()
            found[one] = start
            near = {x for x in left if linked(one, x)}
            left -= near
            queue.extend(near)
    return found


def _plain_fingerprint(text, length):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    shingles = [" ".join(tokens[i : i + length]) for i in range(max(1, len(tokens) - length + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_segments_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 2000)
    other = words ^ (1 << rng.integers(0, 23, 2000))
    near, around = simhash.nearby_codewords(words), simhash.nearby_codewords(other)
    assert (near[:, :1] == around).any(axis=1).all()
    assert (near == around[:, :1]).any(axis=1).all()


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 4000, dtype=np.uint64)
    for a, b in zip(simhash.candidate_keys(prints), simhash.candidate_keys(other)):
        assert set(a) & set(b)


@pytest.mark.parametrize("most_in_run", [100_000, 70])
def test_links_give_the_components_of_all_pairs(spark, most_in_run):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = set(centres.tolist()) | {0}
    for centre, n in zip(centres.tolist(), [150, 60] + [3] * 38):
        for _ in range(n):
            one = centre
            for bit in rng.integers(0, 64, rng.integers(1, 7)):
                one ^= 1 << int(bit)
            prints.add(one)
    expected = _components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "p long").repartition(3), most_in_run=most_in_run)
    found = {r.node % 2**64: r.component % 2**64 for r in connected_components(links).collect()}
    groups = {p: found.get(p, p) for p in prints}
    assert len(set(groups.values())) == len(set(expected.values()))
    assert len({(groups[p], expected[p]) for p in prints}) == len(set(expected.values()))


def test_documents_of_every_kind(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, base, base.replace("word7 ", "other "), base.upper(), "one", "", None, " \n ", "ünter Ünter x", base + " end"]
    texts += [" ".join(f"w{k}x{i}" for i in range(30 + k)) for k in range(20)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, fingerprint string")
    got = {r.id: r for r in simhash.near_copies(df, "id", "text").collect()}
    prints = {i: _plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    expected = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == expected


def test_null_ids_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "z")], "id long, text string")
    got = sorted((r.id is None, r.id, r.component_id) for r in simhash.near_copies(df, "id", "text").collect() if r.id)
    assert got == [(False, 3, 3)] * 2
    assert simhash.near_copies(df.limit(0), "id", "text").count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.range(500).selectExpr("id + 1 AS x", "id AS y").union(spark.sql("SELECT 9L, 9L UNION ALL SELECT NULL, 4L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 501)}
