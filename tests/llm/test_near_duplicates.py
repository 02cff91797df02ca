"""Fingerprints, links and groups against brute force over all pairs."""

import random
import re

import pytest
import xxhash

from termlens.llm.components import connected_components
from termlens.llm.near_duplicates import corpus_near_duplicates, fingerprint_links, fingerprint_of, near_duplicates, unique_documents


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """The smallest node reachable from each, by depth-first search."""
    root = {}
    for start in sorted(nodes):
        stack = [start] if start not in root else []
        while stack:
            node = stack.pop()
            if node not in root:
                root[node] = start
                stack += [other for other in nodes if other not in root and linked(node, other)]
    return root


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "Éa b c", "a b c d e f g a b c", "word " * 9000, "x y z x y"])
def test_fingerprint(text):
    assert fingerprint_of(text) % (1 << 64) == simhash(text)


def test_links_connect_all_close_fingerprints(spark):
    draw = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = {0, -1, 1, 3, 7} | {signed(draw.getrandbits(64)) for _ in range(100)}
    for centre in [signed(draw.getrandbits(64)) for _ in range(3)]:
        # Close together, so that posting lists are long; the last ones are drawn out into a chain.
        values |= {signed((centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)) % (1 << 64)) for _ in range(150)}
        for _ in range(20):
            centre = signed((centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)) % (1 << 64))
            values.add(centre)
    close = lambda a, b: bin((a ^ b) % (1 << 64)).count("1") <= 2
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert all(close(r.a, r.b) for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, close)


def test_groups(spark):
    base = "some words that make up a text long enough for a few of them to change without much ado " * 20
    texts = [base, base.upper(), base + "end", "another text altogether", None, "", " ", "Another  text altogether", base]
    rows = [(100 - i, text, i) for i, text in enumerate(texts)] + [(None, "no id here", 1), (92, base, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = near_duplicates(docs, ["text"]).collect()
    prints = {i: simhash(text or "") for i, text, _ in rows if i}
    expected = groups(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == sorted((i or 0, expected.get(i, 0)) for i, _, _ in rows)
    kept = unique_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({0, *expected.values()})
    assert near_duplicates(docs.limit(0), []).count() == 0


def test_groups_of_the_corpus(spark, data_root):
    rows = corpus_near_duplicates(spark, f"{data_root}/sf0.01").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    expected = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected
