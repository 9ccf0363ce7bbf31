import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from kedai.llm.queries import vector_codes
from kedai.llm.source_divergence import TermTrees, probability, source_divergence
from kedai.llm.vector_codes import Codebook, encode_vectors, fit_codebooks


def brute_force_divergence(rows, least, top):
    """The same report from plain dictionaries; ``rows`` are (lang, source, text)."""
    terms = [(lang or "", source or "", re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())) for lang, source, text in rows]
    result = []
    for lang in {t[0] for t in terms}:
        docs = Counter(w for code, _, words in terms if code == lang for w in set(words))
        kept = sorted(w for w, n in docs.items() if n >= least)
        uses = {None: Counter()}
        for code, source, words in terms:
            if code == lang:
                for of in (None, source):
                    uses.setdefault(of, Counter()).update(w for w in words if w in kept)
        total = {s: sum(c.values()) + 5 * len(kept) for s, c in uses.items()}
        p = {s: {w: 1 + 10**9 * (c[w] + 5) // total[s] for w in kept} for s, c in uses.items()}
        for source in uses.keys() - {None}:
            pairs = [(sum(abs(p[source][w] - p[o][w]) for w in kept), o) for o in uses if o not in (None, source)]
            more = [(p[source][w] - p[None][w], w.decode()) for w in kept if uses[source][w] and p[source][w] > p[None][w]]
            for part, found in (("pair", pairs), ("term", more)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                result += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


def test_source_divergence_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "bcdfé漢" for b in ("a", "e", "io", "U")]
    rows = [(("en", "de", None)[i % 3], ("web", "news", None, "ü")[i % 4], " ".join(rng.choice(words, i % 17) if i % 5 else words[:i % 9]) + "!7") for i in range(240)]
    rows += [("fr", "only", "too rare"), ("it", "a", None), ("it", "b", ""), ("en", "long", "ba, CE " * 9000), ("en", "web", None), *[("en", "copied", "same Same text")] * 9]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    found = sorted(tuple(r) for r in source_divergence(docs, least_docs=8, top=5).collect())
    assert found == brute_force_divergence(rows, 8, 5)
    assert source_divergence(docs.limit(0)).count() == 0


def test_term_trees_share_equal_subtrees():
    counts = np.zeros((3, 1000), np.int64)
    counts[:, :3] = [[7, 1, 0], [7, 0, 1], [7, 1, 0]]
    trees = TermTrees(counts)
    assert trees.roots[0] == trees.roots[2] != trees.roots[1]
    assert all(len(halves) <= 8 for halves in trees.levels)
    tree, ours, theirs, times = trees.walk(0, np.array([1, 2]))
    assert {(t, a, b): n for t, a, b, n in zip(tree, ours, theirs, times)} == {
        (0, 7, 7): 1, (0, 1, 0): 1, (0, 0, 1): 1, (0, 0, 0): 997, (1, 7, 7): 1, (1, 1, 1): 1, (1, 0, 0): 998}


def test_probabilities_stay_exact_for_huge_counts():
    counts, total = [0, 12_345_678_901_234, 8_999_999_999_999_990], 9_000_000_000_000_000
    assert probability(np.array(counts), total).tolist() == [1 + 10**9 * (c + 5) // total for c in counts]


def brute_force_codes(vectors, parts=8, entries=16, rounds=6):
    """Codebooks, codes and errors with plain Python numbers; ``vectors`` are in the order of their ids."""
    width = len(vectors[0]) // parts
    cut = [[[int(np.floor(4096 * x)) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = [nearest(v[p], book)[1] for v in cut]
            for i in set(of):
                members = [v[p] for v, k in zip(cut, of) if k == i]
                book[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, ["".join(f"{i:02x}" for _, i in v) for v in found], [sum(d for d, _ in v) for v in found]


@pytest.mark.parametrize("n", [5, 300])
def test_vector_codes_match_brute_force(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(0, 0.2, (n, 16)).round(2).tolist()
    vectors[3] = vectors[4] = vectors[0]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    rows += [(-1, None, 1, "x"), (-2, [*vectors[1][:15], None], 1, "x"), (-3, [float("nan")] * 16, 1, "x"), (-4, [float("-inf")] * 16, None, "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").write.parquet(f"{tmp_path}/embeddings.parquet")
    books, codes, errors = brute_force_codes(vectors)
    per_label = [sum(e for k, e in enumerate(errors) if k % 3 == i % 3) for i in range(n)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = sorted(tuple(r) for r in vector_codes(spark, str(tmp_path)).collect())
    assert found == [(i, codes[i], errors[i], per_label[i], digest) for i in range(n)]


def test_vectors_of_unequal_length_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [0.5], "a"), (2, [], "b"), (None, [0.5, 1.0, -1.0], "c"), (1, [0.5], "a")], "vec_id long, embedding array<float>, error string")
    codebooks = fit_codebooks(vectors, parts=2, entries=4, rounds=2)
    assert codebooks.shape == (2, 4, 2)
    codes = [(r.vec_id, r.code, r.error) for r in encode_vectors(vectors, codebooks).collect()]
    assert codes[0] == codes[3] and len(codes) == 4 and all(c[2] == 0 for c in codes)
    assert encode_vectors(vectors.limit(0), fit_codebooks(vectors.limit(0))).count() == 0


def test_grid_cells_never_leave_out_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries, parts = rng.integers(-900, 900, (16, 4)), rng.integers(-2000, 2000, (3000, 4))
    entries[5] = entries[2]
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    book = Codebook(entries)
    for _ in range(2):
        index, least = book.nearest(parts)
        assert (index == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
    possible = book.possible(np.unique(parts >> 9, axis=0))
    assert possible.mean() < 0.6
