import hashlib
import random

import numpy as np

from kedai.llm.repeated_strings import LENGTH, find_starts, remove_repeated_strings, sort_strings


def brute_force(texts):
    """(bytes, removed, runs, digest of the rest) by id, from a dictionary of all strings of LENGTH bytes."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(data):
        for k in range(len(data[i]) - LENGTH + 1):
            first.setdefault(data[i][k:k + LENGTH], i)
    result = {}
    for i, text in data.items():
        gone = [False] * len(text)
        for k in range(len(text) - LENGTH + 1):
            if first[text[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = [True] * LENGTH
        rest = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result[i] = (len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return result


def cut(docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_strings(docs).collect()}


def test_repeated_strings_match_brute_force(docs_of, prose):
    draw = random.Random(5)
    passages = [prose(n, 50 + n) for n in (4, 6, 7, 12, 40)] + ["ä漢字" * 30, "=" * 200, "ab" * 60]
    texts = {i: " ".join(draw.choice([prose(draw.randrange(1, 9), 1000 + 10 * i + k), draw.choice(passages)]) for k in range(draw.randrange(12))) for i in range(150)}
    for i in range(200, 260):  # near copies: one text with a few characters changed
        changed = list(prose(60, 7))
        for _ in range(i % 5):
            changed[draw.randrange(len(changed))] = "#"
        texts[i] = "".join(changed)
    texts |= {300: None, 301: "", 302: "x" * 49, 303: "y" * 50, 304: "y" * 50, 305: "y" * 51, 306: prose(20_000, 3) + passages[4], 307: prose(20_000, 3)[:-1]}
    assert cut(docs_of(*texts.items())) == brute_force(texts)


def test_a_line_of_every_document_is_spread_over_ranges(spark, docs_of, prose):
    line = prose(14, 999)
    texts = {i: f"{prose(3, i)} {line} {prose(3, 5000 + i)}" for i in range(1500)}
    assert cut(docs_of(*texts.items())) == brute_force(texts)


def test_repeated_rows_missing_ids_and_empty_tables(docs_of, prose):
    rows = remove_repeated_strings(docs_of((1, prose(30)), (1, prose(30)), (None, prose(30)), (2, prose(30)))).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in rows) == [(0, False), (1, False), (1, False), (2, True)]
    assert remove_repeated_strings(docs_of((1, "x")).limit(0)).count() == 0


def test_every_window_has_a_start_and_equal_texts_have_equal_ones():
    texts = [np.random.default_rng(i).integers(97, 100, 700).astype(np.uint8) for i in (1, 2)]
    data = np.concatenate([texts[0], texts[1], texts[0]])
    first, count, lead, body = find_starts(data, np.array([0, 700, 1400, 2100]))
    covered = np.concatenate([np.arange(f, f + c) for f, c in zip(first, count)])
    assert covered.tolist() == [t * 700 + k for t in range(3) for k in range(651)]
    assert lead[first < 700].tolist() == lead[first >= 1400].tolist() and body[first < 700].tolist() == body[first >= 1400].tolist()


def test_multikey_quicksort():
    rows = np.random.default_rng(4).integers(0, 3, (500, 4)).astype(np.uint64)
    order, differs = sort_strings(list(rows.T))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert differs.tolist() == [True, *(np.diff(rows[order].astype(int), axis=0) != 0).any(axis=1)]
