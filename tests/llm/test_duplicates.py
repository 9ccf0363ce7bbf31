import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kedai.llm.components import checkpointed, connected_components, stored
from kedai.llm.decontaminate import find_leaks
from kedai.llm.jaccard_join import _unconnected, _with_entries_before, jaccard_classes, profile_codes, profile_documents
from kedai.llm.passages import merge_spans, remove_repeats, repeated_paragraphs


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute_force_classes(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_copies_match_brute_force(docs_of, prose):
    base = prose(200).split()
    texts = {i: " ".join(base[:k] + [f"new{i}"] + base[k + 1:]) for i, k in enumerate(range(3, 190, 12))}
    texts |= {50: " ".join(base), 51: " ".join(base).upper(), 52: " ".join(base[:170]), 53: " ".join(base[:100]), 60: "a b", 61: "A  b",
              62: "a b c d e f g h", 63: "a b c d e f g", 70: "", 71: None, 80: prose(30, 2), 81: prose(31, 2)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(docs_of(*texts.items())).collect()}
    assert got == brute_force_classes(texts)


def test_near_copies_of_an_empty_table(docs_of):
    assert jaccard_classes(docs_of((1, "x")).limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut_once(docs_of, prose):
    passage = prose(60, 9)
    docs = docs_of((1, f"{prose(40, 1)} {passage} {prose(9, 2)}"), (2, f"{prose(33, 3)}\n{passage}"), (3, prose(300, 4)),
                   (4, None), (5, ""), (6, f"{prose(60, 5)} {prose(60, 5)}"))
    found = {r.doc_id: r for r in repeated_paragraphs(docs).collect()}
    assert set(found) == {1, 2} and not found[1].removed and found[2].removed == found[2].repeated
    before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, remove_repeats(docs)))
    assert len(after[2]) < len(before[2]) and passage not in after[2]
    assert {i: t for i, t in after.items() if i != 2} == {i: t for i, t in before.items() if i != 2}


def test_repeated_passages_are_cut_from_first_to_last_word(docs_of, prose):
    passages = {i: prose(n, 100 + i) for i, n in enumerate((51, 52, 60, 75, 100, 300))}
    docs = docs_of(*((i, f"{prose(40, i)} {p} {prose(30, 20 + i)}") for i, p in passages.items()),
                   *((50 + i, f"{prose(35, 50 + i)} {p} {prose(45, 70 + i)}") for i, p in passages.items()))
    after = {r.doc_id: r.text.split() for r in remove_repeats(docs).collect()}
    for i, passage in passages.items():
        assert " ".join(after[i]) == f"{prose(40, i)} {passage} {prose(30, 20 + i)}"
        assert after[50 + i] == f"{prose(35, 50 + i)} {prose(45, 70 + i)}".split()


def test_a_passage_is_cut_whole_when_other_documents_hold_its_parts(docs_of, prose):
    passage = prose(200, 9).split()
    docs = docs_of((1, " ".join(passage[:90])), (2, " ".join(passage[90:])), (3, f"{prose(30, 1)} {' '.join(passage)}"),
                   (4, f"{' '.join(passage)} {prose(30, 2)}"))
    after = {r.doc_id: r.text.split() for r in remove_repeats(docs).collect()}
    assert after == {1: passage[:90], 2: passage[90:], 3: prose(30, 1).split(), 4: prose(30, 2).split()}


def test_paragraphs_with_a_changed_word_are_found(docs_of, prose):
    rows = []
    for i in range(20):
        words = prose(52 if i % 2 else 60, 100 + i).split()
        changed = words[:len(words) // 2] + ["other"] + words[len(words) // 2 + 1:]
        rows += [(i, f"{prose(25, i)}\n{' '.join(words)}"), (50 + i, f"{' '.join(changed)}\n{prose(25, 50 + i)}")]
    rows += [(90, f"{prose(22, 90)}\n{prose(30, 91)}"), (91, f"{prose(22, 90)}\n{prose(30, 92)}")]
    after = {r.doc_id: r.text.split() for r in remove_repeats(docs_of(*rows)).collect()}
    assert all(after[50 + i] == prose(25, 50 + i).split() for i in range(20)) and after[91] == prose(30, 92).split()
    assert all(after[i] == text.split() for i, text in rows if i < 50 or i == 90)


def test_similar_paragraphs_are_found_among_unlike_ones_with_a_common_phrase(docs_of, prose):
    phrase = prose(30, 99)
    rows = [(i + 50 * k, f"{phrase} {prose(14, i)} end{k}") for i in range(40) for k in (0, 1)]
    found = {r.doc_id: r.removed for r in repeated_paragraphs(docs_of(*rows)).collect()}
    assert all([(s.start, s.end) for s in found[50 + i]] == [(0, 45)] for i in range(40))


@pytest.mark.parametrize("kept, found", [(40, True), (34, True), (26, False)])
def test_leaks_need_most_of_an_item(spark, docs_of, prose, kept, found):
    item = prose(40, 1).split()
    items = spark.createDataFrame([(7, " ".join(item), 1), (8, None, 1), (9, "too short", 1)], "item_id int, text string, doc_id int")
    docs = docs_of((1, f"{prose(3000, 2)} {' '.join(item[:kept]).upper()} {prose(50, 3)}"), (2, None), (3, "too short"))
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(1, 7)] * found
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_short_repeated_lines_are_cut_whatever_other_columns_are_called(docs_of, prose):
    docs = docs_of((1, f"{prose(30, 1)}\n{prose(19, 9)}"), (2, f"{prose(19, 9)}\n{prose(30, 2)}")).withColumnsRenamed({"hash": "_id", "words": "removed"})
    after = {r.doc_id: (r.text.split(), r["_id"], r.removed) for r in remove_repeats(docs).collect()}
    assert after == {1: (prose(30, 1).split() + prose(19, 9).split(), "x", "y"), 2: (prose(30, 2).split(), "x", "y")}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_entries_with_the_same_members_are_compared_once(spark):
    members = spark.createDataFrame([(e, i, 10) for e in range(5) for i in (1, 2, 3)] + [(9, 1, 10), (9, 4, 10)], "entry long, id long, size int")
    left = _unconnected(members, spark.createDataFrame([(1, 1), (2, 1)], "node long, component long"))
    assert sorted((r.id, r.part) for r in left.collect()) == [(1, 1), (1, 1), (2, 1), (3, 3), (4, 4)]


def test_documents_that_share_many_entries_meet_once(spark):
    entries = [(e, i) for e in range(40) for i in (1, 2)] + [(e, 1) for e in range(40, 60)] + [(e, 3) for e in range(59, 80)]
    members = _with_entries_before(spark.createDataFrame(entries, "entry long, id long"))
    pairs = members.alias("x").join(members.alias("y"), F.expr("x.entry = y.entry and x.id < y.id and not arrays_overlap(x.before, y.before)"))
    assert sorted(map(tuple, pairs.select("x.id", "y.id").collect())) == [(1, 2), (1, 3)]


def test_spans_of_many_documents_are_merged_at_once():
    spans = [[(5, 9), (0, 2), (2, 4), (6, 7)], [], [(0, 3)], [(8, 9), (1, 8)]]
    lists = pa.array([[{"start": x, "end": y} for x, y in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
    merged = [[(x["start"], x["end"]) for x in s] for s in merge_spans(lists).to_pylist()]
    assert merged == [[(0, 4), (5, 9)], [], [(0, 3)], [(1, 9)]]


def test_profile_codes_differ_by_no_more_bits_than_sets_by_shingles(spark, docs_of, prose):
    words = prose(400).split()
    texts = {i: " ".join(words[:400 - i] + [f"new{k}" for k in range(i)]) for i in (0, 1, 7, 40, 200)}
    profiles = profile_documents(docs_of(*texts.items()).select(F.col("doc_id").cast("long").alias("id"), "text"))
    codes = {r.id: [v % 2**64 for v in r[1:]] for r in profile_codes(profiles).collect()}
    for i, text in texts.items():
        apart = sum((x ^ y).bit_count() for x, y in zip(codes[0], codes[i]))
        assert apart <= len(shingles(texts[0]) ^ shingles(text)) and (apart > 0) == (i > 0)


def test_finished_steps_keep_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in name}

    before = shuffle_files()
    rows = spark.range(1000).repartition(4, "id")
    kept = checkpointed(rows)
    with stored(rows) as table:
        assert shuffle_files() <= before
        assert kept.count() == table.count() == 1000
