"""Each corpus operator against a plain computation on small texts made up here,
with NULLs, empty and long texts, repeated rows and clashing column names."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm import fuzzy_lines, packing, rans, token_files, toxic_spans
from stationlake.llm.byte_bpe import ByteBpe, encode_texts, read_ranks
from stationlake.llm.chunk_fingerprints import containment, fingerprint
from stationlake.llm.digest_index import DigestIndex, deduplicate
from stationlake.llm.fuzzy_lines import drop_repeated_lines
from stationlake.llm.grouping import components, linked_groups
from stationlake.llm.hilbert_shards import hilbert_index, hilbert_shards, log_scale
from stationlake.llm.near_duplicates import near_duplicates
from stationlake.llm.repeated_passages import SuffixAutomaton, drop_repeated_passages
from stationlake.llm.token_ids import vocabulary
from stationlake.session import work_folder

random.seed(5)
LEXICON = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(3000)]


def prose(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(LEXICON) + own.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def edits(a: str, b: str) -> int:
    """The edit distance, by its definition."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


BASE = prose(1, 300)
EDITED = BASE.replace(BASE.split()[150], "changed", 1)
TEXTS = {
    1: BASE, 2: BASE, 3: EDITED, 4: "", 5: None, 6: "one", 7: prose(2, 20), 8: prose(3, 6000),
    9: prose(4, 60) + " " + " ".join(BASE.split()[40:110]) + " " + prose(5, 50), 10: "same same " * 60, 11: "É, it's 12 ünï. 日本語  \t x",
}


@pytest.fixture(scope="module")
def documents(spark):
    """With columns named like those that the operators make themselves."""
    rows = [(k, t, "x", k, "y") for k, t in TEXTS.items()] + [(None, "no id at all", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, offset int, removed_lines string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_token_files_round_trip(spark, documents, nothing):
    path = work_folder(spark, "test-token-files")
    token_files.write_token_files(documents, path, vocabulary(), end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark.read.schema(token_files.PAGES).parquet(path)).collect()}
    tokenizer, start = Tokenizer.from_str(vocabulary()), 0
    for doc_id, text in [(None, "no id at all"), *sorted(TEXTS.items())]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(nothing, path + "-none", vocabulary(), end_id=2)
    assert token_files.read_token_files(spark.read.schema(token_files.PAGES).parquet(path + "-none")).isEmpty()


def test_damaged_block_is_noticed():
    symbols = np.arange(5000, dtype=np.uint16) % 77
    table = rans.frequencies(symbols)
    block = bytearray(rans.encode(symbols, table)[0])
    assert np.array_equal(rans.decode([bytes(block)], table), symbols)
    block[-1] ^= 1
    with pytest.raises(ValueError):
        rans.decode([bytes(block)], table)


def test_packing_fills_sequences_without_gaps(documents, nothing):
    pieces = packing.token_pieces(documents, vocabulary(), end_id=1)
    rows = packing.pack(pieces.withColumn("offset", F.lit("old"))).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count() and rows.length.max() == packing.CAPACITY
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= packing.CAPACITY
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // packing.CAPACITY)
    assert packing.pack(packing.token_pieces(nothing, vocabulary(), end_id=1)).isEmpty()


def test_byte_bpe_decodes_to_the_text_and_equals_its_library(documents, nothing):
    import tiktoken

    from stationlake.llm.byte_bpe import PATTERN

    tokens = read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in encode_texts(documents, tokens).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text) and r.decoded == text.encode()
    assert encode_texts(nothing, tokens).isEmpty()
    assert ByteBpe.of(tokens).whole.get(b"no such token") is None


def test_suffix_automaton_counts_substrings():
    for _ in range(200):
        texts = [[random.randrange(3) for _ in range(random.randrange(1, 14))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text, 1)
        automaton.finish()
        seen = collections.Counter(tuple(t[i : i + 3]) for t in texts for i in range(len(t) - 2))
        for t in texts:
            assert automaton.repeated(t, 3) == sum(1 << i for i in range(len(t) - 2) if seen[tuple(t[i : i + 3])] > 1)


@pytest.mark.parametrize("shard", [2000, 1])
def test_repeated_passages_equal_counting_all_windows(documents, nothing, monkeypatch, shard):
    monkeypatch.setattr("stationlake.llm.repeated_passages.SHARD_PASSAGES", shard)
    words = {k: (t or "").encode().split() for k, t in TEXTS.items()}
    seen = collections.Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in drop_repeated_passages(documents).collect()}
    assert len(got) == len(TEXTS) + 1 and got[1].shard == "x"
    for k, w in words.items():
        covered = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in covered).decode()
        assert (got[k].text, got[k].n_words, got[k].n_removed) == (kept, len(w), len(covered))
    assert drop_repeated_passages(nothing).isEmpty()


def test_components_are_named_by_their_smallest_item(spark):
    own = random.Random(3)
    links = [(k, k + 1) for k in range(500, 520)] + [tuple(sorted(own.sample(range(400), 2))) for _ in range(180)]
    expected = {k: k for link in links for k in link}
    for _ in expected:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and {r.item: r.group_id for r in got} == expected
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_alike_members_of_a_crowded_bucket_are_always_joined(spark):
    # Items 2k and 2k + 1 are alike and unlike all others, so few meet a pivot.
    items = spark.range(600).select(F.lit(1).alias("bucket"), F.col("id").alias("item"), F.lit(600).alias("members"))
    counts = {k: np.bincount([k // 2 % 30, k // 60 + 30], [50, 50], 64).astype(np.int32).tobytes() for k in range(600)}
    table = spark.createDataFrame([(k, bytearray(c)) for k, c in counts.items()], "item long, counts binary")
    got = {r.item: r.group_id for r in linked_groups(items, lambda pairs: pairs.where("a DIV 2 = b DIV 2"), table).collect()}
    assert got == {k: k // 2 * 2 for k in range(600)}


def test_near_duplicates_join_copies_and_edits_only(documents, nothing):
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got[1] == (1, True) and got[2] == got[3] == (1, False)
    assert got[4] == (4, True) and got[5] == (4, False)  # no words at all
    assert all(got[k] == (k, True) for k in (6, 7, 8, 9, 10, 11)) and got[None] == (None, True)
    assert near_duplicates(nothing).isEmpty()


def test_repeated_lines_keep_one_occurrence(spark, nothing):
    long = " ".join(LEXICON[:80])
    rows = [(1, f"First Line!\n{long}\n\nown words here"), (2, f"first line\nother\n\n{long[:-1]}"), (2, f"first line\nother\n\n{long[:-1]}"), (3, None), (4, "first, line"), (None, "first line")]
    got = {(r.doc_id, r.text) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (1, rows[0][1]) in got and (3, None) in got and (4, "") in got and (None, "first line") in got
    assert {t.split("\n")[0] for k, t in got if k == 2} == {"other"}
    assert drop_repeated_lines(nothing).isEmpty()


def test_lines_are_taken_out_of_texts_without_python(spark):
    found = drop_repeated_lines(spark.createDataFrame([(1, "one line\n"), (2, "one line\n\nother\n"), (3, "\n")], "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in found.collect()} == {(1, "one line\n"), (2, "\nother\n"), (3, "\n")}
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_with_changed_words_are_removed(spark):
    lines = [[random.Random(k).choice(LEXICON) for k in range(40 * n, 40 * n + 14 + n % 30)] for n in range(90)]
    edited = [[("other" if i in range(3, 3 + (len(line) > 30) + 1) else w) for i, w in enumerate(line)] for line in lines]
    rows = [(1, "\n".join(map(" ".join, lines))), (2, "\n".join(map(" ".join, edited)))]
    alike = {n for n, (a, b) in enumerate(zip(lines, edited, strict=True)) if 10 * edits(" ".join(a), " ".join(b)) <= max(len(" ".join(a)), len(" ".join(b)))}
    removed = {r.doc_id: set(r.removed_lines) for r in fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(alike) > 60 and removed == {2: alike}


def test_what_is_kept_of_a_line_does_not_depend_on_its_neighbours():
    line = " ".join(LEXICON[:9])
    texts = [line, f"{line}\nnext words", f"before\n{line}", line]
    whole = pa.record_batch([pa.array(range(4)), pa.array(texts)], names=["doc_id", "text"])
    rows = [r for batch in fuzzy_lines._lines(iter([whole, whole.slice(0, 1)])) for r in batch.to_pylist()]
    same = [{k: v for k, v in r.items() if k not in ("doc_id", "line")} for r in rows if (r["doc_id"], r["line"]) in {(0, 0), (1, 0), (2, 1), (3, 0)}]
    assert len(same) == 5 and all(r == same[0] for r in same)


def test_fingerprints_survive_edits(spark):
    rows = spark.createDataFrame([(BASE, "inserted " + BASE, prose(9, 300)), (None, "", "x")], "a string, b string, c string")
    made = fingerprint(rows, {"a": "fa", "b": "fb", "c": "fc"}, {"ab": ("a", "b"), "ac": ("a", "c")})
    made = made.select("ab", "ac", containment("fa", "fb").alias("near"), containment("fa", "fc").alias("far")).collect()
    assert made[0].near > 0.9 and made[0].far < 0.05 and (made[1].near, made[1].far) == (1.0, 0.0)
    assert all((r.ab, r.ac) == (r.near, r.far) for r in made)


def test_curve_visits_neighbours_and_shards_are_even(spark, documents, nothing):
    points = spark.createDataFrame([(a, b, c) for a in range(4) for b in range(4) for c in range(4)], "a int, b int, c int")
    rows = points.withColumn("i", hilbert_index([F.col("a"), F.col("b"), F.col("c")], 2)).orderBy("i").collect()
    assert [r.i for r in rows] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(p[:3], q[:3], strict=True)) == 1 for p, q in zip(rows, rows[1:], strict=False))
    placed = hilbert_shards(documents, [log_scale(F.length("text")), log_scale(F.col("doc_id"))], 5).toPandas()
    assert sorted(placed.groupby("shard").size()) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in placed.groupby("shard").slot.apply(list))
    assert hilbert_shards(nothing, [log_scale(F.col("doc_id")), log_scale(F.col("offset"))], 5).isEmpty()


def test_digest_index_remembers_earlier_loads(spark, documents, nothing):
    index = DigestIndex(spark, work_folder(spark, "test-index"), buckets=4)
    first = {r.doc_id: r for r in deduplicate(documents, index).collect()}
    assert len(first) == len(TEXTS) + 1
    assert (first[2].keep_id, first[2].kept, first[2].group_size) == (1, False, 2) and first[5].keep_id == 4
    assert first[1].text_sha256 == hashlib.sha256(" ".join(BASE.split()).encode()).hexdigest() or BASE[-1].isspace()
    later = spark.createDataFrame([(0, BASE), (90, "new"), (91, "new")], "doc_id long, text string")
    for _ in range(2):  # a load that is run again decides the same
        assert {r.doc_id: r.keep_id for r in deduplicate(later, index).collect()} == {0: 1, 90: 90, 91: 90}
    assert deduplicate(nothing, index).isEmpty()


def test_toxic_words_are_found_in_unseen_texts(spark, nothing):
    # Made up for the test: "grubol" and "snevik" stand for insults.
    rows = [(k, prose(100 + k, 40) + (" Grubol, snevik!" if k % 3 == 0 else "") + " " + prose(900 + k, 9)) for k in range(180)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxic_spans.fit_documents(table, labels)
    got = {r.doc_id: r for r in toxic_spans.score_toxicity(table.union(spark.createDataFrame([(999, None)], "doc_id long, text string")), model).collect()}
    assert all((got[k].score >= toxic_spans.THRESHOLD) == (k % 3 == 0) for k in range(120, 180)) and got[999].score < 0.3
    span = got[120].spans[0]
    assert rows[120][1][span.start : span.end].lower().startswith("grubol")
    assert toxic_spans.score_toxicity(nothing, toxic_spans.fit_documents(nothing, labels.limit(0))).isEmpty()


def test_marginals_equal_summing_over_all_tag_sequences():
    scores, moves = np.array([0.3, -1.2, 2.0, 0.1]), np.array([[1.5, 0.4], [0.7, 2.0]])
    total, toxic = 0.0, np.zeros(4)
    for tags in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(s for s, t in zip(scores, tags, strict=True) if t)) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:], strict=False)])
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxic_spans.marginals(scores, np.array([0, 4]), moves), toxic / total)


def test_checksums_of_ids_are_those_of_32_bit_integers(spark):
    data = np.array([1, 70000], "<u4").tobytes()
    assert spark.range(1).select(F.crc32(F.lit(data))).first()[0] == zlib.crc32(data) and "TOKENIZER_DIR" in os.environ
