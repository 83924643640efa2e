"""The document operators against plain Python on small made-up rows."""

import math
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge.llm import decontamination
from martforge.llm.context_tree import GROUP_CHUNKS, score_documents
from martforge.llm.decontamination import drop_contaminated, find_contamination
from martforge.llm.licences import NOTICES, TEXTS, known_licences, licence_matches
from martforge.llm.mixture import mixed_documents, take_mixture
from martforge.llm.quality_classifier import fit_quality, keep_good, quality_scores
from martforge.llm.repetition import keep_varied, repetition_report
from martforge.llm.similarity_join import keep_one_of_each, near_duplicates
from martforge.llm.token_lengths import length_histogram, length_quantile, truncated_total
from martforge.sources.workspace import checkpoint_root

VOCABULARY = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim vox nub pek".split()]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    """Words in an order that looks random and is the same each time."""
    return [VOCABULARY[zlib.crc32(f"{seed} {i}".encode()) % len(VOCABULARY)] for i in range(n)]


def edited(words: list[str], every: int) -> list[str]:
    return [w if i % every else "changed" for i, w in enumerate(words, 1)]


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up documents: prose, exact and near copies, repeated lines, and odd ones."""
    base, long = prose(0, 200), prose(1, 30_000)
    line = " ".join(prose(2, 12))
    return {
        1: " ".join(base),
        2: " ".join(base).upper(),
        3: " ".join(edited(base, 90)),
        4: " ".join(edited(base, 9)),
        5: " ".join(prose(3, 120)) + "\n" + line,
        6: "\n".join([line] * 9),
        7: " ".join(long),
        8: " ".join(long[:-3]),
        9: None,
        10: "",
        11: " \n\t ",
        12: "two words",
        13: "Two  words",
        14: "é # $ | <b> \x0b ünï " * 20,
        15: " ".join(prose(4, 80)) + "\n" + line + "\n" + line,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[0], (None, "no id", "en", "s1", 0)], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = {i: shingles(t) for i, t in texts.items()}
    rows = [*texts, 1]
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    for i in texts:
        near = [j for j in rows if sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
        assert found[i].n_links == max(len(near) - 1, 0), i
        assert found[i].class_id == min([i, *near])
    assert found[None].class_id is None and found[None].n_links == 0
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(nothing).count() == 0
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if i is None or found[i].class_id == i}


def test_near_duplicates_of_a_group_over_many_blocks(spark, monkeypatch):
    from martforge.llm import similarity_join

    monkeypatch.setattr(similarity_join, "BLOCK_WORDS", 500)
    base = prose(5, 150)
    texts = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = [shingles(t) for _, t in texts]
    for row in found:
        near = sum(5 * len(sets[row.doc_id] & s) >= 4 * len(sets[row.doc_id] | s) for s in sets) - 1
        assert (row.class_id, row.n_links) == (0, near)


def test_links_count_once_when_a_block_is_empty(spark, monkeypatch):
    from martforge.llm import similarity_join

    monkeypatch.setattr(similarity_join, "BLOCK_WORDS", 200)
    texts = [(2 * i + j, " ".join(prose(50 + i, 150) + ["more"] * j)) for i in range(8) for j in (0, 1)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(i, i - i % 2, 1) for i in range(16)]


def test_repetition_report_equals_a_plain_count(docs, texts, nothing):
    for row in repetition_report(docs).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        for n, share in zip(range(5, 11), row.ngram_coverage):
            seen, inside = set(), set()
            for i in range(len(words) - n + 1):
                gram = tuple(words[i : i + n])
                inside |= set(range(i, i + n)) if gram in seen else set()
                seen.add(gram)
            assert share == pytest.approx(sum(len(words[i]) for i in inside) / max(row.word_chars, 1))
        assert row.kept == (not row.base_failed and max(row.line_coverage, *row.ngram_coverage) <= 0.25)
    kept = keep_varied(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 15}
    assert repetition_report(nothing).count() == 0


def test_benchmark_copies_are_found(spark, docs, nothing):
    item, short = prose(6, 40), prose(7, 20)
    items = [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "too short"), (5, " ".join(prose(8, 30)))]
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    around = prose(9, 300)
    planted = {
        101: around[:150] + [w.upper() + "," for w in item] + around[150:],
        102: around[:5] + edited(item, 8) + around[5:],
        103: short,
        104: around[:100] + short[:4] + around[100:],
        105: prose(10, 500) + item[:18] + ["added", "words"] + item[18:],
    }
    rows = [(i, " ".join(t), "en", "s", 0) for i, t in planted.items()]
    dirty = docs.unionByName(spark.createDataFrame(rows, COLUMNS))
    found = {(r.doc_id, r.item_id): r for r in find_contamination(dirty, benchmark).collect()}
    assert set(found) == {(101, 1), (102, 1), (103, 2), (105, 1)}
    assert found[101, 1].score == 1 and found[101, 1].end_word == 189
    assert found[102, 1].score == pytest.approx((2 * 35 - 4) / 80)  # the last edit lies at the end
    assert found[105, 1].score == pytest.approx((2 * 40 - 2) / 80)
    kept = drop_contaminated(dirty, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() + 1
    assert find_contamination(nothing, benchmark).count() == 0 == find_contamination(docs, benchmark.limit(0)).count()


def test_edited_copies_are_found_beside_exact_ones(spark):
    items = {every: prose(20 + every, 60) for every in (5, 6, 7)}
    rows = [(i, " ".join(item)) for i, item in items.items()] + [(10 * i, " ".join(edited(item, i))) for i, item in items.items()]
    # Two texts share an id, and one of them holds the copy.
    rows += [(8, " ".join(items[5][:4] + prose(41, 90))), (8, " ".join(items[5])), (9, " ".join(items[5])), (9, " ".join(items[5][:4] + prose(42, 90)))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 5), (6, 6), (7, 7), (50, 5), (60, 6), (70, 7), (8, 5), (9, 5)}


def test_rows_are_dropped_one_by_one(spark):
    a, b, c, item = (" ".join(prose(70 + i, 100)) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, a), (None, item), (None, item), (4, item), (4, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    assert kept(keep_one_of_each(docs)) == sorted([(1, a), (2, b), (3, c), (4, item), (4, "other words")], key=str)
    clean = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept(clean) == sorted([row for row in rows if row[1] != item], key=str)


def test_mixture_meets_its_targets(docs, nothing):
    rows = mixed_documents(docs, (3, 1, 2), 1.5, 2.0).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixed_documents(docs, (3, 1, 2), 1.5, 2.0).collect()))
    assert len(rows) == docs.count()
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len(WORD.findall(row.text or ""))
    # By hand: the source without a name has nearly all words' excess to give, and s1 and s2 may fill up.
    left, free, targets = 1.5 * sum(sizes.values()), {"s1": 3, "s2": 1, None: 2}, {}
    while full := {s for s, w in free.items() if 2 * sizes[s] <= left * w / sum(free.values())}:
        for source in full:
            targets[source] = 2 * sizes[source]
            left -= targets[source]
        free = {s: w for s, w in free.items() if s not in full}
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken = Counter()
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    clash = take_mixture(docs.withColumn("taken", F.lit("x")), (3, 1, 2), 1.5, 2.0)
    assert clash.columns == [*docs.columns, "taken", "repetitions"] and dict(clash.dtypes)["taken"] == "bigint"
    assert mixed_documents(nothing, (3, 1, 2), 1.5, 2.0).count() == 0


def test_quality_is_learned(spark, nothing):
    junk = lambda i: " ".join(w + "###" for w in prose(i, 60))
    rows = [(i, junk(i) if i % 4 == 0 else " ".join(prose(i, 60)), "en", "s", 0) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "en", "s", 0), (901, "", "en", "s", 0)], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(120, 200))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert keep_good(docs, model, 0.5).columns == docs.columns
    assert quality_scores(nothing, model).count() == 0
    alone = quality_scores(docs, fit_quality(docs, labels.where("label = 1"))).distinct().collect()
    assert min(r.score for r in alone) > 0.9
    assert fit_quality(nothing, labels).slope == 0


def test_language_scores(spark, docs, texts, nothing):
    training = F.col("doc_id") % 4 != 0
    rows = {r.doc_id: r for r in score_documents(docs, training).collect()}
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + ["\n"] for i, t in texts.items()}
    counts = Counter(w for i in [*texts, 1] if i % 4 for w in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), rel=1e-5)
        assert rows[i].score < 0
    assert rows[8].score > rows[8].base_score  # its words come in an order seen in training
    assert score_documents(docs, training).count() == docs.count()
    assert score_documents(nothing, training).count() == 0
    unlearned = score_documents(docs.where("doc_id = 12"), F.lit(False)).first()
    assert unlearned.score == pytest.approx(10 * 8 * math.log10(0.5)) and unlearned.n_known == 0


def test_language_scores_store_few_chunks_in_a_row_group(spark):
    import pyarrow.parquet as pq

    setting, root = "spark.sql.execution.arrow.maxRecordsPerBatch", Path(checkpoint_root(spark)) / "context-tree"
    rows, before = [(i, " ".join(prose(i, 20))) for i in range(7)], set(root.glob("*"))
    records = spark.conf.get(setting)
    spark.conf.set(setting, 1)  # each text is a chunk then
    try:
        scores = score_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), F.lit(True)).collect()
    finally:
        spark.conf.set(setting, records)
    (folder,) = set(root.glob("*")) - before
    (file,) = (pq.ParquetFile(path).metadata for path in folder.glob("chunks/*.parquet"))
    assert len(scores) == file.num_rows == 7
    assert max(file.row_group(i).num_rows for i in range(file.num_row_groups)) <= GROUP_CHUNKS


def test_next_byte_probabilities_sum_to_one():
    import numpy as np

    from martforge.llm.context_tree import Level, _counted, build_levels, byte_runs, log10_probabilities

    data = np.frombuffer(b"\n" * 5 + b"abracadabra abracadabra\n" * 3, np.uint8)
    runs, counts = _counted(byte_runs(data), np.ones(len(data) - 5, np.int64))
    levels = build_levels(runs, counts)
    for depth in (1, 0):
        below = levels[depth + 1]
        level = Level.of_runs(runs, counts, depth)
        level.mix_below(np.bincount(np.searchsorted(level.keys, below.parents()), below.log_mixed, len(level.keys)))
        levels[depth] = level
    for context in (b"cadab", b"zzzzz", b"zzabr"):
        head = int.from_bytes(context[::-1], "big") << 8
        asked = np.arange(256, dtype=np.uint64) | np.uint64(head)
        assert (10 ** log10_probabilities(asked, levels)).sum() == pytest.approx(1)


def test_licences_by_normal_form(spark, docs, nothing):
    known = known_licences(spark)
    mit = known.where("licence = 'MIT' and length(text) > 500").first().text
    other = mit.upper().replace("LICENSE", "LICENCE").replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 A. N. Author").replace(", ", " , ").replace("\n\n", "\n")
    rows = [(201, other), (202, mit + " more"), (203, "Some text\n\n  released under the mit licence\nAll rights reserved."), (204, mit), (204, mit)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licence", F.lit(1))
    found = [(r.doc_id, r.licence, r.notices) for r in licence_matches(odd, known).orderBy("doc_id").collect()]
    assert found == [(201, "MIT", []), (202, None, []), (203, None, ["MIT", "all-rights-reserved"]), (204, "MIT", []), (204, "MIT", [])]
    plain = licence_matches(docs, known)
    assert plain.count() == docs.count() and plain.where("licence is not null or size(notices) > 0").count() == 0
    assert licence_matches(nothing, known).count() == 0


def test_long_licences_and_their_notices(spark):
    known = known_licences(spark)
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    texts = [(TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in names]
    rows = [(i, text) for i, text in enumerate(texts)] + [(10 + i, textwrap.fill(text, 47 + i)) for i, text in enumerate(texts[4:], 4)]
    rows += [(20, "\n\n".join(" ".join(part.split()) for part in texts[0].split("\n\n"))), (21, texts[2].partition("END OF TERMS")[0])]
    rows.append((30, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.'))
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
    rows.append((31, "Name\n" + textwrap.fill(gpl + " the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", 70) + "\n\nMore"))
    found = {r.doc_id: r for r in licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [found[i].licence for i in range(6)] == names
    assert [found[i].licence for i in (14, 15, 20, 21)] == ["MPL-2.0", "CC0-1.0", "Apache-2.0", "GPL-3.0"]
    assert (found[30].notices, found[31].notices) == (["Apache-2.0"], ["GPL-3.0"])


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 12, 100]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).cache()
    for row in histogram.collect():
        assert row.documents == lengths.count(row.n_tokens) and row.total_tokens == sum(lengths)
        assert row.documents_from == sum(n >= row.n_tokens for n in lengths)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
    assert truncated_total(histogram, 10) == sum(min(n, 10) for n in lengths)
    assert length_quantile(histogram, 0.5) == 3 and length_quantile(histogram.limit(0), 0.5) is None


def _plain_alignment(item, passage):
    """Smith-Waterman score by its textbook recurrence, as a share of the item's own."""
    above, best = [0] * (len(passage) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(passage, 1):
            row.append(max(0, above[j - 1] + (2 if a == b else -1), above[j] - 1, row[-1] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


@pytest.mark.parametrize("step", range(3, 9))
def test_copies_with_every_few_words_changed(spark, step):
    # Made-up words.
    item = [f"word{i}" for i in range(60)]
    copy = [f"other{i}" if i % step == step - 1 else word for i, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 70 + copy + ["after"] * 9))], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(row["doc_id"], row["item_id"]) for row in found] == [(1, 5)]
    assert found[0]["score"] == pytest.approx(_plain_alignment(item, copy))


def test_random_edits_against_full_alignment(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [[draw.choice(words) for _ in range(draw.randint(12, 60))] for _ in range(40)]
    texts = []
    for number in range(240):
        rate, copy = draw.uniform(0.05, 0.4), []
        for word in items[number % 40]:
            edit = draw.random() / rate
            copy += [word] if edit > 1 else [draw.choice(words)] if edit < 0.5 else [] if edit < 0.75 else [word, draw.choice(words)]
        texts.append([draw.choice(words) for _ in range(30)] + copy + [draw.choice(words) for _ in range(30)])
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(row["doc_id"], row["item_id"]): row["score"] for row in find_contamination(docs, benchmark).collect()}
    want = {(i, i % 40): _plain_alignment(items[i % 40], text) for i, text in enumerate(texts)}
    want = {pair: score for pair, score in want.items() if score >= 0.5}
    assert got.keys() <= want.keys() and all(got[pair] == pytest.approx(want[pair]) for pair in got)
    assert len(got) >= 0.95 * len(want) > 100


def test_an_everyday_phrase_leads_to_few_alignments(spark, monkeypatch):
    item = " ".join(["at the end of the day"] + [f"item{i}" for i in range(30)])
    docs = spark.createDataFrame([(i, " ".join([f"d{i}x{j}" for j in range(40)]) + " at the end of the day") for i in range(200)] + [(500, item)], "doc_id long, text string")
    counted = spark.sparkContext.accumulator(0)
    whole = decontamination._aligned

    def aligned(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield from whole([batch])

    monkeypatch.setattr(decontamination, "_aligned", aligned)
    assert [row["doc_id"] for row in find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [500]
    assert counted.value <= 5


def test_stages_keep_columns_with_clashing_names(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(7, text, "s", 70, "a", "b"), (7, text + " more", "s", 71, "c", "d"), (None, "another text here", "s", 72, "e", "f"), (9, "three words only", None, 73, "g", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key long, _taken string, Taken string")
    assert sorted(row["row_key"] for row in keep_one_of_each(docs).collect()) in ([70, 72, 73], [71, 72, 73])
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(row["row_key"] for row in kept.collect()) == [72, 73]
    mixed = take_mixture(docs, (1,), 1.5, 2.0).collect()
    assert {row["row_key"] for row in mixed} == {70, 71, 72, 73}
    for row in mixed:
        size = len(row["text"].split())
        assert 0 < row["taken"] <= 2 * size and row["repetitions"] == pytest.approx(row["taken"] / size) and row["_taken"] in "aceg"


@pytest.mark.parametrize("width", [12, 30, 70])
def test_notices_wrapped_at_any_width(spark, width):
    notice = NOTICES["GPL-3.0"][0]
    docs = spark.createDataFrame([(1, "A title\n\n" + textwrap.fill(notice, width) + "\nAnd more.")], "doc_id long, text string")
    assert licence_matches(docs, known_licences(spark)).first()["notices"] == ["GPL-3.0"]
