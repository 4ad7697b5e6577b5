"""Training-data operators against plain computations over small texts. All texts here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import chat, decontamination, language, line_duplicates, mixing, near_duplicates, quality_model, warc
from paylens.llm.language_model import good_turing, model_scores
from paylens.llm.quality_rules import clean_lines
from paylens.llm.words import ALPHANUMERIC, BLANK_PARTED, words

DOCS = "doc_id long, text string, lang string, source string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree tonight"


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i])
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    return [None, "", " \n\t ", "x", "x", "é" * 50, PROSE, PROSE, "word " * 3000, "a\n\nb\n"]


@pytest.mark.parametrize("codes, pattern", [(BLANK_PARTED, rb"[^\x20\x09-\x0D]+"),
                                            (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_equal_the_regular_expression(codes, pattern):
    draw = random.Random(1)
    texts = [None, "x" * 200_000, *("".join(draw.choice("aAbé \t\n€x.0") for _ in range(draw.randint(0, 200))) for _ in range(300))]
    found, names = words(pa.array(texts), codes), {}
    expected = [(i, w) for i, t in enumerate(texts) for w in re.findall(pattern, (t or "").encode().lower())]
    assert [i for i, _ in expected] == found.text.tolist()
    assert all(names.setdefault(w, h) == h for (_, w), h in zip(expected, found.hash)) and len(set(names.values())) == len(names)


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(2)
    texts = ["w " * draw.randint(1, 60) for _ in range(600)] + [None, ""]
    frame = docs(spark, texts, source=[draw.choice("aab") for _ in range(601)] + [None])
    for block_rows in (1000, 50):
        mix = mixing.mix_sources(frame, (1, 2, 3), block_rows=block_rows).toPandas()
        again = mixing.mix_sources(frame, (1, 2, 3), block_rows=block_rows).toPandas()
        assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies)) and mix.copies.max() <= 3
        taken = (mix.copies * mix["size"]).groupby(mix.source).sum()
        target = mix.groupby("source").target.first()
        assert ((taken - target).abs() <= 60).all() and math.isclose(target.sum(), mix["size"].sum())


def test_settling_keeps_expectations():
    draw = np.random.default_rng(3)
    size = np.array([50.0, 30, 20, 10, 5])
    parts = [mixing.settle_block(size, 0.3, draw.random(5)) for _ in range(20_000)]
    assert np.abs(np.mean(parts, axis=0) - 0.3).max() < 0.02
    assert all(math.isclose((p * size).sum(), 0.3 * size.sum()) for p in parts[:100])


def test_line_cleaning(spark):
    good = ". ".join([PROSE] * 1) + ". " + " ".join(f"word{i}" for i in range(60)) + "."
    menu = "home | news | about | contact | terms | help | shop | jobs | press | blog | faq | map | login"
    rows = clean_lines(docs(spark, [good, good + "\n" + menu, "\n".join([menu + str(i) for i in range(9)]), *odd_texts()])).collect()
    verdicts = [r.cleaning.kept for r in rows]
    assert verdicts[:3] == [True, True, False]
    assert rows[1].cleaning.clean_text == good and rows[1].cleaning.faults.navigation == 1
    assert not any(verdicts[3:9]) and rows[11].cleaning.n_repeat_words == 3000


def test_quality_rules_learn_a_threshold(spark):
    texts = [PROSE + f" {i}" if i % 2 else "### *** $$$ " * (5 + i % 7) for i in range(120)]
    frame = docs(spark, texts + odd_texts()).select("doc_id", quality_model.text_statistics("text").alias("s")).select("doc_id", "s.*")
    model = quality_model.fit_rules(frame.where("doc_id < 100").withColumn("label", (F.col("doc_id") % 2).cast("int")))
    scores = [r.score for r in frame.select("doc_id", model.score().alias("score")).orderBy("doc_id").collect()]
    assert all((s > 0.5) == bool(i % 2) for i, s in enumerate(scores[:120])) and all(0 <= s <= 1 for s in scores)
    one_class = quality_model.fit_rules(frame.withColumn("label", F.lit(1)))
    assert one_class.rules == ()


def test_probabilities_equal_katz_backoff(spark):
    """Each score against the definition, whose probabilities after a history sum to one."""
    texts = ["a b a c", "a b b", "b a", "c a b a", None, "A b a", "new a new", "c c"]
    scores = {r.doc_id: r.score for r in model_scores(docs(spark, texts), F.col("doc_id") < 5).collect()}
    tokens = [[*(t or "").lower().split(), "</s>"] for t in texts]
    single = Counter(w for t in tokens[:5] for w in t)
    pair = Counter(p for t in tokens[:5] for p in zip(["<s>", *t], t))
    history, n = Counter(h for h, _ in pair.elements()), sum(single.values())
    classes = lambda counts: [sum(min(c, 6) == r for c in counts.values()) for r in range(1, 7)]
    kept = lambda count, counts: good_turing(classes(counts))[min(count, 6) - 1] * count
    unknown = 1 - sum(kept(c, single) for c in single.values()) / n
    alone = lambda w: kept(single[w], single) / n if single[w] else unknown

    def after(h, w):
        if not history[h]:
            return alone(w)
        if pair[h, w]:
            return kept(pair[h, w], pair) / history[h]
        seen = [x for g, x in pair if g == h]
        return (1 - sum(kept(pair[h, x], pair) for x in seen) / history[h]) / (1 - sum(map(alone, seen))) * alone(w)

    for h in ("<s>", "a", "b", "c", "new"):
        assert math.isclose(sum(after(h, w) for w in [*single, "unknown"]), 1)
    for i, t in enumerate(tokens):
        assert math.isclose(scores[i], sum(math.log10(after(h, w)) for h, w in zip(["<s>", *t], t)))


def test_every_text_without_an_id_has_its_own_probability(spark):
    rows = spark.createDataFrame([(1, "a b a"), (None, "a b"), (None, "b"), (None, None)], "doc_id long, text string")
    scored = model_scores(rows, F.col("doc_id") > 0).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in scored) == [(0, 1, 4), (0, 2, 4), (0, 3, 4), (1, 4, 4)]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (2, None, "same"), (3, "u\r\nx", None), (4, "v", "\r\n\r\nWARC/1.1\r\n"),
                                   (5, "w", "é" * 70_000)], "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.archive_pages(pages, scratch).collect()}
    assert {i: r.payload_bytes for i, r in back.items()} == {1: 4, 2: 4, 3: 0, 4: 14 + 0, 5: 140_000}
    assert (back[2].record_type, back[2].refers_to) == ("revisit", 1) and back[1].record_type == "response"
    assert back[5].payload_digest == warc.payload_digest(("é" * 70_000).encode())


def test_benchmark_matches(spark):
    items = spark.createDataFrame([(1, PROSE), (2, "tiny item"), (3, None), (4, "never seen anywhere")], "item_id long, text string")
    texts = ["intro " + PROSE.upper() + " outro", "a tiny, item!", PROSE[:40], *odd_texts()]
    for block_chars in (1 << 20, 20):
        found = decontamination.find_matches(docs(spark, texts), items, block_chars=block_chars).orderBy("doc_id")
        rows = found.select("n_words", "matches", decontamination.words_hit(F.col("matches")).alias("hit")).collect()
        assert [(m.item_id, m.start, m.length) for m in rows[0].matches] == [("1", 1, 20)]
        assert rows[1].matches[0].item_id == "2" and [r.hit for r in rows[:4]] == [20, 2, 0, 0]


def test_near_duplicates_equal_exact_similarity(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randint(0, 5000)}" for _ in range(80)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for edits in (1, 2, 4):
            changed = list(b)
            for _ in range(edits):
                changed[draw.randrange(80)] = "changed"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(76)} for t in texts]
    parent = list(range(len(texts)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    rows = near_duplicates.duplicate_classes(docs(spark, texts + [None, "", texts[0]])).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    n = len(texts)
    assert classes == {i: root(i) for i in range(n)} | {n: n, n + 1: n + 1, n + 2: root(0)}


def test_template_language():
    render = chat.compile_template("{% for m in ms %}{{ loop.index }}{% if m.a == 'x' and not m.b %}[{% generation %}{{ m.a | upper }}"
                                   "{% endgeneration %}]{% elif m.b %}b{% else %}{{ 'p' + \"q\" }}{% endif %}{% endfor %}")
    text, marked = render({"ms": [{"a": "x"}, {"a": "y", "b": 1}, {"a": "z"}]})
    assert text == "1[X]2b3pq" and [text[a:b] for a, b in marked] == ["X"]
    assert chat.fold(chat.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% endif %}d")).parts == (chat.Node("text", "abcd"),)
    for wrong in ("{% for %}", "{{ x | nothing }}", "{% if a %}", "{{ __import__('os') }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(wrong)


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|", "<\\\\||", "a<", "|>", "\\n\n"])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    assert chat.unheader(chat.header(text)) == text and "\n" not in chat.header(text)


def test_languages(spark):
    english, german = "the owls watch the old tree", "der alte Baum steht hier und wartet"
    texts = [english, german] * 20 + ["the tree", "der Baum", *odd_texts(), "123 !!"]
    frame = docs(spark, texts, lang=["en", "de"] * 20 + [None] * (len(texts) - 40))
    rows = language.identify(frame, language.fit_languages(frame)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[40:42]] == ["en", "de"]
    assert [r.lang_pred for r in rows[42:45]] == ["und"] * 3 and rows[-1].lang_pred == "und"
    assert {r.lang_pred for r in language.identify(frame, language.fit_languages(frame.where("lang IS NULL"))).collect()} == {"und"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_join_finds_every_near_line():
    draw = random.Random(5)
    for _ in range(2000):
        a = [draw.choice("abé") for _ in range(draw.randint(8, 40))]
        b = list(a)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(b))
            b[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        a, b = "".join(a), "".join(b)
        for edits in range(4):
            assert line_duplicates.within_edits(a, b, edits) == (distance(a, b) <= edits)
        if len(b) > 5 and distance(a, b) <= 2:
            one, other = line_duplicates.postings([a, b], 2)
            assert set(one.tolist()) & set(other.tolist())
            one, other = line_duplicates.narrow_postings([a, b], 2)
            assert set(one.tolist()) & set(other.tolist())
            assert line_duplicates.similar_lines(pa.array([a, b]), 2)(0, np.array([1])).tolist() == [1]


@pytest.mark.parametrize("pairs", [60, 700])
def test_near_lines_with_a_common_start_are_all_found(spark, pairs):
    """Lines made up for the test: each has one partner, an edit away in its second and in its last third."""
    draw = random.Random(pairs)
    lines = []
    for _ in range(pairs):
        line = "common start:" + "".join(draw.choices("abcdefghijklmnop", k=26))
        lines += [line, line[:19] + "X" + line[20:32] + "Y" + line[33:]]
    rows = line_duplicates.repeated_lines(docs(spark, lines)).collect()
    assert {r.doc_id: r.repeats for r in rows} == {i: [0] * (i % 2) for i in range(2 * pairs)}


def test_repeats_equal_a_search_through_all_earlier_lines(spark):
    """Lines made up for the test: chains of edits, in which likeness does not reach from end to end."""
    draw = random.Random(9)
    lines = []
    for _ in range(12):
        line = "".join(draw.choices("abcdefgh ", k=40)) + "."
        for _ in range(draw.randint(1, 25)):
            lines.append(line)
            at = draw.randrange(40)
            line = line[:at] + draw.choice("XYZ") + line[at + 1:]
    draw.shuffle(lines)
    base = "x" * 20 + "0000" + "y" * 20
    lines += [base, base.replace("0000", "1111"), base.replace("0000", "1100"), "short", "short", "shore", lines[0]]
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)]
    expected, seen = {}, []
    for i, text in enumerate(texts):
        expected[i] = []
        for number, line in enumerate(text.split("\n")):
            if any(line == other or min(len(line), len(other)) >= 30 and distance(line, other) <= 2 for other in seen):
                expected[i].append(number)
            seen.append(line)
    rows = line_duplicates.repeated_lines(docs(spark, texts).repartition(3)).collect()
    assert {r.doc_id: r.repeats for r in rows} == expected


def test_repeated_lines_are_cut(spark):
    texts = [PROSE + "\nown line", "first\n" + PROSE.replace("quick", "quirk"), PROSE, None, ""]
    rows = {r.doc_id: r for r in line_duplicates.repeated_lines(docs(spark, texts)).collect()}
    assert [rows[i].repeats for i in range(5)] == [[], [1], [0], [], []]
    kept = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "first", 3: None, 4: ""}


def test_short_lines_repeat_equal_lines(spark):
    texts = ["All rights reserved.\nowls", "All rights reserved!\ntrees", "moss\nAll rights reserved.", "owls"]
    rows = {r.doc_id: r.repeats for r in line_duplicates.repeated_lines(docs(spark, texts)).collect()}
    assert rows == {0: [], 1: [], 2: [1], 3: [0]}
    kept = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: "moss"}


def test_documents_without_an_id_are_told_apart(spark, tiny_dir):
    """Texts made up for the test: two documents without an id, and a row that stands twice."""
    import corpus_pipeline

    texts = [(None, "owls\nmoss", "a"), (None, "owls\nfern", "a"), (7, "trees by the water", "a"), (7, "trees by the water", "a")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    cut = [r.text for r in line_duplicates.without_repeated_lines(frame).collect()]
    assert sorted(cut) == ["fern", "owls\nmoss", "trees by the water"]
    kept = corpus_pipeline.drop_near_copies(spark, frame.union(frame), tiny_dir).collect()
    assert sorted(r.text for r in kept) == ["owls\nfern", "owls\nmoss", "trees by the water"]
    assert sorted(r.text for r in mixing.mixed_documents(frame, (1,)).collect()) == sorted(t[1] for t in texts)


def test_shared_words_do_not_count_as_repeats():
    text, element, count, _ = near_duplicates.shingles(pa.array(["a b c d e a b c d e", "a b"]))
    assert Counter(text.tolist()) == {0: 5, 1: 1} and count.tolist().count(2) == 1


def test_operators_take_empty_tables(spark):
    none = docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert mixing.mix_sources(none, (1, 2)).count() == near_duplicates.duplicate_classes(none).count() == 0
    assert line_duplicates.repeated_lines(none).count() == model_scores(none, F.lit(True)).count() == 0
    assert decontamination.find_matches(docs(spark, odd_texts()), items).where("size(matches) > 0").count() == 0


def test_a_large_group_is_linked_in_linear_work(spark):
    """Texts made up for the test: 300 near copies of one text among others, all sharing keys."""
    from paylens.llm.linking import hub_pairs

    members = spark.createDataFrame([(key, i % 7, i) for key in (1, 2) for i in range(300)] + [(3, 0, 5)],
                                    "key long, finer int, id long")
    pairs = [tuple(row) for row in hub_pairs(members).collect()]
    assert len(pairs) == len(set(pairs)) <= 4 * 600
    assert all(a < b for a, b in pairs)
    root = list(range(300))
    for _ in range(300):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if not any(root):
            break
    assert not any(root)
    base = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(base[:i % 190] + [f"new{i}"] + base[i % 190:])) for i in range(300)] + [(999, "another text of its own")]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["class_id"]) for row in found} == {(i, 0) for i in range(300)} | {(999, 999)}


def plain_targets(sizes, weights):
    """Shares by weight, where what a source cannot take at three copies is dealt again among the others."""
    targets, left = {}, sum(sizes.values())
    while True:
        share = {k: left * weights[k] / sum(weights[o] for o in sizes if o not in targets) for k in sizes if k not in targets}
        full = [k for k in share if share[k] > 3 * sizes[k]]
        if not full:
            return targets | share
        targets |= {k: 3 * sizes[k] for k in full}
        left -= sum(3 * sizes[k] for k in full)


def test_a_document_larger_than_its_target_leaves_room_for_the_others(spark):
    """Sources made up for the test: one has a document that outweighs its target, one has a single document."""
    sizes = [("a", 3000), *(("a", 100 + i) for i in range(9)), *(("b", 50 + i % 40) for i in range(900)), ("c", 700)]
    frame = docs(spark, ["w " * n for _, n in sizes], source=[s for s, _ in sizes])
    mix = mixing.mix_sources(frame, (1, 9, 1)).toPandas()
    taken = (mix.copies * mix["size"]).groupby(mix.source).sum()
    target, whole = mix.groupby("source").target.first(), mix["size"].groupby(mix.source).sum()
    assert target.round(3).to_dict() == {k: round(v, 3) for k, v in plain_targets(whole.to_dict(), {"a": 1, "b": 9, "c": 1}).items()}
    assert abs(taken["a"] - target["a"]) <= 0.05 * target["a"] and abs(taken["b"] - target["b"]) <= 100
    assert mix.copies.between(0, 3).all() and abs(taken["c"] - target["c"]) <= 350


def test_pipeline_keeps_columns_of_any_name(spark, scratch, tiny_dir):
    """Columns made up for the test, named like those that operators add."""
    import corpus_pipeline

    names = ["score", "n_words", "has_letter", "_row", "row", "doc", "matches", "ambiguous", "lang_pred"]
    base = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    frame = base.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{tiny_dir}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    before = {r.doc_id: r for r in frame.collect()}
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns[:len(frame.columns)] == frame.columns and kept.count() > 0
    assert all(all(r[c] == before[r.doc_id][c] for c in names) for r in kept.collect())
